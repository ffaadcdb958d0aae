"""Streams equal their batch twins across several triggers and a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from railpulse.operators import marts
from railpulse.plans import ingest
from railpulse.plans.models import Models
from railpulse.sources import tables
from railpulse.streaming.ingest import appended_rows, start_ingest_stream
from railpulse.streaming.performance import start_line_performance_stream


def split_into_files(df, folder, key, parts):
    """Write ``df`` as ``parts`` files, by ``key`` modulo, so a stream sees them one by one."""
    for k in range(parts):
        df.filter(F.pmod(F.col(key), F.lit(parts)) == k).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{k}")
    return [f"{folder}/part{k}" for k in range(parts)]


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_line_performance_stream_equals_full_rebuild(spark, sf001, scratch_dir):
    m = Models(spark, sf001)
    src = f"{scratch_dir}/status"
    # Late rows land in later files: ids are not in time order in this table.
    parts = split_into_files(m.raw_line_status, f"{scratch_dir}/staged", "id", 3)
    os.makedirs(src)
    ck, state, mart = f"{scratch_dir}/ck", f"{scratch_dir}/state", f"{scratch_dir}/mart"
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{os.path.basename(p)}-{f}"))
        run(start_line_performance_stream(spark, src, state, mart, ck, available_now=True))
    run(start_line_performance_stream(spark, src, state, mart, ck, available_now=True))
    streamed = tables.stored_rows(spark, mart).select(*marts.MART_LINE_PERFORMANCE_COLUMNS)
    batch = m.mart_line_performance
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_ingest_stream_equals_batch_ingest_across_restarts(spark, sf001, scratch_dir):
    m = Models(spark, sf001)
    landed = m.feed_responses
    parts = split_into_files(landed, f"{scratch_dir}/staged", "response_no", 5)
    src, raw, ck = f"{scratch_dir}/landing", f"{scratch_dir}/raw", f"{scratch_dir}/ck"
    os.makedirs(src)
    for p in parts:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(src, f"{os.path.basename(p)}-{f}"))
        run(start_ingest_stream(spark, src, raw, m.station_directory, ck, available_now=True))
    run(start_ingest_stream(spark, src, raw, m.station_directory, ck, available_now=True))
    counts = {r.feed: r.rows_appended for r in appended_rows(spark, raw).collect()}
    expected = {
        "line_status": ingest.line_status_rows(landed).count(),
        "line_arrivals": ingest.line_arrival_rows(landed).count(),
        "station_disruptions": ingest.station_disruption_rows(landed, m.station_directory).count(),
    }
    assert counts == expected
    stored = tables.stored_rows(spark, f"{raw}/station_disruptions").drop("id", "ingested_date")
    batch = ingest.station_disruption_rows(landed, m.station_directory).drop("id")
    assert stored.exceptAll(batch.select(*stored.columns)).count() == 0
    for feed in expected:
        ids = tables.stored_rows(spark, f"{raw}/{feed}").select("id")
        assert ids.distinct().count() == ids.count()
