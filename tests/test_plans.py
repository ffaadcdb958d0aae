"""Physical plans: no Python UDFs, broadcast lookups, pruned scans."""

from __future__ import annotations

import re

from railpulse.operators import staging
from railpulse.plans import queries
from railpulse.plans.models import Models


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_and_ingest_have_no_python_udf(spark, sf001):
    for fn in (queries.mart_line_performance, queries.mart_disruption_trends, queries.mart_station_reliability,
               queries.flatten_line_status, queries.flatten_arrivals, queries.flatten_disruptions,
               queries.line_board, queries.network_kpis):
        text = plan_text(fn(spark, sf001))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_directory_lookup_is_broadcast(spark, sf001):
    text = plan_text(queries.resolve_station_name(spark, sf001))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


def test_staged_filters_reach_the_scan(spark, sf001):
    df = Models(spark, sf001).stg_line_arrivals
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(time_to_station), IsNotNull(line_id), IsNotNull(station_id), GreaterThan(time_to_station,0)]" in text or "GreaterThan(time_to_station,0)" in text


def test_recent_rows_prunes_date_partitions(spark, sf001, scratch_dir):
    import datetime as dt

    from railpulse.functions import utc_date

    raw = Models(spark, sf001).raw_line_status
    raw.withColumn("ingested_date", utc_date("ingested_at")).write.partitionBy("ingested_date").parquet(scratch_dir + "/t")
    table = spark.read.parquet(scratch_dir + "/t")
    as_of = dt.datetime(2025, 11, 1, tzinfo=dt.timezone.utc)
    recent = staging.recent_rows(table, as_of, dt.timedelta(minutes=5))
    text = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ingested_date" in text


def test_bodies_are_never_shuffled(spark, sf001):
    for fn in (queries.read_payloads, queries.merge_response_batches, queries.flatten_line_status, queries.flatten_arrivals,
               queries.flatten_disruptions, queries.enforce_required, queries.json_field_default, queries.parse_arrival_time,
               queries.stamp_batch, queries.ingest_metrics):
        plan = fn(spark, sf001)._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        shuffled = re.findall(r"Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
        assert shuffled and not any(re.search(r"\b(body|v|recs|preds)#", columns) for columns in shuffled), fn.__name__
