"""Sinks and maintenance: mart swaps, views, JDBC round trip, late-data refresh, backfill."""

from __future__ import annotations

import datetime as dt

from railpulse.operators import marts, staging
from railpulse.plans import queries
from railpulse.plans.models import Models
from railpulse.sources import tables


def test_replace_table_swaps_the_whole_mart(spark, scratch_dir):
    first = spark.createDataFrame([(1, "a")], "k int, v string")
    second = spark.createDataFrame([(2, "b"), (3, "c")], "k int, v string")
    p1 = tables.replace_table(spark, first, scratch_dir, "swap_case", database="marts_case")
    assert spark.table("marts_case.swap_case").count() == 1
    p2 = tables.replace_table(spark, second, scratch_dir, "swap_case", database="marts_case")
    assert p1 != p2
    assert sorted(r.k for r in spark.table("marts_case.swap_case").collect()) == [2, 3]


def test_views_resolve_by_name(spark, sf001):
    out = {r.view_name: r.row_count for r in queries.publish_views(spark, sf001).collect()}
    assert set(out) == {"raw_line_status", "raw_line_arrivals", "raw_station_disruptions", "stg_line_status",
                        "stg_line_arrivals", "stg_station_disruptions"}
    assert spark.sql("SELECT count(*) FROM stg_line_status").first()[0] == out["stg_line_status"]


def test_status_as_of_takes_all_entries_of_the_newest_snapshot(spark):
    from railpulse.operators import reports
    from railpulse.schemas import LINE_STATUS

    t = [dt.datetime(2025, 10, 1, hour, tzinfo=dt.timezone.utc) for hour in range(5)]
    # Made-up snapshots: line a has two entries at t2, and a retry appended them again under new ids.
    rows = [(1, "a", 10, t[1]), (2, "a", 5, t[2]), (3, "a", 9, t[2]), (4, " A", 5, t[2]), (5, "a", 9, t[2]), (6, "a", 1, t[4]),
            (7, "b", 10, t[0]), (8, "b", 6, None), (9, "c", 4, t[4])]
    raw = spark.createDataFrame([(i, line, line, s, None, None, None, None, at) for i, line, s, at in rows], LINE_STATUS)
    stg = staging.stg_line_status(raw)
    for instant, ids in ((t[3], {2, 3, 4, 5, 7}), (t[2], {2, 3, 4, 5, 7}), (t[1], {1, 7}), (t[4], {6, 7, 9})):
        assert {r.id for r in reports.status_as_of(stg, instant).collect()} == ids


def test_append_is_all_or_nothing_per_run_and_reports_counts(spark, sf001, scratch_dir):
    raw = Models(spark, sf001).raw_line_status
    n = tables.append_raw(spark, raw, f"{scratch_dir}/t", key="id")
    again = tables.append_raw(spark, raw, f"{scratch_dir}/t", key="id")
    stored = tables.stored_rows(spark, f"{scratch_dir}/t")
    assert (n, again) == (raw.count(), 0) and stored.count() == raw.count()
