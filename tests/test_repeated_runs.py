"""Jobs that stop halfway or run twice leave the same tables as one clean run."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from railpulse import schemas
from railpulse.operators import marts, staging
from railpulse.plans import queries, upkeep
from railpulse.sources import tables
from railpulse.sources.runs import RunTable
from railpulse.streaming.performance import UpsertHours

T0 = dt.datetime(2025, 10, 1, 12, tzinfo=dt.timezone.utc)


def status_rows(spark, rows: list[tuple[int, str, int, dt.datetime | None]]):
    """Made-up status rows of (id, line, severity, time)."""
    return spark.createDataFrame([(i, line, line, s, None, None, None, None, t) for i, line, s, t in rows], schemas.LINE_STATUS)


def test_rows_of_an_unfinished_run_are_written_again(spark, scratch_dir):
    polls = status_rows(spark, [(1, "a", 10, T0), (2, "b", 5, T0)]).withColumn("batch_id", F.lit(7))
    path = f"{scratch_dir}/t"
    # A run that was written but never became part of a version.
    assert RunTable(spark, path).write(polls.where("id = 1"))[1] == 1
    assert tables.stored_rows(spark, path) is None
    assert tables.append_raw(spark, polls, path) == 2 and tables.append_raw(spark, polls, path) == 0
    assert sorted(r.id for r in tables.stored_rows(spark, path).collect()) == [1, 2]


def test_a_batch_that_runs_twice_counts_once(spark, scratch_dir):
    first = status_rows(spark, [(1, "a", 10, T0), (2, "a", 5, None)])
    second = status_rows(spark, [(3, "a", 3, T0), (4, "b", 9, T0 + dt.timedelta(days=1))])
    upsert = UpsertHours(f"{scratch_dir}/state", f"{scratch_dir}/mart")
    for epoch, batch in ((0, first), (0, first), (1, second), (1, second)):
        upsert(batch, epoch)
    stored = tables.stored_rows(spark, f"{scratch_dir}/mart").select(*marts.MART_LINE_PERFORMANCE_COLUMNS)
    rebuilt = marts.mart_line_performance(staging.stg_line_status(first.unionAll(second)))
    assert sorted(map(str, stored.collect())) == sorted(map(str, rebuilt.select(stored.columns).collect()))


def test_expired_rows_stay_away_after_the_next_load(spark, scratch_dir):
    table = RunTable(spark, scratch_dir)
    ages = [0, 89, 90, 91, 100]
    rows = [(n, "a", 10, T0 - dt.timedelta(days=age)) for n, age in enumerate(ages)]
    rows += [(8, "a", 10, T0 - dt.timedelta(days=90, hours=1)), (9, "a", 10, None)]
    assert table.append(status_rows(spark, rows))[1] == 7
    assert upkeep.apply_retention(table, T0) == {"rows_kept": 4, "rows_removed": 3}
    assert table.append(status_rows(spark, [(20, "b", 1, T0)]))[1] == 1
    assert sorted(r.id for r in table.rows().collect()) == [0, 1, 2, 9, 20]


def test_columns_of_reports(spark, sf0001):
    """The columns that readers of these reports rely on."""
    expected = {
        queries.title_case_names: "line_name string, titled string",
        queries.time_buckets: "id bigint, ingested_hour timestamp, ingested_date date, hour_of_day int",
        queries.wait_minutes: "line_id string, minutes decimal(10,1), arrivals bigint",
        queries.top_stations: "station_id string, station_name string, total_disruptions bigint, disruption_rank bigint, "
                              "reliability_grade string",
        queries.create_layers: "table_name string, column_name string, position int, data_type string, required boolean, "
                               "filled bigint",
        queries.status_as_of: None,
        queries.trends_from_landed: None,
    }
    for query, columns in expected.items():
        found = query(spark, sf0001)
        assert found.count() > 0
        if columns:
            assert ", ".join(f"{c} {t}" for c, t in found.dtypes) == columns


def test_datasets_are_stored_in_delivery_order(spark, sf0001):
    rows = queries.ordered_outputs(spark, sf0001).orderBy("dataset", "place").collect()
    found = {name: [json.loads(r.content) for r in rows if r.dataset == name] for name in {r.dataset for r in rows}}
    dates = [r["trend_date"] for r in found["mart_disruption_trends"] if "trend_date" in r]
    totals = [r["total_disruptions"] for r in found["mart_station_reliability"]]
    rates = [r["total_disruption_rate"] for r in found["line_disruption_summary"]]
    assert dates == sorted(dates, reverse=True) and totals == sorted(totals, reverse=True) and rates == sorted(rates)
    stored = queries.dashboard_refresh(spark, sf0001)
    heatmap = stored.where("dataset = 'severity_heatmap'")
    assert stored.select("dataset").distinct().count() == 7
    assert heatmap.count() == queries.severity_heatmap(spark, sf0001).count()
