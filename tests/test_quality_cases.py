"""Validators and data tests: a passing and a failing case each."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from railpulse.operators import quality, staging
from railpulse.plans import refresh
from railpulse.plans.models import Models
from railpulse.schemas import LINE_ARRIVALS, LINE_STATUS, STATION_DISRUPTIONS

UTC = dt.timezone.utc
NOW = dt.datetime(2024, 1, 15, 12, 40, tzinfo=UTC)


def nullable(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def status(spark, rows):
    return spark.createDataFrame([(i, lid, "L", sev, None, None, None, None, ts) for i, lid, sev, ts in rows],
                                 nullable(LINE_STATUS))


def arrivals(spark, rows):
    return spark.createDataFrame(
        [(i, None, lid, None, "S", "S", None, None, None, wait, None, ts) for i, lid, wait, ts in rows],
        nullable(LINE_ARRIVALS))


def test_status_validation(spark):
    good = status(spark, [(i, f"l{i}", 10, NOW - dt.timedelta(minutes=i % 6)) for i in range(5)])
    r = quality.validate_line_status(good, NOW).collect()[0]
    assert r.valid and r.row_count == 5
    bad = status(spark, [(1, None, 10, NOW), (2, "a", 21, NOW), (3, "b", 5, NOW - dt.timedelta(minutes=6))])
    r = quality.validate_line_status(bad, NOW).collect()[0]
    assert not r.valid and not r.no_null_line_ids and not r.severity_in_range and r.row_count == 2
    empty = quality.validate_line_status(status(spark, []), NOW).collect()[0]
    assert not empty.recent_rows_exist and empty.row_count == 0


def test_arrival_coverage_and_exact_lookback_bound(spark):
    edge = NOW - dt.timedelta(minutes=5)
    seven = arrivals(spark, [(i, f"l{i}", 30, edge) for i in range(7)])
    r = quality.validate_line_arrivals(seven, NOW).collect()[0]
    assert r.row_count == 7 and not r.sufficient_line_coverage
    eight = arrivals(spark, [(i, f"l{i}", 30, edge) for i in range(8)])
    assert quality.validate_line_arrivals(eight, NOW).collect()[0].valid


def test_disruption_validation_passes_on_any_old_row_and_fails_empty(spark):
    schema = nullable(STATION_DISRUPTIONS)
    old = spark.createDataFrame([(1, "A", "A", None, None, None, None, NOW - dt.timedelta(days=365))], schema)
    r = quality.validate_station_disruptions(old, NOW).collect()[0]
    assert r.valid and r.row_count == 0
    empty = quality.validate_station_disruptions(spark.createDataFrame([], schema), NOW).collect()[0]
    assert not empty.valid and not empty.ingestion_ran_recently


def test_checks_return_offending_rows(spark):
    df = status(spark, [(1, "a", 30, NOW), (1, "b", -1, NOW), (2, "c", 10, NOW), (3, "d", None, NOW)])
    stg = staging.stg_line_status(df)
    assert {r.status_severity for r in quality.check_severity_range(stg).collect()} == {30, -1}
    assert [tuple(r) for r in quality.check_unique(df, "id").collect()] == [(1, 2)]
    assert quality.check_not_null(df, "status_severity").count() == 1
    assert {r.status_severity for r in quality.check_accepted_values(stg, "status_severity", range(21)).collect()} \
        == {30, -1}


def test_quality_suite_reports_every_declared_test(spark, sf001):
    results = refresh.quality_suite(refresh.all_models(Models(spark, sf001))).collect()
    assert len(results) == len(refresh.declared_rules())
    by_key = {(r.model, r.test, r.column): r for r in results}
    assert by_key[("stg_line_arrivals", "positive_wait", "time_to_station_seconds")].passed
    assert by_key[("line_status", "unique", "id")].passed
    stg = Models(spark, sf001).stg_line_status
    assert by_key[("stg_line_status", "severity_range", "status_severity")].failures == \
        quality.check_severity_range(stg).count()
    assert not by_key[("mart_station_reliability", "unique", "station_id")].passed
    try:
        refresh.quality_suite(refresh.all_models(Models(spark, sf001)), raise_on_failure=True)
        raised = False
    except quality.DataTestFailure:
        raised = True
    assert raised


def test_retention_keeps_the_bound_and_timeless_rows(spark, scratch_dir):
    from railpulse.plans import upkeep
    from railpulse.sources.runs import RunTable

    bound = NOW - dt.timedelta(days=90)
    rows = [(1, "a", 10, bound), (2, "a", 10, bound - dt.timedelta(seconds=1)), (3, "a", 10, None),
            (4, "a", 10, bound - dt.timedelta(days=3)), (5, "a", 10, NOW)]
    table = RunTable(spark, scratch_dir)
    table.append(status(spark, rows))
    assert upkeep.apply_retention(table, NOW) == {"rows_kept": 3, "rows_removed": 2}
    assert upkeep.apply_retention(table, NOW) == {"rows_kept": 3, "rows_removed": 0}
    assert sorted(r.id for r in table.rows().collect()) == [1, 3, 5]


def test_a_mart_that_fails_its_tests_keeps_its_old_version(spark, scratch_dir):
    from types import SimpleNamespace

    from railpulse import schemas
    from railpulse.operators import marts

    def models(severity: int):
        staged = staging.stg_line_status(status(spark, [(1, "a", severity, NOW)]))
        stations = staging.stg_station_disruptions(spark.createDataFrame(
            [(1, "s", "S", None, None, None, None, NOW)], schemas.STATION_DISRUPTIONS))
        found = {"mart_line_performance": marts.mart_line_performance(staged),
                 "mart_station_reliability": marts.mart_station_reliability(stations)}
        return SimpleNamespace(
            raw_line_status=status(spark, [(1, "a", severity, NOW)]), stg_line_status=staged,
            mart_line_performance=found["mart_line_performance"], marts=lambda: found,
            staged=lambda: {"stg_line_status": staged, "stg_station_disruptions": stations})

    def publish(severity: int):
        report = refresh.publish_tested_marts(spark, models(severity), scratch_dir, "tested_marts")
        return [tuple(r) for r in report.orderBy("mart").collect()]

    good = ("mart_station_reliability", 1, 0, True)
    assert publish(30) == [("mart_line_performance", 1, 2, False), good]
    assert not spark.catalog.tableExists("tested_marts.mart_line_performance")
    assert publish(10) == [("mart_line_performance", 1, 0, True), good]
    assert publish(30)[0][3] is False
    assert spark.table("tested_marts.mart_line_performance").first().max_severity == 10
    refresh.line_status_refresh(spark, models(9), scratch_dir)
    with pytest.raises(quality.DataTestFailure):
        refresh.line_status_refresh(spark, models(30), scratch_dir)
    assert spark.table("marts.mart_line_performance").first().max_severity == 9
    assert spark.table("stg_line_status").first().status_severity == 30


def test_results_after_each_poll_count_all_rows_until_then(spark):
    rows = [(1, 5, 1), (2, None, 1), (3, 5, 2), (1, 99, 3), (4, 99, 3), (1, 5, 4), (5, None, 5)]
    staged = spark.createDataFrame(rows, "id long, severity int, batch_id long")
    rules = [quality.Rule("m", "not_null", "severity"), quality.Rule("m", "unique", "id"),
             quality.Rule("m", "accepted_values", "severity", values=(5,))]
    polls = spark.createDataFrame([(0,), (2,), (4,), (6,)], "batch_id long")
    got = quality.rules_by_poll(staged, rules, polls).collect()
    assert all(r.passed == (r.failures == 0) and r.model == "m" for r in got)
    found = {b: {r.test: r.failures for r in got if r.batch_id == b} for b in (0, 2, 4, 6)}
    assert found == {0: {"not_null": 0, "unique": 0, "accepted_values": 0}, 2: {"not_null": 1, "unique": 0, "accepted_values": 0},
                     4: {"not_null": 1, "unique": 1, "accepted_values": 2}, 6: {"not_null": 2, "unique": 1, "accepted_values": 2}}
