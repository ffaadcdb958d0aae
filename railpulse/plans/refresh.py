"""Scheduled refresh jobs: validate, rebuild models, run the data tests.

Each job mirrors one feed's cadence (15 minutes for status and arrivals,
30 for disruptions). A failed validation is reported but never removes raw
rows; the data tests run after the rebuild.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from railpulse.functions.measures import RELIABILITY_CEILING, RELIABILITY_GRADES, SERVICE_BANDS, SERVICE_FLOOR
from railpulse.operators import quality
from railpulse.operators.quality import Rule
from railpulse.plans.models import Models
from railpulse.sources import tables
from railpulse.sources.runs import observed

SERVICE_LABELS = tuple(label for _, label in SERVICE_BANDS) + (SERVICE_FLOOR,)
GRADE_LABELS = tuple(label for _, label in RELIABILITY_GRADES) + (RELIABILITY_CEILING,)
SEVERITY_VALUES = tuple(range(0, 21))


def _severity_outside() -> Column:
    return (F.col("status_severity") < 0) | (F.col("status_severity") > 20)


def _wait_not_positive() -> Column:
    return F.col("time_to_station_seconds") <= 0


def declared_rules() -> list[Rule]:
    """Every declared data test over raw tables, staged views and marts."""
    raw = [
        Rule("line_status", "not_null", "id"), Rule("line_status", "not_null", "line_id"),
        Rule("line_status", "not_null", "status_severity"), Rule("line_status", "not_null", "ingested_at"),
        Rule("line_status", "unique", "id"),
        Rule("line_arrivals", "not_null", "id"), Rule("line_arrivals", "not_null", "line_id"),
        Rule("line_arrivals", "not_null", "station_id"), Rule("line_arrivals", "not_null", "time_to_station"),
        Rule("line_arrivals", "unique", "id"),
        Rule("station_disruptions", "not_null", "id"), Rule("station_disruptions", "not_null", "station_id"),
        Rule("station_disruptions", "unique", "id"),
    ]
    staged = [
        Rule("stg_line_status", "not_null", "id"), Rule("stg_line_status", "unique", "id"),
        Rule("stg_line_status", "not_null", "status_severity"),
        Rule("stg_line_status", "accepted_values", "status_severity", values=SEVERITY_VALUES),
        Rule("stg_line_status", "severity_range", "status_severity", predicate=_severity_outside),
        Rule("stg_line_arrivals", "not_null", "id"), Rule("stg_line_arrivals", "unique", "id"),
        Rule("stg_line_arrivals", "not_null", "time_to_station_seconds"),
        Rule("stg_line_arrivals", "positive_wait", "time_to_station_seconds", predicate=_wait_not_positive),
        Rule("stg_station_disruptions", "not_null", "id"), Rule("stg_station_disruptions", "unique", "id"),
        Rule("stg_station_disruptions", "not_null", "station_id"),
    ]
    mart = [
        Rule("mart_line_performance", "not_null", "line_id"),
        Rule("mart_line_performance", "not_null", "health_score"),
        Rule("mart_line_performance", "accepted_values", "service_status", values=SERVICE_LABELS),
        Rule("mart_disruption_trends", "not_null", "trend_date"),
        Rule("mart_disruption_trends", "not_null", "line_id"),
        Rule("mart_station_reliability", "not_null", "station_id"),
        Rule("mart_station_reliability", "unique", "station_id"),
        Rule("mart_station_reliability", "accepted_values", "reliability_grade", values=GRADE_LABELS),
    ]
    return raw + staged + mart


def quality_suite(models: dict[str, DataFrame], rules: list[Rule] | None = None,
                  raise_on_failure: bool = False) -> DataFrame:
    """Run the declared tests and report ``model, test, column, failures, passed``.

    With ``raise_on_failure`` the run fails (raises) when any test fails.
    """
    results = quality.run_rules(models, rules or declared_rules())
    if raise_on_failure:
        quality.fail_on_errors(results)
    return results


def all_models(m: Models) -> dict[str, DataFrame]:
    return {**m.raw(), **m.staged(), **m.marts()}


def count_failed(results: DataFrame) -> int:
    """Number of tests that found at least one offending row."""
    return results.filter(~F.col("passed")).count()


def default_as_of(df: DataFrame, column: str = "ingested_at") -> Column:
    """The newest time in ``df`` as a scalar subquery (no driver round trip)."""
    return df.agg(F.max(column)).scalar()


def _with_counts(report: DataFrame, **counts: int) -> DataFrame:
    return report.select("*", *[F.lit(v).cast("long").alias(k) for k, v in counts.items()])


STATUS_TESTS = [
    Rule("stg_line_status", "not_null", "id"), Rule("stg_line_status", "not_null", "line_id"),
    Rule("stg_line_status", "not_null", "status_severity"), Rule("stg_line_status", "unique", "id"),
    Rule("stg_line_status", "accepted_values", "status_severity", values=SEVERITY_VALUES),
    Rule("stg_line_status", "severity_range", "status_severity", predicate=_severity_outside),
]
ARRIVAL_TESTS = [
    Rule("stg_line_arrivals", "not_null", "id"), Rule("stg_line_arrivals", "not_null", "time_to_station_seconds"),
    Rule("stg_line_arrivals", "unique", "id"),
    Rule("stg_line_arrivals", "positive_wait", "time_to_station_seconds", predicate=_wait_not_positive),
]
DISRUPTION_TESTS = [
    Rule("stg_station_disruptions", "not_null", "id"), Rule("stg_station_disruptions", "not_null", "station_id"),
    Rule("stg_station_disruptions", "unique", "id"), Rule("mart_station_reliability", "unique", "station_id"),
    Rule("mart_station_reliability", "accepted_values", "reliability_grade", values=GRADE_LABELS),
]


def _write_mart(df: DataFrame, root: str, name: str) -> tuple[str, int]:
    """Write a new version of a mart that no reader sees yet; returns its folder and rows."""
    obs = Observation(f"rows-{name}")
    path = tables.write_version(df.observe(obs, F.count(F.lit(1)).alias("rows")), root, name)
    return path, observed(obs)


def _failed_tests(results: DataFrame, strict: bool) -> int:
    """The number of failed tests; with ``strict`` any failure raises."""
    results = results.persist()
    try:
        return count_failed(quality.fail_on_errors(results) if strict else results)
    finally:
        results.unpersist()


def line_status_refresh(spark: SparkSession, m: Models, warehouse: str, as_of: dt.datetime | Column | None = None,
                        lookback: dt.timedelta = dt.timedelta(minutes=5), strict: bool = True) -> DataFrame:
    """Validate the newest status rows, publish the staged view, rebuild the hourly mart and test the staged status.

    With ``strict`` a failed test raises and readers keep the old mart; without
    it the mart is replaced all the same and the failures are counted.
    """
    as_of = default_as_of(m.raw_line_status) if as_of is None else as_of
    report = quality.validate_line_status(m.raw_line_status, as_of, lookback)
    tables.publish_views(spark, {"stg_line_status": m.stg_line_status})
    path, mart_rows = _write_mart(m.mart_line_performance, warehouse, "mart_line_performance")
    failed = _failed_tests(quality.run_rules({"stg_line_status": m.stg_line_status}, STATUS_TESTS), strict)
    tables.show_version(spark, path, warehouse, "mart_line_performance")
    return _with_counts(report, mart_rows=mart_rows, failed_tests=failed)


def line_arrivals_refresh(spark: SparkSession, m: Models, as_of: dt.datetime | Column | None = None,
                          lookback: dt.timedelta = dt.timedelta(minutes=5), strict: bool = True) -> DataFrame:
    """Validate the newest arrivals, publish the staged view and test it; no mart reads arrivals."""
    as_of = default_as_of(m.raw_line_arrivals) if as_of is None else as_of
    report = quality.validate_line_arrivals(m.raw_line_arrivals, as_of, lookback)
    tables.publish_views(spark, {"stg_line_arrivals": m.stg_line_arrivals})
    staged_rows = spark.table("stg_line_arrivals").count()
    failed = _failed_tests(quality.run_rules({"stg_line_arrivals": m.stg_line_arrivals}, ARRIVAL_TESTS), strict)
    return _with_counts(report, staged_rows=staged_rows, failed_tests=failed)


def station_disruptions_refresh(spark: SparkSession, m: Models, warehouse: str,
                                as_of: dt.datetime | Column | None = None,
                                lookback: dt.timedelta = dt.timedelta(minutes=35), strict: bool = True) -> DataFrame:
    """Validate the disruptions table, publish the staged view, rebuild the station mart and test both.

    ``strict`` as for :func:`line_status_refresh`.
    """
    as_of = default_as_of(m.raw_station_disruptions) if as_of is None else as_of
    report = quality.validate_station_disruptions(m.raw_station_disruptions, as_of, lookback)
    tables.publish_views(spark, {"stg_station_disruptions": m.stg_station_disruptions})
    path, mart_rows = _write_mart(m.mart_station_reliability, warehouse, "mart_station_reliability")
    failed = _failed_tests(quality.run_rules(
        {"stg_station_disruptions": m.stg_station_disruptions, "mart_station_reliability": spark.read.parquet(path)},
        DISRUPTION_TESTS,
    ), strict)
    tables.show_version(spark, path, warehouse, "mart_station_reliability")
    return _with_counts(report, mart_rows=mart_rows, failed_tests=failed)


STAGED_SOURCES = {
    "mart_line_performance": "stg_line_status",
    "mart_disruption_trends": "stg_line_status",
    "mart_station_reliability": "stg_station_disruptions",
}


def publish_tested_marts(spark: SparkSession, m: Models, warehouse: str, database: str = "marts") -> DataFrame:
    """Rebuild each mart, test it and the staged view it reads, and show it to readers only if no test fails.

    A mart that fails keeps its old visible version. Returns, per mart, the rows
    built, the failed tests and whether it was published.
    """
    rules, staged_failures, report = declared_rules(), {}, []
    for name, mart in m.marts().items():
        source = STAGED_SOURCES[name]
        if source not in staged_failures:
            results = quality.run_rules(m.staged(), [rule for rule in rules if rule.model == source])
            staged_failures[source] = count_failed(results)
        path, rows = _write_mart(mart, warehouse, name)
        results = quality.run_rules({name: spark.read.parquet(path)}, [rule for rule in rules if rule.model == name])
        failed = staged_failures[source] + count_failed(results)
        if failed == 0:
            tables.show_version(spark, path, warehouse, name, database)
        report.append((name, rows, failed, failed == 0))
    return spark.createDataFrame(report, "mart string, rows_built bigint, failed_tests bigint, published boolean")


def materialize_marts(spark: SparkSession, m: Models, warehouse: str) -> DataFrame:
    """Recompute the three marts from all raw history and replace the stored tables."""
    built = []
    for name, mart in m.marts().items():
        path, rows = _write_mart(mart, warehouse, name)
        tables.show_version(spark, path, warehouse, name)
        built.append((name, rows))
    return spark.createDataFrame(built, "mart string, rows_written bigint")
