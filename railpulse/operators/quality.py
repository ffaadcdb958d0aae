"""Data tests and batch validation reports.

A data test returns the offending rows (or values), so an empty result is
a pass. A validation report is one row with a boolean per check. Each
report is a single conditional aggregate: one scan per table, whatever
the number of checks.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.operators.staging import recent_rows


def check_not_null(df: DataFrame, column: str, keep: Iterable[str] = ("id",)) -> DataFrame:
    """Rows whose ``column`` is null ('' is not null)."""
    return df.filter(F.col(column).isNull()).select(*keep)


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` that occur more than once, with their count."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, column: str, values: Iterable, count_name: str = "rows") -> DataFrame:
    """Values of ``column`` outside ``values`` with the rows holding each; nulls pass."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def check_positive_wait(stg_arrivals: DataFrame) -> DataFrame:
    """Staged arrivals whose wait is zero or less (the staging filter keeps this empty)."""
    return stg_arrivals.filter(F.col("time_to_station_seconds") <= 0).select("id", "time_to_station_seconds")


def check_severity_range(stg_status: DataFrame, low: int = 0, high: int = 20) -> DataFrame:
    """Staged status rows with a severity outside ``low..high``."""
    sev = F.col("status_severity")
    return stg_status.filter((sev < low) | (sev > high)).select("id", "line_id", "status_severity")


SEVERITY_VALUES = list(range(0, 21))


# ---------------------------------------------------------------- validation

def _report(agg_row: DataFrame, checks: dict[str, Column], extra: dict[str, Column]) -> DataFrame:
    valid = None
    for c in checks.values():
        valid = c if valid is None else (valid & c)
    return agg_row.select(valid.alias("valid"), *[c.alias(k) for k, c in checks.items()],
                          *[c.alias(k) for k, c in extra.items()])


def validate_line_status(raw: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = dt.timedelta(minutes=5),
                         low: int = 0, high: int = 20) -> DataFrame:
    """Report on the newest status rows: rows exist, no null line ids, severities in range."""
    recent = recent_rows(raw, as_of, lookback)
    sev = F.col("status_severity")
    a = recent.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("line_id").isNull()).alias("null_ids"),
        F.count_if(sev.isNull() | (sev < low) | (sev > high)).alias("out_of_range"),
    )
    return _report(
        a,
        {
            "recent_rows_exist": F.col("n") > 0,
            "no_null_line_ids": F.col("null_ids") == 0,
            "severity_in_range": F.col("out_of_range") == 0,
        },
        {"row_count": F.col("n").cast("long")},
    )


def validate_line_arrivals(raw: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = dt.timedelta(minutes=5),
                           min_lines: int = 8) -> DataFrame:
    """Report on the newest arrivals: rows exist, no negative waits, enough distinct raw line ids."""
    recent = recent_rows(raw, as_of, lookback)
    a = recent.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("time_to_station") < 0).alias("negative"),
        F.count_distinct("line_id").alias("lines"),
    )
    return _report(
        a,
        {
            "recent_rows_exist": F.col("n") > 0,
            "no_negative_wait_times": F.col("negative") == 0,
            "sufficient_line_coverage": F.col("lines") >= min_lines,
        },
        {"row_count": F.col("n").cast("long")},
    )


def validate_station_disruptions(raw: DataFrame, as_of: dt.datetime,
                                 lookback: dt.timedelta = dt.timedelta(minutes=35),
                                 max_age: dt.timedelta | None = None) -> DataFrame:
    """Report on the disruptions table: ingestion ever ran, no null station ids, recent row count.

    ``ingestion_ran_recently`` only asks that the newest time is not null, so
    any old row passes and an empty table fails; ``max_age`` tightens it.
    """
    bound = F.lit(as_of) - F.lit(lookback)
    a = raw.agg(
        F.max("ingested_at").alias("newest"),
        F.count_if(F.col("station_id").isNull()).alias("null_ids"),
        F.count_if(F.col("ingested_at") >= bound).alias("n"),
    )
    ran = F.col("newest").isNotNull()
    if max_age is not None:
        ran = ran & (F.col("newest") >= F.lit(as_of) - F.lit(max_age))
    return _report(
        a,
        {"ingestion_ran_recently": ran, "no_null_station_ids": F.col("null_ids") == 0},
        {"row_count": F.col("n").cast("long")},
    )


LEAST_LINES = 8


def valid_poll(feed: str) -> Column:
    """Whether the stored rows of one poll pass their feed's validation, as an aggregate over these rows."""
    if feed == "line_status":
        return F.min(F.col("status_severity").between(0, 20))
    if feed == "line_arrivals":
        return F.count_distinct("line_id") >= LEAST_LINES
    return F.lit(True)


# ---------------------------------------------------------------- test suite

@dataclass(frozen=True)
class Rule:
    """One declared data test on one model.

    ``kind`` is the test name; ``failures`` builds a Column counting the
    offending rows of one aggregate over the model (or None for tests that
    need their own grouping, such as uniqueness).
    """

    model: str
    kind: str
    column: str
    values: tuple | None = None
    predicate: Callable[[], Column] | None = None


def _offends(rule: Rule) -> Column | None:
    """Whether a row breaks the rule; None for rules that compare rows."""
    c = F.col(rule.column)
    if rule.kind == "not_null":
        return c.isNull()
    if rule.kind == "accepted_values":
        return c.isNotNull() & ~c.isin(list(rule.values))
    if rule.kind in ("positive_wait", "severity_range", "custom"):
        return rule.predicate()
    return None


def _failure_count(rule: Rule) -> Column | None:
    offends = _offends(rule)
    return None if offends is None else F.count_if(offends)


def run_rules(models: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """Evaluate rules: one conditional aggregate per model plus one per uniqueness test.

    Returns ``model, test, column, failures, passed``. For ``unique`` the
    failures are the non-null values occurring more than once.
    """
    parts = []
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    for model, model_rules in by_model.items():
        df = models[model]
        counted = [(r, _failure_count(r)) for r in model_rules]
        simple = [(r, c) for r, c in counted if c is not None]
        if simple:
            agg = df.agg(*[c.cast("long").alias(f"f{i}") for i, (_, c) in enumerate(simple)])
            stack = ", ".join(
                f"'{r.model}', '{r.kind}', '{r.column}', f{i}" for i, (r, _) in enumerate(simple)
            )
            parts.append(agg.selectExpr(f"stack({len(simple)}, {stack}) as (model, test, column, failures)"))
        for r, c in counted:
            if c is None and r.kind == "unique":
                dup = check_unique(df, r.column).agg(F.count(F.lit(1)).cast("long").alias("failures"))
                parts.append(dup.select(F.lit(r.model).alias("model"), F.lit("unique").alias("test"),
                                        F.lit(r.column).alias("column"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("failures", F.col("failures").cast("long")).withColumn("passed", F.col("failures") == 0)


def rules_by_poll(staged: DataFrame, rules: list[Rule], polls: DataFrame) -> DataFrame:
    """The results that the tests had after each of the ``polls``, over the rows that were there by then.

    ``staged`` tells each row's ``batch_id``. Rows are counted once, by the poll
    that brought them, and a repeated value by the poll of its second row; the
    sums then run over one row per poll. Returns ``batch_id`` and the columns of :func:`run_rules`.
    """
    new = staged.groupBy("batch_id").agg(*[
        F.coalesce(_failure_count(r), F.lit(0)).alias(f"f{i}") if r.kind != "unique" else F.lit(0).alias(f"f{i}")
        for i, r in enumerate(rules)])
    for i, r in enumerate(rules):
        if r.kind == "unique":
            copies = staged.select(r.column, "batch_id").join(check_unique(staged, r.column), r.column, "left_semi")
            copy = F.row_number().over(Window.partitionBy(r.column).orderBy("batch_id"))
            second = copies.withColumn("copy", copy).where("copy = 2").groupBy("batch_id").agg(F.count(F.lit(1)).alias("second"))
            new = new.join(second, "batch_id", "left").withColumn(f"f{i}", F.coalesce("second", F.lit(0))).drop("second")
    so_far = Window.orderBy("batch_id")
    results = F.array(*[
        F.struct(F.lit(r.model).alias("model"), F.lit(r.kind).alias("test"), F.lit(r.column).alias("column"),
                 F.coalesce(F.sum(f"f{i}").over(so_far), F.lit(0)).cast("long").alias("failures")) for i, r in enumerate(rules)])
    judged = polls.select("batch_id", F.lit(True).alias("judged"))
    found = new.join(judged, "batch_id", "full").withColumn("results", results).where("judged")
    return found.select("batch_id", F.inline("results")).withColumn("passed", F.col("failures") == 0)


class DataTestFailure(RuntimeError):
    """Raised when a data test run finds offending rows."""


def fail_on_errors(results: DataFrame) -> DataFrame:
    """Raise :class:`DataTestFailure` if any test failed; return the results otherwise."""
    failed = results.filter(~F.col("passed")).select("model", "test", "column", "failures").collect()
    if failed:
        detail = ", ".join(f"{r['model']}.{r['column']} {r['test']}: {r['failures']}" for r in failed)
        raise DataTestFailure(f"{len(failed)} data tests failed: {detail}")
    return results
