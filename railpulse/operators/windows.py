"""Ordered operations: previous observed day, global rank, newest row per key.

None of them moves all rows of a hot key to one task: the day-over-day
window runs on daily aggregates (one row per line and day), the global rank
is computed from the histogram of totals, and the newest row per line is an
aggregate with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.functions import round_ratio


def previous_day(daily: DataFrame) -> DataFrame:
    """Add the previous observed day's severity sum and count per line id.

    ``daily`` holds one row per (trend_date, line_id, line_name) with
    ``severity_sum`` and ``readings``. Rows are ordered by date (nulls last)
    and then name within the line id; gaps in calendar days are skipped.
    """
    w = Window.partitionBy("line_id").orderBy(F.col("trend_date").asc_nulls_last(), F.col("line_name").asc_nulls_last())
    return daily.withColumn("prev_sum", F.lag("severity_sum").over(w)).withColumn(
        "prev_readings", F.lag("readings").over(w)
    )


def change_columns(df: DataFrame) -> list:
    """``prev_day_severity`` (unrounded) and ``severity_change`` (2 decimals, exact)."""
    s, n = F.col("severity_sum").cast("long"), F.col("readings").cast("long")
    s0, n0 = F.col("prev_sum").cast("long"), F.col("prev_readings").cast("long")
    return [
        (s0 / n0).cast("double").alias("prev_day_severity"),
        round_ratio(s * n0 - s0 * n, n * n0, 2, precision=10).alias("severity_change"),
    ]


def severity_day_over_day(daily: DataFrame) -> DataFrame:
    """Previous observed day's mean severity and the change, per line and day."""
    p = previous_day(daily)
    return p.select("trend_date", "line_id", "line_name", *change_columns(p))


def rank_descending(df: DataFrame, value: str, rank_name: str) -> DataFrame:
    """Add ``1 + number of rows with a strictly larger value`` (SQL ``RANK``).

    The rank is taken over the histogram of distinct values, which is far
    smaller than the rows (distinct counts summing to at most N number at most
    sqrt(2N)), and joined back on the value. Nulls rank after every number.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col(value).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        F.col(value).alias("_value"),
        (F.coalesce(F.sum("_rows").over(w), F.lit(0)) + 1).cast("long").alias(rank_name),
    )
    return df.join(ranks, df[value].eqNullSafe(ranks["_value"]), "left").drop("_value")


def rank_stations(totals: DataFrame) -> DataFrame:
    """Rank stations by total disruptions, most first, ties sharing a rank."""
    return rank_descending(totals, "total_disruptions", "disruption_rank")


LATEST_COLUMNS = [
    "line_id", "line_name", "avg_severity", "max_severity", "health_score",
    "service_status", "disruption_rate_pct", "ingested_hour",
]


def latest_per_line(hourly: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest hourly row per line id; a null hour counts as newest, ties by name.

    Expressed as ``min_by`` over an ordering struct, so each task keeps one
    candidate per line before the shuffle.
    """
    columns = columns or LATEST_COLUMNS
    order = F.struct(
        F.col("ingested_hour").isNotNull().alias("k0"),
        (-F.unix_micros("ingested_hour")).alias("k1"),
        F.col("line_name").isNull().alias("k2"),
        F.col("line_name").alias("k3"),
    )
    payload = F.struct(*[F.col(c) for c in columns if c != "line_id"])
    picked = hourly.groupBy("line_id").agg(F.min_by(payload, order).alias("_row"))
    return picked.select("line_id", *[F.col("_row")[c].alias(c) for c in columns if c != "line_id"]).select(*columns)
