"""Grouped statistics over the staged views.

Every aggregate is a plain ``groupBy().agg()``: Spark combines partial sums
and counts before the shuffle, so a hot line or station never ships its raw
rows to a single task. Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions.measures import DISRUPTION_THRESHOLD

HOURLY_KEYS = ["line_id", "line_name", "ingested_hour", "ingested_date"]
DAILY_KEYS = ["trend_date", "line_id", "line_name"]
STATION_KEYS = ["station_id", "station_name"]


def _severity_stats(threshold: int) -> list:
    sev = F.col("status_severity")
    return [
        F.sum(sev.cast("long")).alias("severity_sum"),
        F.count(F.lit(1)).alias("readings"),
        F.max(sev).alias("max_severity"),
        F.min(sev).alias("min_severity"),
        F.count_if(sev > F.lit(threshold)).alias("disrupted_readings"),
        F.count_distinct("disruption_category").alias("categories"),
    ]


def hourly_severity(stg: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Per line, name, UTC hour and date: severity sum and count plus the statistics.

    The exact sum and count are kept so later steps can round exactly.
    """
    return stg.groupBy(*HOURLY_KEYS).agg(*_severity_stats(threshold))


def hourly_line_stats(stg: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Mean, max and min severity, readings, disrupted readings and categories per line hour."""
    h = hourly_severity(stg, threshold)
    return h.select(
        *HOURLY_KEYS,
        (F.col("severity_sum") / F.col("readings")).cast("double").alias("avg_severity"),
        "max_severity",
        "min_severity",
        F.col("readings").alias("status_readings"),
        "disrupted_readings",
        F.col("categories").alias("disruption_types"),
    )


def daily_severity(stg: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Per UTC date, line and name: severity sum and count plus the statistics."""
    return (
        stg.withColumnRenamed("ingested_date", "trend_date")
        .groupBy(*DAILY_KEYS)
        .agg(*_severity_stats(threshold))
    )


def daily_line_stats(stg: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Readings, mean and peak severity, disrupted readings and categories per line day."""
    d = daily_severity(stg, threshold)
    return d.select(
        *DAILY_KEYS,
        F.col("readings").alias("total_readings"),
        (F.col("severity_sum") / F.col("readings")).cast("double").alias("avg_severity"),
        F.col("max_severity").alias("peak_severity"),
        "disrupted_readings",
        F.col("categories").alias("unique_categories"),
    )


def station_daily_counts(stg: DataFrame) -> DataFrame:
    """Disruption snapshots, distinct types and distinct categories per station day."""
    return stg.groupBy(*STATION_KEYS, "disruption_date").agg(
        F.count(F.lit(1)).alias("daily_disruptions"),
        F.count_distinct("disruption_type").alias("disruption_types"),
        F.count_distinct("category").alias("categories"),
    )


def station_daily_totals(stg: DataFrame) -> DataFrame:
    """Snapshots per station day, without the distinct counts (one shuffle)."""
    return stg.groupBy(*STATION_KEYS, "disruption_date").agg(F.count(F.lit(1)).alias("daily_disruptions"))


def station_totals_exact(daily: DataFrame) -> DataFrame:
    """Per station: days with rows, total, number of daily rows and maximum.

    ``daily_rows`` counts every daily group, a null date included, and is the
    divisor of the daily mean.
    """
    return daily.groupBy(*STATION_KEYS).agg(
        F.count("disruption_date").alias("days_with_disruptions"),
        F.sum("daily_disruptions").alias("total_disruptions"),
        F.count(F.lit(1)).alias("daily_rows"),
        F.max("daily_disruptions").alias("max_daily_disruptions"),
    )


def station_totals(stg: DataFrame) -> DataFrame:
    """Days with a disruption and the sum, mean and maximum of daily counts per station."""
    t = station_totals_exact(station_daily_totals(stg))
    return t.select(
        *STATION_KEYS,
        "days_with_disruptions",
        "total_disruptions",
        (F.col("total_disruptions") / F.col("daily_rows")).cast("double").alias("avg_daily_disruptions"),
        "max_daily_disruptions",
    )
