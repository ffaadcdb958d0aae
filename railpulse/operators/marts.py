"""The three marts, computed from the staged views.

Each mart is one Catalyst plan from the raw scan to the result; shuffles
happen only at the aggregates (and the small window over daily rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import disruption_rate, health_score, reliability_grade, round_ratio, service_status
from railpulse.functions.measures import DISRUPTION_THRESHOLD, raw_health_score
from railpulse.operators import aggregates, windows

MART_LINE_PERFORMANCE_COLUMNS = [
    "line_id", "line_name", "ingested_hour", "ingested_date", "avg_severity", "max_severity", "min_severity",
    "status_readings", "disrupted_readings", "disruption_types", "health_score", "disruption_rate_pct",
    "service_status",
]


def line_performance_from_hourly(hourly: DataFrame) -> DataFrame:
    """Hourly mart rows from per-hour severity sums and counts."""
    return hourly.select(
        *aggregates.HOURLY_KEYS,
        (F.col("severity_sum") / F.col("readings")).cast("double").alias("avg_severity"),
        "max_severity",
        "min_severity",
        F.col("readings").alias("status_readings"),
        "disrupted_readings",
        F.col("categories").alias("disruption_types"),
        health_score("severity_sum", "readings").alias("health_score"),
        disruption_rate("disrupted_readings", "readings").cast("decimal(4,1)").alias("disruption_rate_pct"),
        service_status(raw_health_score("severity_sum", "readings")).alias("service_status"),
    )


def mart_line_performance(stg_status: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Hourly line health: severity statistics, score, disruption rate and label."""
    return line_performance_from_hourly(aggregates.hourly_severity(stg_status, threshold))


MART_DISRUPTION_TRENDS_COLUMNS = [
    "trend_date", "line_id", "line_name", "total_readings", "avg_severity", "peak_severity", "disrupted_readings",
    "unique_categories", "disruption_rate_pct", "prev_day_severity", "severity_change",
]


def disruption_trends_from_daily(daily: DataFrame) -> DataFrame:
    """Daily mart rows from per-day severity sums and counts (window applied here)."""
    p = windows.previous_day(daily)
    return p.select(
        "trend_date",
        "line_id",
        "line_name",
        F.col("readings").alias("total_readings"),
        round_ratio("severity_sum", "readings", 2, precision=10).alias("avg_severity"),
        F.col("max_severity").alias("peak_severity"),
        "disrupted_readings",
        F.col("categories").alias("unique_categories"),
        disruption_rate("disrupted_readings", "readings").cast("decimal(4,1)").alias("disruption_rate_pct"),
        *windows.change_columns(p),
    )


def mart_disruption_trends(stg_status: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Daily line trend: readings, rounded mean, peak, rate and change from the previous observed day."""
    return disruption_trends_from_daily(aggregates.daily_severity(stg_status, threshold))


MART_STATION_RELIABILITY_COLUMNS = [
    "station_id", "station_name", "days_with_disruptions", "total_disruptions", "avg_daily_disruptions",
    "max_daily_disruptions", "disruption_rank", "reliability_grade",
]


def mart_station_reliability(stg_disruptions: DataFrame) -> DataFrame:
    """Station league: disruption days, totals, daily mean and max, rank and grade."""
    return station_reliability_from_daily(aggregates.station_daily_totals(stg_disruptions))


def station_reliability_from_daily(daily: DataFrame) -> DataFrame:
    """Station league rows from snapshots per station day."""
    totals = aggregates.station_totals_exact(daily)
    ranked = windows.rank_stations(totals)
    return ranked.select(
        "station_id",
        "station_name",
        "days_with_disruptions",
        F.col("total_disruptions").cast("long").alias("total_disruptions"),
        round_ratio("total_disruptions", "daily_rows", 2, precision=10).alias("avg_daily_disruptions"),
        F.col("max_daily_disruptions").cast("long").alias("max_daily_disruptions"),
        "disruption_rank",
        reliability_grade("total_disruptions").alias("reliability_grade"),
    )
