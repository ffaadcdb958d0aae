"""Datasets behind the operations dashboard and operator reports.

All reshaping that a dashboard would do client-side (top 20, pivots,
headline counts) is done here in Spark, so only final rows leave the
cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.functions import hour_of_day, utc_hour
from railpulse.operators import windows


def line_disruption_summary(trends: DataFrame) -> DataFrame:
    """Per line name over the daily trend mart: summed daily rates, mean of rounded means, peak.

    The mean of the rounded daily means is taken from their exact sum in
    hundredths, so it is the nearest double to the true mean.
    """
    return trends.groupBy("line_name").agg(
        F.sum("disruption_rate_pct").cast("decimal(20,1)").alias("total_disruption_rate"),
        (F.sum((F.col("avg_severity") * 100).cast("long")) / (F.count("avg_severity") * 100))
        .cast("double").alias("avg_severity"),
        F.max("peak_severity").alias("peak_severity"),
    )


def line_summary_chart(summary: DataFrame) -> DataFrame:
    """The summary as its bar chart shows it: by total rate, lowest first."""
    return summary.orderBy(F.col("total_disruption_rate").asc_nulls_first(), "line_name")


def hourly_volume(raw_status: DataFrame) -> DataFrame:
    """Raw status rows per UTC hour of ingestion, oldest first; empty hours are absent."""
    return (
        raw_status.groupBy(utc_hour("ingested_at").alias("hour"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("hour").asc_nulls_last())
    )


def severity_heatmap(hourly: DataFrame) -> DataFrame:
    """Long form of the line-name by hour-of-day matrix of mean hourly severity.

    Each hourly row weighs the same; hours never observed for a line have no
    row. Given per-hour ``severity_sum`` and ``readings``, the hourly means
    are summed as 18-decimal fractions, so the result does not depend on the
    order in which partitions are combined; otherwise the ``avg_severity``
    doubles are averaged.
    """
    keys = [F.col("line_name"), hour_of_day("ingested_hour").alias("hour_of_day")]
    hourly = hourly.where("ingested_hour is not null")
    if "severity_sum" in hourly.columns:
        mean = (F.col("severity_sum").cast("decimal(20,0)") / F.col("readings").cast("decimal(20,0)"))
        return hourly.groupBy(*keys).agg(
            (F.sum(mean) / F.count(F.lit(1)).cast("decimal(20,0)")).cast("double").alias("mean_severity")
        )
    return hourly.groupBy(*keys).agg(F.avg("avg_severity").alias("mean_severity"))


def severity_matrix(heatmap: DataFrame) -> DataFrame:
    """The heatmap as a matrix: one row per line name, columns ``0`` to ``23``; hours never observed are null."""
    return heatmap.groupBy("line_name").pivot("hour_of_day", list(range(24))).agg(F.first("mean_severity"))


def network_kpis(latest: DataFrame, raw_status: DataFrame, stations: DataFrame) -> DataFrame:
    """One row of headline counts; every count is 0, never null, on empty input.

    The three inputs are tagged and unioned into one global aggregate, which
    Spark combines per partition before a single tiny exchange.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    parts = [
        latest.select(one.alias("lm"), F.when(F.col("service_status") != "Good", one).otherwise(zero).alias("li"),
                      zero.alias("sr"), zero.alias("sl")),
        raw_status.select(zero.alias("lm"), zero.alias("li"), one.alias("sr"), zero.alias("sl")),
        stations.select(zero.alias("lm"), zero.alias("li"), zero.alias("sr"), one.alias("sl")),
    ]
    tagged = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return tagged.agg(
        F.coalesce(F.sum("lm"), zero).alias("lines_monitored"),
        F.coalesce(F.sum("li"), zero).alias("lines_with_issues"),
        F.coalesce(F.sum("sr"), zero).alias("status_rows"),
        F.coalesce(F.sum("sl"), zero).alias("stations_listed"),
    )


def station_league(stations: DataFrame) -> DataFrame:
    """The station reliability table for the dashboard, by rank."""
    return stations.select(
        "station_id", "station_name", "total_disruptions", "avg_daily_disruptions", "disruption_rank",
        "reliability_grade",
    ).orderBy("disruption_rank", "station_id", "station_name")


def top_stations(league: DataFrame, k: int = 20) -> DataFrame:
    """The first ``k`` rows of the league (the least reliable), cutting through ties."""
    return league.orderBy("disruption_rank", "station_id", "station_name").limit(k)


def line_board(latest: DataFrame) -> DataFrame:
    """Newest row per line sorted by name; a missing score or rate shows as 0."""
    return latest.select(
        "line_id",
        "line_name",
        F.coalesce("health_score", F.lit(0).cast("decimal(4,1)")).cast("decimal(4,1)").alias("health_score"),
        "service_status",
        F.coalesce("disruption_rate_pct", F.lit(0).cast("decimal(4,1)")).cast("decimal(4,1)").alias("disruption_rate_pct"),
        "ingested_hour",
    ).orderBy(F.col("line_name").asc_nulls_last(), "line_id")


def ordered_trends(trends: DataFrame) -> DataFrame:
    """The trend mart by date, newest first, then line id."""
    return trends.orderBy(F.col("trend_date").desc_nulls_first(), F.col("line_id").asc_nulls_last(), "line_name")


def ordered_stations(stations: DataFrame) -> DataFrame:
    """The station mart by total disruptions, most first."""
    return stations.orderBy(F.col("total_disruptions").desc_nulls_first(), "station_id", "station_name")


def feed_overview(raw_tables: dict[str, DataFrame], performance: DataFrame) -> DataFrame:
    """Row count of each raw table, then every hourly mart row's line, score and status.

    Sorted by score, highest first; the table rows (no score) come first.
    """
    null_ts = F.lit(None).cast("timestamp")
    null_score = F.lit(None).cast("decimal(4,1)")
    null_text = F.lit(None).cast("string")
    counts = None
    for name, df in raw_tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("table").alias("kind"), F.lit(name).alias("name"), null_ts.alias("hour"), "rows",
            null_score.alias("health_score"), null_text.alias("service_status"),
        )
        counts = part if counts is None else counts.unionByName(part)
    scores = performance.select(
        F.lit("score").alias("kind"), F.col("line_id").alias("name"), F.col("ingested_hour").alias("hour"),
        F.lit(None).cast("long").alias("rows"), "health_score", "service_status",
    )
    return counts.unionByName(scores).orderBy(F.col("health_score").desc_nulls_first(), "kind", "name", "hour")


def disruption_frequency(daily: DataFrame, as_of: dt.date, days: int = 7) -> DataFrame:
    """Disrupted readings per line summed over the ``days`` dates ending at ``as_of``."""
    start = as_of - dt.timedelta(days=days - 1)
    window_rows = daily.filter((F.col("trend_date") >= F.lit(start)) & (F.col("trend_date") <= F.lit(as_of)))
    return window_rows.groupBy("line_id", "line_name").agg(
        F.sum("disrupted_readings").cast("long").alias("disrupted_readings"),
        F.count_distinct("trend_date").alias("days_observed"),
    )


def avg_severity_by_line(stg_status: DataFrame) -> DataFrame:
    """Mean severity per line id and name, every staged reading weighing the same."""
    return stg_status.groupBy("line_id", "line_name").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("status_severity").cast("double").alias("avg_severity"),
    )


def status_as_of(stg_status: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each line's newest snapshot at or before ``instant``: all of its entries.

    The newest time per line is a small aggregate joined back on (line, time),
    so a line with many rows is never gathered into one task.
    """
    before = stg_status.filter(F.col("_loaded_at") <= F.lit(instant))
    newest = before.groupBy(F.col("line_id").alias("_line")).agg(F.max("_loaded_at").alias("_newest"))
    picked = before.join(
        newest, (F.col("line_id") == F.col("_line")) & (F.col("_loaded_at") == F.col("_newest")), "left_semi"
    )
    return picked.select(
        "id", "line_id", F.col("_loaded_at").alias("ingested_at"), "status_severity", "status_description"
    )


def label_counts(df: DataFrame, label: str, count_name: str) -> DataFrame:
    """Rows per label value."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias(count_name))


def latest_board(performance: DataFrame) -> DataFrame:
    """The dashboard's current status rows (newest hourly row per line)."""
    return windows.latest_per_line(performance)
