"""The operations dashboard's datasets and the ordered report outputs, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.operators import aggregates, reports
from railpulse.plans.models import Models


def load_dashboard(m: Models) -> dict[str, DataFrame]:
    """Current line board, KPI row, trend summary, station league, top 20, hourly volume, heatmap."""
    league = reports.station_league(m.mart_station_reliability)
    summary = reports.line_disruption_summary(m.mart_disruption_trends)
    return {
        "line_board": reports.line_board(m.latest_per_line),
        "network_kpis": reports.network_kpis(m.latest_per_line, m.raw_line_status, m.mart_station_reliability),
        "line_disruption_summary": reports.line_summary_chart(summary),
        "station_league": league,
        "top_stations": reports.top_stations(league),
        "hourly_volume": reports.hourly_volume(m.raw_line_status),
        "severity_heatmap": reports.severity_heatmap(aggregates.hourly_severity(m.stg_line_status)),
    }


def ordered_outputs(m: Models) -> dict[str, DataFrame]:
    """Trends by newest date then line, stations by most disruptions, the line summary by lowest rate."""
    return {
        "mart_disruption_trends": reports.ordered_trends(m.mart_disruption_trends),
        "mart_station_reliability": reports.ordered_stations(m.mart_station_reliability),
        "line_disruption_summary": reports.line_summary_chart(reports.line_disruption_summary(m.mart_disruption_trends)),
    }


def write_datasets(spark: SparkSession, datasets: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each dataset to its own folder, in its order, and return all stored rows.

    ``place`` grows in the dataset's order (with gaps); ``content`` is the row as JSON.
    """
    stored = []
    for name, df in datasets.items():
        df.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{folder}/{name}")
        back = spark.read.parquet(f"{folder}/{name}")
        stored.append(back.select(F.lit(name).alias("dataset"), "place", F.to_json(F.struct(*df.columns)).alias("content")))
    out = stored[0]
    for rows in stored[1:]:
        out = out.unionAll(rows)
    return out
