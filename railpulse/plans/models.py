"""The model graph: raw tables -> staged views -> marts, as lazy DataFrames.

``Models`` resolves each model once per job from a folder of raw tables
(``<dir>/<name>.parquet``), so a job that needs several marts shares the
same staged plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators import marts, staging, windows
from railpulse.sources.raw import read_raw


class Models:
    """Lazy access to the raw, staged and mart models of one set of raw tables."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Any table of the folder, as stored."""
        return self.spark.read.parquet(f"{self.tables_dir}/{name}.parquet")

    @cached_property
    def raw_line_status(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "line_status")

    @cached_property
    def raw_line_arrivals(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "line_arrivals")

    @cached_property
    def raw_station_disruptions(self) -> DataFrame:
        return read_raw(self.spark, self.tables_dir, "station_disruptions")

    @cached_property
    def station_directory(self) -> DataFrame:
        return self.table("station_directory")

    @cached_property
    def feed_responses(self) -> DataFrame:
        from railpulse.sources.landing import read_landed

        return read_landed(self.spark, f"{self.tables_dir}/feed_responses.parquet")

    @cached_property
    def stg_line_status(self) -> DataFrame:
        return staging.stg_line_status(self.raw_line_status)

    @cached_property
    def stg_line_arrivals(self) -> DataFrame:
        return staging.stg_line_arrivals(self.raw_line_arrivals)

    @cached_property
    def stg_station_disruptions(self) -> DataFrame:
        return staging.stg_station_disruptions(self.raw_station_disruptions)

    @cached_property
    def mart_line_performance(self) -> DataFrame:
        return marts.mart_line_performance(self.stg_line_status)

    @cached_property
    def mart_disruption_trends(self) -> DataFrame:
        return marts.mart_disruption_trends(self.stg_line_status)

    @cached_property
    def mart_station_reliability(self) -> DataFrame:
        return marts.mart_station_reliability(self.stg_station_disruptions)

    @cached_property
    def latest_per_line(self) -> DataFrame:
        return windows.latest_per_line(self.mart_line_performance)

    def raw(self) -> dict[str, DataFrame]:
        return {
            "line_status": self.raw_line_status,
            "line_arrivals": self.raw_line_arrivals,
            "station_disruptions": self.raw_station_disruptions,
        }

    def staged(self) -> dict[str, DataFrame]:
        return {
            "stg_line_status": self.stg_line_status,
            "stg_line_arrivals": self.stg_line_arrivals,
            "stg_station_disruptions": self.stg_station_disruptions,
        }

    def marts(self) -> dict[str, DataFrame]:
        return {
            "mart_line_performance": self.mart_line_performance,
            "mart_disruption_trends": self.mart_disruption_trends,
            "mart_station_reliability": self.mart_station_reliability,
        }

    def store_marts(self, folder: str) -> None:
        """Write the marts under ``folder`` and read them from there from now on, so that a job computes each once."""
        for name, mart in self.marts().items():
            mart.write.parquet(f"{folder}/{name}")
            setattr(self, name, self.spark.read.parquet(f"{folder}/{name}"))
