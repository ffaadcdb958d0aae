"""Streaming jobs over a folder of tables, run until the available input is processed.

Each job starts its stream, lets it consume everything that has landed,
stops, and starts again from its checkpoint (nothing new must happen),
then returns what the stream wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railpulse.operators.marts import MART_LINE_PERFORMANCE_COLUMNS
from railpulse.plans.models import Models
from railpulse.session import run_dir
from railpulse.sources.tables import stored_rows
from railpulse.streaming.alerts import start_status_alerts, stored_alerts
from railpulse.streaming.gated import start_gated_refresh
from railpulse.streaming.ingest import appended_rows, start_ingest_stream
from railpulse.streaming.performance import start_line_performance_stream


def file_stream_path(path: str) -> str:
    """A path a file stream can watch: a folder as it is, a single file as a one-file glob.

    File streams list a folder; bracketing the last character of a file
    name makes a pattern that matches exactly that file.
    """
    if path.endswith("/") or "." not in path.rsplit("/", 1)[-1]:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def _run_twice(start) -> None:
    for _ in range(2):
        q = start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream landed responses into the three raw tables; rows appended per feed."""
    m = Models(spark, tables_dir)
    out = run_dir(spark, "stream-ingest")
    _run_twice(lambda: start_ingest_stream(
        spark, file_stream_path(f"{m.tables_dir}/feed_responses.parquet"), f"{out}/raw", m.station_directory,
        f"{out}/_checkpoint", available_now=True,
    ))
    return appended_rows(spark, f"{out}/raw")


def stream_line_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw status table into the hourly mart; returns the stored mart."""
    m = Models(spark, tables_dir)
    out = run_dir(spark, "stream-performance")
    _run_twice(lambda: start_line_performance_stream(
        spark, file_stream_path(f"{m.tables_dir}/line_status.parquet"), f"{out}/state", f"{out}/mart", f"{out}/_checkpoint",
        available_now=True,
    ))
    return stored_rows(spark, f"{out}/mart").select(*MART_LINE_PERFORMANCE_COLUMNS)


def stream_gated_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gated refresh over the landed responses; one report row per poll."""
    m = Models(spark, tables_dir)
    out = run_dir(spark, "stream-gated")
    _run_twice(lambda: start_gated_refresh(
        spark, file_stream_path(f"{m.tables_dir}/feed_responses.parquet"), out, m.station_directory, f"{out}/_checkpoint",
        available_now=True,
    ))
    return spark.read.parquet(f"{out}/reports").drop("batch", "part")


def stream_status_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the raw status table into alerts on changed statuses; returns all alerts."""
    out = run_dir(spark, "stream-alerts")
    _run_twice(lambda: start_status_alerts(
        spark, file_stream_path(f"{Models(spark, tables_dir).tables_dir}/line_status.parquet"), f"{out}/state", f"{out}/alerts",
        f"{out}/_checkpoint", available_now=True,
    ))
    return stored_alerts(spark, f"{out}/alerts")
