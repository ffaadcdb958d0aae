"""Alerts on changes of a line's status, from the raw status table read as a stream.

Each micro-batch is first reduced to one snapshot per line and poll. Snapshots
are compared in the order in which they arrived, starting from the line's last
status, which is kept from batch to batch. One that is older than what has been
seen of its line changes nothing, so late and repeated polls raise no alert.

Alerts are stored before the new last statuses. If a job stops between the two,
the batch runs again from the old statuses and finds its alerts already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse import schemas
from railpulse.operators.history import status_snapshots
from railpulse.sources.runs import RunTable

ALERTS = "line_id string, ingested_at timestamp, old_severities string, new_severities string"


def last_status(snapshots: DataFrame) -> DataFrame:
    """The newest snapshot of each line."""
    return snapshots.groupBy("line_id").agg(
        F.max_by("status_severities", "ingested_at").alias("status_severities"), F.max("ingested_at").alias("ingested_at"))


def follow_status(raw_status: DataFrame, last: DataFrame | None = None) -> DataFrame:
    """The snapshots that were news when they arrived, each with the line's status before it.

    ``last`` holds one snapshot per line from before these rows; those come back
    too, without an earlier status. All rows of a poll must be among the same rows.
    """
    arrived = status_snapshots(raw_status)
    if last is not None:
        arrived = last.withColumn("first_id", F.lit(None).cast("long")).unionByName(arrived)
    in_order = Window.partitionBy("line_id").orderBy(F.asc_nulls_first("first_id"))
    newest_before = F.max("ingested_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (arrived.withColumn("newest_before", newest_before)
            .where("newest_before is null or ingested_at > newest_before")
            .select("line_id", "ingested_at", "status_severities", F.lag("status_severities").over(in_order).alias("old_severities")))


def status_changes(followed: DataFrame) -> DataFrame:
    """One alert for each snapshot whose status differs from the one before; a line's first raises none."""
    return followed.where("old_severities <> status_severities").select(
        "line_id", "ingested_at", "old_severities", F.col("status_severities").alias("new_severities"))


class RaiseAlerts:
    """The ``foreachBatch`` body: store the alerts of a batch, then each line's last status."""

    def __init__(self, state_path: str, alerts_path: str):
        self.state_path = state_path
        self.alerts_path = alerts_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = RunTable(spark, self.state_path, last_status)
        before = state.newest()
        if epoch_id <= before.last_batch:
            return
        stored = state.rows(before.runs)
        followed = follow_status(batch, None if stored is None else last_status(stored)).persist()
        try:
            RunTable(spark, self.alerts_path).append(status_changes(followed), batch=epoch_id)
            state.append(last_status(followed), before, batch=epoch_id)
        finally:
            followed.unpersist()


def stored_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """All alerts raised so far."""
    rows = RunTable(spark, alerts_path).rows()
    columns = ["line_id", "ingested_at", "old_severities", "new_severities"]
    return spark.createDataFrame([], ALERTS) if rows is None else rows.select(*columns)


def start_status_alerts(spark: SparkSession, status_path: str, state_path: str, alerts_path: str, checkpoint: str,
                        available_now: bool = False, processing_time: str = "1 minute",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow the raw status table and store an alert whenever a line's status changes."""
    reader = spark.readStream.schema(schemas.LINE_STATUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(status_path).writeStream.foreachBatch(RaiseAlerts(state_path, alerts_path)).option(
        "checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
