"""The hourly line performance mart kept current from the status stream.

Each micro-batch is aggregated per (line, hour, category) and appended to a
stored state of partial aggregates, whose runs are merged as they gather. The
mart rows of the dates that the batch touches are recomputed from the state and
replaced in one step. There is no watermark: a row that arrives
days late still lands in its own hour, as a full rebuild would count it.
Distinct categories survive the merge because the state keeps one row per
category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse import schemas
from railpulse.functions.measures import DISRUPTION_THRESHOLD
from railpulse.operators import aggregates, marts, staging
from railpulse.sources.runs import NO_DATE, PARTITION_COLUMN, RunTable, date_filter

STATE_KEYS = aggregates.HOURLY_KEYS + ["disruption_category"]


def partial_state(stg: DataFrame, threshold: int = DISRUPTION_THRESHOLD) -> DataFrame:
    """Per (line, name, hour, date, category): sum, count, max, min and disrupted count."""
    sev = F.col("status_severity")
    return stg.groupBy(*STATE_KEYS).agg(
        F.sum(sev.cast("long")).alias("severity_sum"),
        F.count(F.lit(1)).alias("readings"),
        F.max(sev).alias("max_severity"),
        F.min(sev).alias("min_severity"),
        F.count_if(sev > F.lit(threshold)).alias("disrupted_readings"),
    )


def merge_state(state: DataFrame) -> DataFrame:
    """Combine partial-state rows with the same key."""
    return state.groupBy(*STATE_KEYS).agg(
        F.sum("severity_sum").alias("severity_sum"),
        F.sum("readings").alias("readings"),
        F.max("max_severity").alias("max_severity"),
        F.min("min_severity").alias("min_severity"),
        F.sum("disrupted_readings").alias("disrupted_readings"),
    )


def mart_from_state(state: DataFrame) -> DataFrame:
    """Hourly mart rows from the per-category state."""
    hourly = state.groupBy(*aggregates.HOURLY_KEYS).agg(
        F.sum("severity_sum").alias("severity_sum"),
        F.sum("readings").alias("readings"),
        F.max("max_severity").alias("max_severity"),
        F.min("min_severity").alias("min_severity"),
        F.sum("disrupted_readings").alias("disrupted_readings"),
        F.count(F.lit(1)).alias("categories"),
    )
    return marts.line_performance_from_hourly(hourly)


def dates_of(rows: DataFrame) -> set[str]:
    """The UTC dates of some rows, as ISO text."""
    return {NO_DATE if r[0] is None else r[0].isoformat() for r in rows.select(PARTITION_COLUMN).distinct().collect()}


def replace_mart_dates(mart: RunTable, rows: DataFrame, dates: set[str]) -> None:
    """Replace the stored mart rows of ``dates`` by those among ``rows``."""
    if dates:
        mart.replace_dates(mart.newest(), dates, rows.where(date_filter(dates)))


class UpsertHours:
    """The ``foreachBatch`` body: add a batch to the state and replace the mart rows of the dates it touches.

    The state remembers the last batch it took in, so a batch that runs again
    after a failure counts no row twice. A new checkpoint needs a new state folder.
    """

    def __init__(self, state_path: str, mart_path: str):
        self.state_path = state_path
        self.mart_path = mart_path

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        state = RunTable(spark, self.state_path, merge_state)
        new = partial_state(staging.stg_line_status(batch)).persist()
        try:
            dates = dates_of(new)
            state.append(new, batch=epoch_id)
            if dates:
                touched = merge_state(state.rows().where(date_filter(dates)))
                replace_mart_dates(RunTable(spark, self.mart_path), mart_from_state(touched), dates)
        finally:
            new.unpersist()


def start_line_performance_stream(spark: SparkSession, status_path: str, state_path: str, mart_path: str,
                                  checkpoint: str, available_now: bool = False,
                                  processing_time: str | None = "15 minutes",
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream the raw status table into the stored hourly mart."""
    reader = spark.readStream.schema(schemas.LINE_STATUS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(status_path).writeStream.foreachBatch(UpsertHours(state_path, mart_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
