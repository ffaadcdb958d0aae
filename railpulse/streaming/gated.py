"""Per micro-batch: append each feed's new rows, judge every poll, and add only the valid ones to the marts.

The marts come from stored partial aggregates. A micro-batch adds its valid
polls to them and replaces the mart rows of the dates these touch, so its cost
doesn't grow with the history. Rows of an invalid poll stay in the raw table
and out of the marts. Every decided poll leaves one report row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse import schemas
from railpulse.operators import aggregates, marts, quality, staging
from railpulse.plans import refresh
from railpulse.sources import tables
from railpulse.sources.raw import scan_raw
from railpulse.sources.runs import NO_DATE, PARTITION_COLUMN, RunTable, date_filter
from railpulse.streaming.ingest import IngestBatches, landed_stream
from railpulse.streaming.performance import dates_of, mart_from_state, merge_state, partial_state, replace_mart_dates

STAGE = {
    "line_status": staging.stg_line_status,
    "line_arrivals": staging.stg_line_arrivals,
    "station_disruptions": staging.stg_station_disruptions,
}
TESTS = {
    "line_status": refresh.STATUS_TESTS,
    "line_arrivals": refresh.ARRIVAL_TESTS,
    "station_disruptions": refresh.DISRUPTION_TESTS,
}


def daily_from_state(state: DataFrame) -> DataFrame:
    """Severity sums and counts per UTC date, line and name, from the hourly state."""
    return state.withColumnRenamed(PARTITION_COLUMN, "trend_date").groupBy(*aggregates.DAILY_KEYS).agg(
        F.sum("severity_sum").alias("severity_sum"), F.sum("readings").alias("readings"),
        F.max("max_severity").alias("max_severity"), F.min("min_severity").alias("min_severity"),
        F.sum("disrupted_readings").alias("disrupted_readings"),
        F.count_distinct("disruption_category").alias("categories"))


def following_dates(trends: DataFrame, dates: set[str]) -> set[str]:
    """``dates`` and each line's next observed date, whose change from the day before they decide."""
    order = Window.partitionBy("line_id").orderBy(F.col("trend_date").asc_nulls_last(), F.col("line_name").asc_nulls_last())
    days = trends.withColumn(PARTITION_COLUMN, F.lag("trend_date").over(order))
    after = days.where(date_filter(dates - {NO_DATE})).select(F.col("trend_date").alias(PARTITION_COLUMN))
    return dates | dates_of(after)


def merge_station_days(state: DataFrame) -> DataFrame:
    """Combine snapshot counts of the same station day."""
    return state.groupBy(*aggregates.STATION_KEYS, "disruption_date", PARTITION_COLUMN).agg(
        F.sum("daily_disruptions").alias("daily_disruptions"))


class GatedRefresh:
    """The ``foreachBatch`` body. Raw tables, state and marts lie under ``root``; read the daily and hourly marts with ``mart``."""

    def __init__(self, root: str, directory: DataFrame, feeds: tuple[str, ...] = schemas.FEEDS, database: str = "marts"):
        self.root = root.rstrip("/")
        self.ingest = IngestBatches(f"{self.root}/raw", directory, feeds)
        self.database = database

    def mart(self, spark: SparkSession, name: str) -> RunTable:
        """The stored mart ``name``, replaced by dates."""
        return RunTable(spark, f"{self.root}/marts/{name}")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        self.ingest(batch, epoch_id)
        for feed in self.ingest.feeds:
            polls = self.ingest.polls(batch, epoch_id, feed).persist()
            report = self._refresh(spark, feed, polls, epoch_id)
            report.write.mode("overwrite").parquet(f"{self.root}/reports/batch={epoch_id}/part={feed}")
            polls.unpersist()
        batch.unpersist()

    def _refresh(self, spark: SparkSession, feed: str, polls: DataFrame, epoch_id: int) -> DataFrame:
        """Judge the polls, add the valid ones to the feed's marts and test them; returns the report."""
        stored = tables.stored_rows(spark, self.ingest.path(feed))
        if stored is None:
            judged = polls.select("batch_id", F.lit(0).alias("rows"), F.lit(False).alias("valid"))
            rows = None
        else:
            rows = stored.where(date_filter(dates_of(polls))).join(polls.select("batch_id"), "batch_id", "left_semi")
            counts = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"), quality.valid_poll(feed).alias("valid"))
            judged = polls.join(counts, "batch_id", "left")
            if feed == "station_disruptions":
                # A poll without a disruption is good news once the feed has shown any.
                judged = judged.withColumn("valid", F.col("batch_id") >= stored.agg(F.min("batch_id")).scalar())
        judged = judged.select("batch_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows_appended"),
                               F.coalesce("valid", F.lit(False)).alias("valid")).persist()
        good = None if rows is None else scan_raw(rows.join(judged.where("valid"), "batch_id", "left_semi"), feed, True)
        failed = 0 if good is None else self._merge(spark, feed, STAGE[feed](good), epoch_id)
        return judged.select(
            F.lit(epoch_id).cast("long").alias("epoch_id"), F.lit(feed).alias("feed"), "batch_id", "rows_appended", "valid",
            (F.col("valid") & (F.lit(feed) != "line_arrivals")).alias("refreshed"), F.lit(failed).cast("long").alias("failed_tests"))

    def _merge(self, spark: SparkSession, feed: str, staged: DataFrame, epoch_id: int) -> int:
        """Add staged rows to the feed's state, replace the mart rows that change, and count the data tests that fail."""
        staged = staged.persist()
        models = {f"stg_{feed}": staged}
        if feed == "line_status":
            state = RunTable(spark, f"{self.root}/state/{feed}", merge_state)
            state.append(partial_state(staged), batch=epoch_id)
            dates = dates_of(staged)
            if dates:
                hours = mart_from_state(merge_state(state.rows().where(date_filter(dates))))
                replace_mart_dates(self.mart(spark, "mart_line_performance"), hours, dates)
                trends = marts.disruption_trends_from_daily(daily_from_state(state.rows()))
                replace_mart_dates(self.mart(spark, "mart_disruption_trends"),
                                   trends.withColumn(PARTITION_COLUMN, F.col("trend_date")), following_dates(trends, dates))
        if feed == "station_disruptions":
            state = RunTable(spark, f"{self.root}/state/{feed}", merge_station_days)
            days = aggregates.station_daily_totals(staged).withColumn(PARTITION_COLUMN, F.col("disruption_date"))
            state.append(days, batch=epoch_id)
            if state.newest().runs:
                mart = marts.station_reliability_from_daily(merge_station_days(state.rows()).drop(PARTITION_COLUMN))
                folder = tables.replace_table(spark, mart, f"{self.root}/marts", "mart_station_reliability", self.database)
                models["mart_station_reliability"] = spark.read.parquet(folder)
        failed = refresh.count_failed(quality.run_rules(models, [rule for rule in TESTS[feed] if rule.model in models]))
        staged.unpersist()
        return failed


def start_gated_refresh(spark: SparkSession, landing_path: str, root: str, directory: DataFrame, checkpoint: str,
                        available_now: bool = False, processing_time: str = "15 minutes",
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the gated refresh of all feeds over the landing stream."""
    stream = landed_stream(spark, landing_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(GatedRefresh(root, directory)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
