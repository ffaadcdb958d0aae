"""Continuous ingestion of landed responses into the raw tables.

The landing folder is read as a file stream with its declared schema; each
micro-batch runs the batch ingest of every feed inside ``foreachBatch``.
Progress is checkpointed, and appends skip polls already stored, so a
micro-batch replayed after a restart adds nothing.

A disruption poll lands as five responses that may arrive in different
micro-batches. It is decided when all five are there or one has failed (nothing
is asked after a failure, so fewer than five may ever come). Responses of open
polls are carried to the next micro-batch; the ids of decided polls are kept in a
small table, so that late copies of their responses add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from railpulse import schemas
from railpulse.functions import utc_date
from railpulse.plans import ingest
from railpulse.sources import landing, tables
from railpulse.sources.runs import PARTITION_COLUMN, RunTable

RESPONSES_PER_DISRUPTION_POLL = 5
LINE_CADENCE = "15 minutes"
STATION_CADENCE = "30 minutes"


def landed_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing table as a stream of new files, with the declared schema."""
    reader = spark.readStream.schema(schemas.FEED_RESPONSES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def decided_polls(responses: DataFrame, per_poll: int = RESPONSES_PER_DISRUPTION_POLL) -> DataFrame:
    """Disruption polls that are complete or have a failed response, with the earliest date of their responses.

    Only the bodies of incomplete polls are parsed.
    """
    polls = responses.groupBy("batch_id").agg(
        F.count_distinct("response_no").alias("responses"), F.min(utc_date("fetched_at")).alias(PARTITION_COLUMN))
    complete = polls.where(F.col("responses") >= per_poll).drop("responses")
    open_polls = responses.join(polls.where(F.col("responses") < per_poll), "batch_id", "left_semi")
    failed = landing.poll_outcomes(open_polls, "station_disruptions").where("failed")
    return complete.unionByName(failed.select("batch_id", utc_date("poll_time").alias(PARTITION_COLUMN)))


class IngestBatches:
    """The ``foreachBatch`` body of the ingestion stream."""

    def __init__(self, raw_root: str, directory: DataFrame, feeds: tuple[str, ...] = schemas.FEEDS):
        self.raw_root = raw_root.rstrip("/")
        self.directory = directory
        self.feeds = feeds

    def path(self, feed: str) -> str:
        return f"{self.raw_root}/{feed}"

    def __call__(self, batch: DataFrame, epoch_id: int) -> dict[str, int]:
        """Ingest the batch; returns the rows appended for each feed."""
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            appended = {}
            for feed in self.feeds:
                if feed == "station_disruptions":
                    report = self._disruptions(spark, batch, epoch_id)
                else:
                    report = ingest.ingest_feed(spark, batch.filter(F.col("feed") == feed), feed, self.path(feed))
                appended[feed] = report.rows_appended
            return appended
        finally:
            batch.unpersist()

    def _pending(self, epoch_id: int) -> str:
        return f"{self.raw_root}/_pending_disruptions/epoch={epoch_id}"

    def _decided(self, spark: SparkSession) -> RunTable:
        return RunTable(spark, f"{self.raw_root}/_decided_disruptions")

    def _disruptions(self, spark: SparkSession, batch: DataFrame, epoch_id: int) -> ingest.IngestReport:
        responses = batch.filter(F.col("feed") == "station_disruptions")
        carried = tables.existing_ids(spark, self._pending(epoch_id - 1)) if epoch_id > 0 else None
        if carried is not None:
            responses = responses.unionByName(carried.select(*responses.columns))
        decided = self._decided(spark)
        earlier = decided.rows()
        if earlier is not None:
            responses = responses.join(earlier.where(F.col("epoch") < epoch_id), "batch_id", "left_anti")
        closed = decided_polls(responses).withColumn("epoch", F.lit(epoch_id)).persist()
        try:
            ready = responses.join(closed, "batch_id", "left_semi")
            report = ingest.ingest_feed(spark, ready, "station_disruptions", self.path("station_disruptions"), self.directory)
            responses.join(closed, "batch_id", "left_anti").write.mode("overwrite").parquet(self._pending(epoch_id))
            decided.append(closed, batch=epoch_id)
            return report
        finally:
            closed.unpersist()

    def polls(self, batch: DataFrame, epoch_id: int, feed: str) -> DataFrame:
        """The polls of a feed that an ingested micro-batch has decided: ``batch_id`` and the date of their rows."""
        if feed == "station_disruptions":
            decided = self._decided(batch.sparkSession).rows()
            if decided is not None:
                return decided.where(F.col("epoch") == epoch_id).select("batch_id", PARTITION_COLUMN)
            batch = batch.where("false")
        return batch.where(F.col("feed") == feed).groupBy("batch_id").agg(
            F.min(utc_date("fetched_at")).alias(PARTITION_COLUMN))


def start_ingest_stream(spark: SparkSession, landing_path: str, raw_root: str, directory: DataFrame,
                        checkpoint: str, feeds: tuple[str, ...] = schemas.FEEDS,
                        processing_time: str | None = None, available_now: bool = False,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start one ingestion stream for ``feeds`` with its own checkpoint."""
    stream = landed_stream(spark, landing_path, max_files_per_trigger).filter(F.col("feed").isin(list(feeds)))
    writer = stream.writeStream.foreachBatch(IngestBatches(raw_root, directory, feeds)).option(
        "checkpointLocation", checkpoint
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_scheduled_ingest(spark: SparkSession, landing_path: str, raw_root: str, directory: DataFrame,
                           checkpoint_root: str) -> list[StreamingQuery]:
    """Production cadence: lines every 15 minutes, stations every 30, each checkpointed apart."""
    root = checkpoint_root.rstrip("/")
    return [
        start_ingest_stream(spark, landing_path, raw_root, directory, f"{root}/lines",
                            ("line_status", "line_arrivals"), processing_time=LINE_CADENCE),
        start_ingest_stream(spark, landing_path, raw_root, directory, f"{root}/stations",
                            ("station_disruptions",), processing_time=STATION_CADENCE),
    ]


def appended_rows(spark: SparkSession, raw_root: str, feeds: tuple[str, ...] = schemas.FEEDS) -> DataFrame:
    """Rows stored per feed under ``raw_root`` (0 for a feed never written)."""
    parts = []
    for feed in feeds:
        stored = tables.stored_rows(spark, f"{raw_root.rstrip('/')}/{feed}")
        if stored is not None:
            parts.append(stored.agg(F.count(F.lit(1)).alias("rows_appended"))
                         .select(F.lit(feed).alias("feed"), "rows_appended"))
        else:
            parts.append(spark.createDataFrame([(feed, 0)], "feed string, rows_appended bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
