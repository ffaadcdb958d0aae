"""Ingestion jobs: landed responses -> validated, stamped raw rows -> raw tables.

Per feed the job decodes the successful responses and flattens them where
they were read, drops the rows of copies, rejects whole polls that would
write a null into a required column, gives every row a gap-free id and its
poll time, and appends the rows in one write job. JSON bodies are never
shuffled, only the flattened rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.functions import parse_iso_instant, utc_date
from railpulse.operators import flatten, sequence
from railpulse.sources import landing
from railpulse.sources.landing import text_or
from railpulse.sources.runs import PARTITION_COLUMN, RunTable

STATUS_RAW_COLUMNS = [
    "id", "batch_id", "record_no", "entry_no", "line_id", "line_name", "status_severity",
    "status_severity_description", "reason", "disruption_category", "disruption_description", "ingested_at",
]
ARRIVAL_RAW_COLUMNS = [
    "id", "batch_id", "record_no", "vehicle_id", "line_id", "line_name", "station_id", "station_name",
    "platform_name", "destination_id", "destination_name", "time_to_station", "expected_arrival", "ingested_at",
]
DISRUPTION_RAW_COLUMNS = [
    "id", "batch_id", "response_no", "record_no", "stop_no", "station_id", "station_name", "disruption_type",
    "category", "description", "additional_info", "ingested_at",
]


def successful_responses(landed: DataFrame, feed: str) -> DataFrame:
    """200 responses of ``feed`` with the parsed body ``v``, copies included.

    A body that does not parse has a null ``v`` and so yields no records;
    it is not filtered out here, which would parse every body twice.
    """
    return landing.decoded(landed.filter((F.col("feed") == feed) & (F.col("http_status") == 200)))


def _drop_polls(rows: DataFrame, key: str = "batch_id") -> DataFrame:
    """Remove every row of a poll in which any row is ``rejected``.

    The rejected poll ids are a small aggregate; the rows are filtered by a
    left anti join against it.
    """
    rejected = rows.where("rejected").select(key).distinct()
    return rows.join(rejected, key, "left_anti")


# ------------------------------------------------------------------ status

def status_records(landed: DataFrame) -> DataFrame:
    """The typed status records of each parseable 200 response."""
    return flatten.status_records(successful_responses(landed, "line_status"))


def status_entries(landed: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each status entry, copies dropped; no poll rejected."""
    entries = flatten.status_entries(status_records(landed)).where("position is not null")
    return entries.select("batch_id", "response_no", "record_no", "entry_no", *columns).distinct()


def flatten_line_status(landed: DataFrame) -> DataFrame:
    """One row per status entry, with defaults for absent keys; no poll rejected."""
    return status_entries(landed, "line_id", "line_name", "status_severity", "status_severity_description", "reason",
                          "disruption_category", "disruption_description").drop("response_no")


def enforce_required(landed: DataFrame) -> DataFrame:
    """Per status poll with any record: nulls its rows would put in required columns, and whether it is accepted."""
    nulls = F.aggregate("recs", F.lit(0), lambda n, r: n + flatten.status_record_nulls(r))
    per_response = status_records(landed).select(
        "batch_id", "response_no", nulls.alias("nulls"), landing.array_size(F.col("recs")).alias("records")).distinct()
    per_poll = per_response.groupBy("batch_id").agg(F.sum("nulls").alias("null_values"), F.sum("records").alias("records"))
    return per_poll.where("records > 0").select("batch_id", "null_values", (F.col("null_values") == 0).alias("accepted"))


def json_field_default(landed: DataFrame) -> DataFrame:
    """Per status entry: the state of the ``statusSeverity`` key and the value read."""
    return status_entries(landed, "key_state", "status_severity").drop("response_no")


def stamp_status(entries: DataFrame, start: Column | int = 1) -> DataFrame:
    """Give status entries their poll time and gap-free ids in poll and position order."""
    stamped = sequence.assign_ids(entries, ["batch_id", "response_no"], "position", start=start)
    return stamped.withColumn("ingested_at", F.col("fetched_at"))


def stamp_batch(landed: DataFrame) -> DataFrame:
    """Every status entry (no poll rejected) with its poll time and id."""
    entries = status_entries(landed, "position", "fetched_at")
    return stamp_status(entries).select("batch_id", "record_no", "entry_no", "ingested_at", "id")


def line_status_rows(landed: DataFrame, start: Column | int = 1, records: DataFrame | None = None) -> DataFrame:
    """Raw status rows of the accepted polls, stamped.

    ``records`` may carry the already flattened entries (see :func:`flattened`).
    """
    entries = _drop_polls(flattened(landed, "line_status") if records is None else records)
    return stamp_status(entries.where("position is not null"), start).select(*STATUS_RAW_COLUMNS)


# ---------------------------------------------------------------- arrivals

def arrival_records(landed: DataFrame) -> DataFrame:
    """Typed predictions of the parseable 200 arrival responses, copies included."""
    return flatten.arrival_records(successful_responses(landed, "line_arrivals"))


def flatten_arrivals(landed: DataFrame) -> DataFrame:
    """Predictions not departed (wait >= 0, or an explicit null wait) mapped to columns."""
    recs = arrival_records(landed).where(F.col("kept") | F.col("wait").isNull())
    cols = flatten.arrival_columns(F.col("p"))
    rows = recs.select("batch_id", "response_no", "record_no", *cols[:8], F.col("wait").alias("time_to_station"), cols[8])
    return rows.distinct().drop("response_no")


def drop_departed(arrivals: DataFrame) -> DataFrame:
    """Keep predictions with a wait of zero or more seconds."""
    return arrivals.filter(F.col("time_to_station") >= 0)


def parse_arrival_time(landed: DataFrame) -> DataFrame:
    """Every prediction's arrival text and its parsed UTC instant."""
    text = text_or(F.col("p")["expectedArrival"], None)
    rows = arrival_records(landed).select("batch_id", "response_no", "record_no", text.alias("raw_text")).distinct()
    return rows.select("batch_id", "record_no", "raw_text", parse_iso_instant(F.col("raw_text")).alias("expected_arrival"))


def ingest_metrics(landed: DataFrame) -> DataFrame:
    """Per arrivals poll and raw line id: predictions kept and dropped as departed."""
    line = text_or(F.col("p")["lineId"], "").alias("line_id")
    rows = arrival_records(landed).select("batch_id", "response_no", "record_no", line, "kept").distinct()
    return rows.groupBy("batch_id", "line_id").agg(
        F.count_if("kept").alias("kept"), F.count_if(~F.col("kept")).alias("dropped"))


def line_arrival_rows(landed: DataFrame, start: Column | int = 1, records: DataFrame | None = None) -> DataFrame:
    """Raw arrival rows of the accepted polls, departed predictions dropped, stamped."""
    rows = _drop_polls(flattened(landed, "line_arrivals") if records is None else records).where("not departed")
    stamped = sequence.assign_ids(rows, ["batch_id", "response_no"], "position", start=start)
    return stamped.withColumn("ingested_at", F.col("fetched_at")).select(*ARRIVAL_RAW_COLUMNS)


# ------------------------------------------------------------- disruptions

def disruption_rows(landed: DataFrame, directory: DataFrame) -> DataFrame:
    """Flattened disruption rows of every parseable 200 response, names resolved; nothing rejected."""
    return flatten.resolve_names(flattened(landed, "station_disruptions"), directory)


def flatten_disruptions(landed: DataFrame, directory: DataFrame) -> DataFrame:
    """One row per affected stop (or per parent code), with station names resolved."""
    return disruption_rows(landed, directory).select(
        "batch_id", "response_no", "record_no", "stop_no", "station_id", "station_name", "disruption_type",
        "category", "description", "additional_info",
    )


def station_disruption_rows(landed: DataFrame, directory: DataFrame, start: Column | int = 1,
                            records: DataFrame | None = None) -> DataFrame:
    """Raw disruption rows of the polls that neither failed nor hold a null required field."""
    rows = _drop_polls(flattened(landed, "station_disruptions") if records is None else records)
    good = landing.disruption_polls(landed).filter(~F.col("failed")).select("batch_id", "poll_time")
    rows = flatten.resolve_names(rows.join(good, "batch_id"), directory)
    stamped = sequence.assign_ids(rows, ["batch_id", "response_no"], "position", start=start)
    return stamped.withColumn("ingested_at", F.col("poll_time")).select(*DISRUPTION_RAW_COLUMNS)


# ------------------------------------------------------------------ append

def flattened(landed: DataFrame, feed: str) -> DataFrame:
    """The flattened rows of a feed, copies dropped, with ``rejected`` marking those that make their poll invalid."""
    if feed == "line_status":
        return flatten.status_entries(status_records(landed)).distinct()
    if feed == "line_arrivals":
        recs = arrival_records(landed).withColumn("rejected", flatten.arrival_record_rejects())
        return recs.select(
            "batch_id", "response_no", "record_no", "fetched_at", "position", "rejected", (~F.col("kept")).alias("departed"),
            *flatten.arrival_columns(F.col("p")), F.col("wait").alias("time_to_station")).distinct()
    if feed == "station_disruptions":
        return flatten.disruption_rows(successful_responses(landed, feed)).distinct()
    raise ValueError(f"unknown feed {feed!r}")


def stored_polls(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Poll ids already in a raw table that the landed responses could repeat.

    A replayed poll keeps its fetch times, so its rows sit in the date
    partitions of those times (or the day before, for a poll that spans
    midnight); only those partitions are read.
    """
    if PARTITION_COLUMN in stored.columns:
        days = [r[0] for r in landed.select(utc_date("fetched_at")).distinct().collect() if r[0] is not None]
        window = sorted({d for d in days} | {d - dt.timedelta(days=1) for d in days})
        stored = stored.filter(F.col(PARTITION_COLUMN).isin(window))
    return stored.select("batch_id").distinct()


@dataclass
class IngestReport:
    """What one ingest run appended to ``path``, and how many predictions it dropped as departed."""

    feed: str
    rows_appended: int
    path: str
    rows_dropped: int = 0


def ingest_feed(spark: SparkSession, landed: DataFrame, feed: str, raw_path: str,
                directory: DataFrame | None = None, rejected_path: str | None = None) -> IngestReport:
    """Turn landed responses of ``feed`` into raw rows and append them to ``raw_path``.

    New ids continue after the largest stored id. Polls already stored
    are skipped before ids are given, so a replay appends nothing. The ids of
    polls rejected for their values are written to ``rejected_path``, if given.
    """
    if feed == "station_disruptions" and directory is None:
        raise ValueError("the disruptions feed needs the station directory")
    rows = flattened(landed, feed)
    table = RunTable(spark, raw_path)
    version = table.newest()
    current = table.rows(version.runs)
    if current is not None:
        rows = rows.join(stored_polls(current, landed), "batch_id", "left_anti")
    # Poll rejection, ids, counts and the write all read the flattened rows; they
    # are kept for this run so that bodies are parsed once.
    rows = rows.persist()
    start = version.last_id + 1
    try:
        if feed == "line_status":
            new = line_status_rows(landed, start, rows)
        elif feed == "line_arrivals":
            new = line_arrival_rows(landed, start, rows)
        else:
            new = station_disruption_rows(landed, directory, start, rows)
        _, appended = table.append(new, version)
        dropped = _drop_polls(rows).where("departed").count() if "departed" in rows.columns else 0
        if rejected_path is not None:
            rows.where("rejected").select("batch_id").distinct().write.parquet(rejected_path)
        return IngestReport(feed, appended, raw_path, dropped)
    finally:
        rows.unpersist()
