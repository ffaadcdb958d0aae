"""Upkeep of the raw tables: retention, merging of small files, and repair.

Each job writes its rows first and puts them in place in one step, so readers
see either the old or the new rows, and a job that stops at any point has
changed nothing. Only dates with something to do are rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.session import run_dir
from railpulse.sources.runs import NO_DATE, PARTITION_COLUMN, RunTable, date_filter

TARGET_SIZE = 128 * 1024 * 1024
FEW_KEYS = 4_000_000

# What no row of a raw table may hold.
INVALID_ROWS = {
    "line_status": "status_severity NOT BETWEEN 0 AND 20 OR ingested_at IS NULL",
    "line_arrivals": "time_to_station < 0",
    "station_disruptions": "false",
}


def apply_retention(table: RunTable, as_of: dt.datetime, days: int = 90) -> dict[str, int]:
    """Remove rows older than ``days`` before ``as_of``; rows at the bound or without a time stay.

    Whole expired dates leave the table without being read; only the date of
    the bound is rewritten. Returns the rows kept and removed.
    """
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    bound = as_of - dt.timedelta(days=days)
    last = bound.astimezone(dt.timezone.utc).date().isoformat()
    version = table.newest()
    rows = table.rows(version.runs)
    if rows is None:
        return {"rows_kept": 0, "rows_removed": 0}
    old = {d for d in version.dates if NO_DATE < d <= last}
    total = rows.count()
    removed = rows.where(date_filter(old)).agg(F.count_if(F.col("ingested_at") < F.lit(bound))).first()[0] if old else 0
    if removed:
        kept = rows.where(date_filter({last}) & (F.col("ingested_at") >= F.lit(bound))) if last in old else None
        table.replace_dates(version, old, kept)
    return {"rows_kept": total - removed, "rows_removed": removed}


def files_by_date(rows: DataFrame) -> DataFrame:
    """Rows, data files and bytes of each date; reads no column."""
    per_file = rows.groupBy(PARTITION_COLUMN, "_metadata.file_path").agg(
        F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("bytes"))
    return per_file.groupBy(PARTITION_COLUMN).agg(
        F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"))


def merge_small_files(table: RunTable, target_size: int = TARGET_SIZE) -> None:
    """Rewrite each date that has more files than its size asks for into files of about ``target_size`` bytes."""
    version = table.newest()
    rows = table.rows(version.runs)
    if rows is None:
        return
    wanted = F.greatest(F.ceil(F.col("bytes") / target_size), F.lit(1)).cast("int")
    dates = files_by_date(rows).select(F.col(PARTITION_COLUMN).alias("_date"), wanted.alias("_files"), "files") \
        .where("files > _files").drop("files").collect()
    if not dates:
        return
    session = rows.sparkSession
    spread = session.createDataFrame(dates, "_date date, _files int")
    names = {NO_DATE if r["_date"] is None else r["_date"].isoformat() for r in dates}
    small = rows.where(date_filter(names)).join(spread, F.col(PARTITION_COLUMN).eqNullSafe(F.col("_date")))
    dealt = small.withColumn("_file", F.pmod(F.xxhash64("id"), F.col("_files"))).drop("_date", "_files")
    table.replace_dates(version, names, dealt, spread=("_file",), level=max(run.level for run in version.runs))


def stored_keys(keys: DataFrame, few: int = FEW_KEYS) -> DataFrame:
    """A column of numbers, computed once. If they are few, joins send them to all tasks and leave the other side's rows in place."""
    folder = run_dir(keys.sparkSession, "repair-keys")
    keys.write.parquet(folder)
    stored = keys.sparkSession.read.parquet(folder)
    return F.broadcast(stored) if stored.count() <= few else stored


def repeated_rows(rows: DataFrame, few: int = FEW_KEYS) -> DataFrame:
    """The ids of rows that equal another row with a smaller id in every other column.

    All rows are compared by a hash first, so texts are shuffled only for rows that have a likely copy.
    """
    values = [c for c in rows.columns if c not in ("id", PARTITION_COLUMN)]
    hashed = rows.withColumn("_hash", F.xxhash64(*values))
    likely = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select("_hash")
    suspects = hashed.join(stored_keys(likely, few), "_hash", "left_semi")
    first = suspects.groupBy("_hash", *values).agg(F.min("id").alias("id"))
    return suspects.select("id").join(first.select("id"), "id", "left_anti")


def repair(table: RunTable, invalid: Column | str, quarantine: str, few: int = FEW_KEYS) -> DataFrame:
    """Move copies and invalid rows from the table to the folder ``quarantine``; returns them with their ``reason``.

    Of copies the row with the smallest id stays, unless it is ``invalid`` itself. With up to ``few`` rows to
    remove, the rows that stay are shuffled only once, to be written by date.
    """
    version = table.newest()
    rows = table.rows(version.runs)
    repeated = stored_keys(repeated_rows(rows, few), few).withColumn("repeated", F.lit(True))
    condition = F.expr(invalid) if isinstance(invalid, str) else invalid
    reason = F.when(F.col("repeated"), "repeated").when(condition, "invalid")
    rows.join(repeated, "id", "left").withColumn("reason", reason).drop("repeated").where("reason IS NOT NULL") \
        .write.parquet(quarantine)
    removed = rows.sparkSession.read.parquet(quarantine)
    dates = {NO_DATE if r[0] is None else r[0].isoformat() for r in removed.select(PARTITION_COLUMN).distinct().collect()}
    if dates:
        kept = rows.where(date_filter(dates)).join(stored_keys(removed.select("id"), few), "id", "left_anti")
        table.replace_dates(version, dates, kept)
    return removed
