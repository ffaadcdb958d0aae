"""Reading the raw tables with their declared columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas


def read_table(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read one Parquet table; with ``name``, project it to the declared raw columns."""
    df = spark.read.parquet(path)
    if name is not None:
        df = scan_raw(df, name)
    return df


def scan_raw(df: DataFrame, name: str, keep_partition: bool = False, keep_poll: bool = False) -> DataFrame:
    """Project a raw table to its declared columns, in order and with declared types.

    Values are not changed: no trimming, no re-casing, nulls and retried
    snapshots kept. Extra columns written by ingestion (batch and position)
    are left out, but for the date partition and the poll (``batch_id``) on request.
    """
    schema = schemas.RAW_TABLES[name]
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    if keep_partition and "ingested_date" in df.columns:
        cols.append(F.col("ingested_date"))
    if keep_poll:
        cols.append(F.col("batch_id"))
    return df.select(*cols)


def read_raw(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the raw table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    A date partition column, when the table has one, is kept so that date
    filters downstream prune partitions.
    """
    return scan_raw(spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet"), name, keep_partition=True)
