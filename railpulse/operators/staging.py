"""Staged views: filter, normalise and default the raw rows.

Each function is a lazy ``DataFrame -> DataFrame`` projection; Catalyst
inlines it into whatever reads it, and the filters reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.functions import fill_default, normalize_key, title_case, utc_date, utc_hour, wait_minutes


def _date_of(raw: DataFrame, ts: str = "ingested_at"):
    """UTC date of ``ts``; a stored date partition column (equal by construction) is used
    when present, so that filters on the date prune whole partitions."""
    return F.col("ingested_date") if "ingested_date" in raw.columns else utc_date(ts)


def _poll_of(raw: DataFrame) -> list[Column]:
    """The poll that brought a row, where the raw rows tell it."""
    return [F.col("batch_id")] if "batch_id" in raw.columns else []


def stg_line_status(raw: DataFrame) -> DataFrame:
    """Status rows with a line and a severity, normalised and defaulted."""
    return raw.filter(F.col("line_id").isNotNull() & F.col("status_severity").isNotNull()).select(
        F.col("id"),
        normalize_key("line_id").alias("line_id"),
        title_case("line_name").alias("line_name"),
        F.col("status_severity").cast("int").alias("status_severity"),
        fill_default("status_severity_description", "Unknown").alias("status_description"),
        fill_default("reason", "").alias("disruption_reason"),
        fill_default("disruption_category", "None").alias("disruption_category"),
        F.col("ingested_at").alias("_loaded_at"),
        utc_hour("ingested_at").alias("ingested_hour"),
        _date_of(raw).alias("ingested_date"),
        *_poll_of(raw),
    )


def stg_line_arrivals(raw: DataFrame) -> DataFrame:
    """Arrivals still to come (wait above 0) with a line and a station."""
    return raw.filter(
        (F.col("time_to_station") > 0) & F.col("line_id").isNotNull() & F.col("station_id").isNotNull()
    ).select(
        F.col("id"),
        normalize_key("line_id").alias("line_id"),
        normalize_key("station_id").alias("station_id"),
        fill_default("station_name", "Unknown Station").alias("station_name"),
        fill_default("destination_name", "Unknown").alias("destination_name"),
        F.col("time_to_station").cast("int").alias("time_to_station_seconds"),
        wait_minutes("time_to_station").cast("decimal(10,1)").alias("time_to_station_minutes"),
        F.col("expected_arrival"),
        F.col("ingested_at").alias("_loaded_at"),
        utc_hour("ingested_at").alias("ingested_hour"),
        *_poll_of(raw),
    )


def disruption_defaults(df: DataFrame) -> list[Column]:
    """The descriptive disruption columns with their fixed defaults for nulls."""
    return [
        fill_default("station_name", "Unknown Station").alias("station_name"),
        fill_default("disruption_type", "Unknown").alias("disruption_type"),
        fill_default("category", "General").alias("category"),
        fill_default("description", "").alias("description"),
    ]


def stg_station_disruptions(raw: DataFrame) -> DataFrame:
    """Disruption rows with a station code, normalised and defaulted."""
    return raw.filter(F.col("station_id").isNotNull()).select(
        F.col("id"),
        normalize_key("station_id").alias("station_id"),
        *disruption_defaults(raw),
        F.col("ingested_at").alias("_loaded_at"),
        _date_of(raw).alias("disruption_date"),
        utc_hour("ingested_at").alias("disruption_hour"),
        *_poll_of(raw),
    )


def recent_rows(raw: DataFrame, as_of: dt.datetime | Column, lookback: dt.timedelta = dt.timedelta(minutes=5),
                ts: str = "ingested_at") -> DataFrame:
    """Rows ingested at or after ``as_of - lookback``; there is no upper bound.

    In a table partitioned by ingestion date the same bound is put on the
    date too, so that only the needed partitions are read.
    """
    bound = (F.lit(as_of) if not isinstance(as_of, Column) else as_of) - F.lit(lookback)
    cond = F.col(ts) >= bound
    if "ingested_date" in raw.columns:
        cond = cond & (F.col("ingested_date") >= utc_date(bound))
    return raw.filter(cond)
