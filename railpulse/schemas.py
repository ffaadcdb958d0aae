"""Declared schemas of the raw tables and the landing table."""

from __future__ import annotations

from pyspark.sql import types as T

LINE_STATUS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("line_id", T.StringType(), False),
    T.StructField("line_name", T.StringType(), False),
    T.StructField("status_severity", T.IntegerType(), False),
    T.StructField("status_severity_description", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("disruption_category", T.StringType()),
    T.StructField("disruption_description", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

LINE_ARRIVALS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("vehicle_id", T.StringType()),
    T.StructField("line_id", T.StringType(), False),
    T.StructField("line_name", T.StringType()),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("station_name", T.StringType(), False),
    T.StructField("platform_name", T.StringType()),
    T.StructField("destination_id", T.StringType()),
    T.StructField("destination_name", T.StringType()),
    T.StructField("time_to_station", T.IntegerType(), False),
    T.StructField("expected_arrival", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STATION_DISRUPTIONS = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("station_id", T.StringType(), False),
    T.StructField("station_name", T.StringType(), False),
    T.StructField("disruption_type", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("additional_info", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STATION_DIRECTORY = T.StructType([
    T.StructField("code", T.StringType(), False),
    T.StructField("name", T.StringType(), False),
])

FEED_RESPONSES = T.StructType([
    T.StructField("feed", T.StringType(), False),
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("response_no", T.IntegerType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("http_status", T.IntegerType(), False),
    T.StructField("body", T.StringType()),
])

RAW_TABLES = {
    "line_status": LINE_STATUS,
    "line_arrivals": LINE_ARRIVALS,
    "station_disruptions": STATION_DISRUPTIONS,
}

# Columns that may never hold a null in each raw table.
REQUIRED = {name: [f.name for f in schema.fields if not f.nullable] for name, schema in RAW_TABLES.items()}

FEEDS = ("line_status", "line_arrivals", "station_disruptions")
