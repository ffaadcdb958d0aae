"""Landed HTTP responses of the three feeds, before any parsing.

The landing table has one row per response: ``feed, batch_id, response_no,
fetched_at, http_status, body``. A response may land twice as identical
rows; the key ``(feed, batch_id, response_no)`` identifies it.

Bodies are decoded with Spark's Variant type: it keeps an absent key (SQL
NULL) apart from an explicit JSON null (a Variant null), which the feeds'
defaults depend on, and it costs one parse per body.

Bodies are large, so they are parsed where they were read and never
shuffled: each job takes small rows from them, with the response key, and
drops copies from those rows with ``distinct``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse import schemas


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read the landing table with its declared schema."""
    return spark.read.schema(schemas.FEED_RESPONSES).parquet(path)


def explode_positions(df: DataFrame, array: Column | str, pos: str, value: str) -> DataFrame:
    """``posexplode`` that keeps Catalyst from re-deriving the array in a pushed-down filter.

    An inner explode makes Spark infer ``size(array) > 0`` and push it below
    the projection that computes the array, evaluating it twice; the outer
    form plus a filter on the position does the same work once.
    """
    arr = F.col(array) if isinstance(array, str) else array
    return df.select("*", F.posexplode_outer(arr).alias(pos, value)).filter(F.col(pos).isNotNull())


def parsed_body(body: Column | str = "body") -> Column:
    """The body as a Variant; null when it is null or not valid JSON."""
    c = F.col(body) if isinstance(body, str) else body
    return F.try_parse_json(c)


def body_records(v: Column) -> Column:
    """The records of a decoded body as ``array<variant>``.

    An array gives its elements; a lone object is a one-element list; any
    other JSON value, or no value, gives null (no records).
    """
    as_array = F.try_variant_get(v, "$", "array<variant>")
    is_object = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    return F.coalesce(as_array, F.when(is_object, F.array(v)))


def typed(v: Column, ddl: str) -> Column:
    """Read a Variant into an explicit Spark type; a value that does not fit gives null."""
    return F.try_variant_get(v, "$", ddl)


def unusable(field: Column, ddl: str) -> Column:
    """True for a key that is there but holds a JSON null or a value that does not read as ``ddl``."""
    return field.isNotNull() & F.try_variant_get(field, "$", ddl).isNull()


def text_or(field: Column, default: str | None) -> Column:
    """Text of a Variant field: ``default`` when absent, null when JSON null."""
    value = F.try_variant_get(field, "$", "string")
    if default is None:
        return value
    return F.when(field.isNull(), F.lit(default)).otherwise(value)


def int_or(field: Column, default: int | None) -> Column:
    """Integer value of a Variant field: ``default`` when absent, null when JSON null."""
    value = F.try_variant_get(field, "$", "int")
    if default is None:
        return value
    return F.when(field.isNull(), F.lit(default)).otherwise(value)


def array_size(arr: Column) -> Column:
    """Number of elements, 0 for a null array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def is_json_null(field: Column) -> Column:
    """True only for an explicit JSON null (an absent key is not null here)."""
    return F.coalesce(F.is_variant_null(field), F.lit(False))


def decoded(responses: DataFrame) -> DataFrame:
    """Add ``v`` (the parsed body) and ``parses`` to successful responses' rows."""
    return responses.withColumn("v", parsed_body("body")).withColumn("parses", F.col("v").isNotNull())


def read_payloads(landed: DataFrame, feeds: tuple[str, ...] = ("line_status", "line_arrivals")) -> DataFrame:
    """One row per record of each 200 response that parses, in body order.

    ``record_key`` is the record's ``id`` (status) or ``lineId`` (arrivals) as
    text, and ``n_keys`` the number of keys of the record, null-valued or not.
    """
    ok = landed.filter(F.col("feed").isin(list(feeds)) & (F.col("http_status") == 200))
    v = parsed_body("body")
    exploded = explode_positions(ok.select("feed", "batch_id", "response_no", body_records(v).alias("_recs")), "_recs",
                                 "record_no", "rec")
    as_map = F.try_variant_get(F.col("rec"), "$", "map<string,variant>")
    key_value = F.when(F.col("feed") == "line_status", as_map["id"]).otherwise(as_map["lineId"])
    return exploded.select(
        "feed",
        "batch_id",
        "response_no",
        F.col("record_no").cast("int").alias("record_no"),
        F.try_variant_get(key_value, "$", "string").alias("record_key"),
        F.when(as_map.isNotNull(), F.size(F.map_keys(as_map))).cast("int").alias("n_keys"),
    ).distinct().drop("response_no")


def poll_outcomes(landed: DataFrame, feed: str) -> DataFrame:
    """Per poll of a feed: whether a response failed, and the earliest fetch time.

    A response fails with a status other than 200 or with a 200 body that does
    not parse. A 404 answer to a station request only says that there is no data.
    """
    status = F.col("http_status")
    no_data = (F.lit(feed) == "station_disruptions") & (status == 404)
    failed = F.when(status == 200, parsed_body("body").isNull()).otherwise(~no_data)
    return landed.where(F.col("feed") == feed).groupBy("batch_id").agg(
        F.max(failed).alias("failed"), F.min("fetched_at").alias("poll_time"))


def disruption_polls(landed: DataFrame) -> DataFrame:
    """Per disruption poll: responses landed, whether any failed, records of the others, earliest fetch time.

    A response fails with a status other than 200 or 404, or with a 200 body
    that does not parse. 404 responses add nothing.
    """
    status = F.col("http_status")
    r = decoded(landed.filter(F.col("feed") == "station_disruptions")).select(
        "batch_id", "response_no", "fetched_at", "http_status",
        ((~status.isin(200, 404)) | ((status == 200) & ~F.col("parses"))).alias("bad"),
        F.when(status == 200, array_size(body_records(F.col("v")))).otherwise(F.lit(0)).alias("n_records"),
    )
    return r.distinct().groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.max("bad").alias("failed"),
        F.sum("n_records").alias("records"),
        F.min("fetched_at").alias("poll_time"),
    )


def merge_response_batches(landed: DataFrame) -> DataFrame:
    """Per disruption poll: responses landed, whether the poll failed, and its records (none if it failed)."""
    records = F.when(F.col("failed"), F.lit(0)).otherwise(F.col("records")).cast("long")
    return disruption_polls(landed).select("batch_id", "responses", "failed", records.alias("records"))
