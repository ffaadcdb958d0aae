"""Gap-free, replay-stable row ids without a global sort of the rows.

Ids are ``start + (rows in earlier units) + (position inside the unit)``,
where a unit is one landed response. Only one row per response takes part
in the ordering: a windowed running sum inside fixed buckets of batch ids,
plus a running sum over the bucket totals, which are few. The rows
themselves are never sorted or gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 4096


def batch_bucket(batch_id: Column | str, width: int = BUCKET_WIDTH) -> Column:
    """Fixed bucket of a batch id: ``batch_id div width``."""
    b = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return ((b - F.pmod(b, F.lit(width))) / F.lit(width)).cast("long")


def prefix_offsets(units: DataFrame, order: list[str], weight: str, out: str = "offset",
                   width: int = BUCKET_WIDTH) -> DataFrame:
    """Add ``out``: the sum of ``weight`` over units strictly before each unit in ``order``.

    ``order[0]`` must be the batch id; it picks the bucket.
    """
    bucket = "_bucket"
    u = units.withColumn(bucket, batch_bucket(order[0], width))
    before = Window.partitionBy(bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = u.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)).cast("long"))
    totals = u.groupBy(bucket).agg(F.sum(weight).cast("long").alias("_total"))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    base = totals.select(bucket, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).cast("long").alias("_base"))
    return local.join(base, bucket).withColumn(out, F.col("_base") + F.col("_local")).drop(bucket, "_local", "_base")


def assign_ids(rows: DataFrame, unit_keys: list[str], position: str, start: Column | int = 1,
               out: str = "id") -> DataFrame:
    """Give each row ``start + offset of its unit + position``.

    ``rows`` carry ``position``, the row's 0-based place inside its unit
    (for example a response); ``unit_keys`` order the units, batch id first.
    """
    units = rows.groupBy(*unit_keys).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = prefix_offsets(units, unit_keys, "_rows", out="_offset").drop("_rows")
    s = F.lit(start) if isinstance(start, int) else start
    joined = rows.join(offsets, unit_keys)
    return joined.withColumn(out, (s + F.col("_offset") + F.col(position)).cast("long")).drop("_offset")
