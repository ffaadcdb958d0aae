"""Mixing sources to target weights by systematic sampling.

Inside a source every document is expected as often as the source's target
divided by its size. These expectations are summed up along the source, one
random offset is added, and a document is taken once for each whole number that
its stretch of the sum crosses. Documents run from small to large, so the
sampled sizes, and not only the number of documents, come out near the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0
SEED = 17
SPLITS = 256


def word_count(text: Column) -> Column:
    """Words are runs of characters other than space and the controls tab to carriage return; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Targets by source from ``source`` and ``source_size``, one row each.

    Sources in order of their name (null last) get the weights in turn and share
    ``share`` times all sizes. No target exceeds ``most`` times its source's
    size; what is left over goes to the other sources by weight. In order of
    the level at which a source is full, all sources up to some point are
    full and the others are at one common level, so a running sum finds it.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    level = Window.orderBy("full_at", "source_no")
    total = Window.partitionBy(F.lit(0))
    before = level.rowsBetween(Window.unboundedPreceding, -1)
    after = level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (
        sizes.withColumn("source_no", F.row_number().over(order))
        .withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn("rest", F.sum("source_size").over(total) * F.lit(float(share))
                    - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
        .withColumn("level", F.col("rest") / F.sum("weight").over(after))
        .withColumn("common", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(total))
        .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("common") * F.col("weight"), F.col("most"))))
        .select("source_no", "source", "source_size", "target"))


def mix_sources(docs: DataFrame, keep: Sequence[str] | None = None, weights: Sequence[float] = WEIGHTS,
                share: float = SHARE, most: float = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Each document once, as struct ``doc`` of the columns ``keep`` (default: all), with how often the mix takes it.

    Further columns: ``size`` in words, ``source_size``, ``target`` (both of its
    source) and ``copies``. A document of size 0 adds nothing and is taken like
    the others; a source without any words has target 0 and is not taken. Null
    is a source of its own. Repeated rows are separate documents. The same
    rows and seed always give the same mix.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in (keep or docs.columns))).alias("doc"),
        F.col("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")).alias("shuffled"))
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most)
    rows = rows.withColumn("split", F.pmod(F.col("shuffled"), F.lit(SPLITS)))
    same = [F.col("source").eqNullSafe(F.col("its_source"))]
    # A source may hold most rows, and one size most of a source: positions come from counts by
    # (source, size, split), so that no task orders more than one split of one size.
    groups = rows.groupBy("source", "size", "split").agg(F.count(F.lit(1)).alias("n"))
    by_size = groups.groupBy("source", "size").agg(F.sum("n").alias("n")).select(
        F.col("source").alias("its_source"), F.col("size").alias("its_size"),
        (F.sum("n").over(Window.partitionBy("source").orderBy("size")) - F.col("n")).alias("smaller"))
    in_size = Window.partitionBy("source", "size").orderBy("split")
    groups = (
        groups.withColumn("before", F.sum("n").over(in_size) - F.col("n"))
        .join(by_size, [*same, F.col("size") == F.col("its_size")])
        .drop("its_source", "its_size")
        .join(targets.withColumnRenamed("source", "its_source"), same)
        .select(F.col("source").alias("its_source"), F.col("size").alias("its_size"), F.col("split").alias("its_split"),
                (F.col("smaller") + F.col("before")).alias("before"), "source_no", "source_size", "target"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    # The offset is a whole number of 2^-20, so that whole expectations add up exactly.
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source_no")), F.lit(1 << 20)) / F.lit(float(1 << 20))
    at = F.col("before") + F.row_number().over(Window.partitionBy("source", "size", "split").orderBy("shuffled"))
    return (
        rows.join(groups, [*same, F.col("size") == F.col("its_size"), F.col("split") == F.col("its_split")])
        .withColumn("at", at).withColumn("expected", expected).withColumn("offset", offset)
        .withColumn("copies", F.floor(F.col("expected") * F.col("at") + F.col("offset"))
                    - F.floor(F.col("expected") * (F.col("at") - 1) + F.col("offset")))
        .select("doc", "size", "source_size", "target", "copies"))


def taken_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken, in its own columns."""
    return (mixed.where(F.col("copies") > 0)
            .select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*"))
