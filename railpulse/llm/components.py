"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node of ``edges`` (``a``, ``b``: long).

    In turn each node's larger and each node's smaller neighbours are linked to
    its smallest one, until all links point at the smallest node of their
    component. That takes few turns even for long chains. No turn has more
    edges than the one before. Every turn is stored in ``folder``, so a lost
    executor costs one turn at most.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame, name: str) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{name}"
        df.write.parquet(path)
        kept = spark.read.schema("a long, b long").parquet(path)
        return kept, tuple(kept.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first())

    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).alias("e")
    current, state = stored(edges.where("a <> b").select(down).select("e.*").distinct(), "turn-0")
    turn = 0
    while True:
        both = current.unionAll(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (current.select(F.col("b").alias("a"), F.col("a").alias("n")).join(least, "a")
                  .select(F.col("n").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                   .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        turn += 1
        current, after = stored(smaller, f"turn-{turn}")
        if after == state:
            break
        state = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
