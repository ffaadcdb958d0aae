"""Exact document lengths in tokens: one histogram that answers every context limit.

Documents are counted by encoded length. The histogram is bounded by the number
of distinct lengths, however many documents there are. Suffix sums over it give,
for a context limit equal to any occurring length, how many documents are longer,
and how many tokens stay when longer documents are cut at the limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.tokens import piece_encoder
from railpulse.session import run_dir

BLOCK = 1024


def token_lengths(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``n_tokens`` of every whole text; a null or empty text has 0."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        for batch in batches:
            lengths = [len(encoder.encode(text.as_py())) // encoder.dtype.itemsize for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(lengths, pa.int64())], names=["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Per occurring length, as a context limit: what lies at, below and above it.

    Columns: ``n_tokens`` (the limit), ``documents`` of exactly that length,
    ``documents_longer``, ``tokens_longer`` (their whole length),
    ``tokens_kept`` (all documents cut at the limit), ``tokens_cut`` (lost by
    that), ``documents_share`` (share of documents no longer than the limit:
    the limit is the quantile of that share). An empty table gives no rows.
    """
    # The counts are used twice below; stored, they cost one pass over the texts.
    spark, folder = lengths.sparkSession, run_dir(lengths.sparkSession, "token-lengths")
    lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")).write.parquet(folder + "/counted")
    counted = spark.read.schema("n_tokens long, documents long").parquet(folder + "/counted")
    counted = counted.withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    # Suffix sums in two levels: over blocks of lengths, then inside each block.
    blocks = counted.groupBy("block").agg(
        F.sum("documents").alias("block_documents"),
        F.sum(F.col("documents") * F.col("n_tokens")).alias("block_tokens"))
    longer_blocks = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.lit(0))
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("block_documents").over(longer_blocks), F.lit(0)).alias("later_documents"),
        F.coalesce(F.sum("block_tokens").over(longer_blocks), F.lit(0)).alias("later_tokens"),
        F.sum("block_documents").over(whole).alias("all_documents"),
        F.sum("block_tokens").over(whole).alias("all_tokens"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    summed = (
        counted.withColumn("in_block", F.coalesce(F.sum("documents").over(longer), F.lit(0)))
        .withColumn("tokens_in_block", F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(longer), F.lit(0)))
        .join(blocks, "block")
        .withColumn("documents_longer", F.col("in_block") + F.col("later_documents"))
        .withColumn("tokens_longer", F.col("tokens_in_block") + F.col("later_tokens")))
    cut = F.col("tokens_longer") - F.col("documents_longer") * F.col("n_tokens")
    return summed.select(
        "n_tokens", "documents", "documents_longer", "tokens_longer",
        (F.col("all_tokens") - cut).alias("tokens_kept"), cut.alias("tokens_cut"),
        (1 - F.col("documents_longer") / F.col("all_documents")).alias("documents_share"))


def at_limit(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for any context limit: documents longer than it, and the tokens kept and cut there."""
    longer = F.col("n_tokens") > limit
    return histogram.agg(
        F.coalesce(F.sum(F.when(longer, F.col("documents"))), F.lit(0)).alias("documents_longer"),
        F.coalesce(F.sum(F.col("documents") * F.least("n_tokens", F.lit(limit))), F.lit(0)).alias("tokens_kept"),
        F.coalesce(F.sum(F.when(longer, F.col("documents") * (F.col("n_tokens") - limit))), F.lit(0)).alias("tokens_cut"))
