"""From raw documents to training files: five stages, each stored as Parquet before the next one reads it.

Each stage takes the session, the documents that its predecessor kept and the
folder of the other tables. All but the last return documents in the columns of
the ``documents`` table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import decontamination, jaccard_join, mixing, queries, token_records, toxicity
from railpulse.llm.tokens import vocabulary_path
from railpulse.session import run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.3."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~queries.held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels), "toxicity_score")
    return scored.where(F.col("toxicity_score") < queries.TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with nearly the same word shingles."""
    return jaccard_join.one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    marked = decontamination.mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), leaks="benchmark_items")
    return marked.where(F.size("benchmark_items") == 0).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.taken_documents(mixing.mix_sources(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of the token record files written from all documents, with the full path of each file."""
    folder = run_dir(spark, "training-tokens")
    index = token_records.write_token_records(docs, folder, vocabulary_path())
    return index.withColumn("file", F.concat(F.lit(f"{folder}/records/"), "file"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns what the last one returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
