"""The corpus operators as jobs over the tables in one folder.

Each function takes a session and a folder that holds ``<table>.parquet``, and
returns its result with production settings. The operators' own modules
describe their methods and what they do with odd rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.llm import (
    decontamination, fingerprints, html_text, jaccard_join, line_runs, mixing, packing, source_terms, token_counts,
    token_records, toxicity, url_filters, whitening)
from railpulse.llm.tokens import vocabulary_path
from railpulse.session import run_dir

TOXIC_FROM = 0.3


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, whose labels no model sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents and tokens every context limit keeps and cuts."""
    lengths = token_counts.token_lengths(_table(spark, folder, "documents"), vocabulary_path())
    return token_counts.length_histogram(lengths)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without later copies of line runs that occurred before."""
    return line_runs.drop_repeated_lines(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents contain, one row for each document and item."""
    return decontamination.leaked_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as binary token records, and what the files hold for each."""
    target, vocabulary = run_dir(spark, "token-records"), vocabulary_path()
    index = token_records.write_token_records(_table(spark, folder, "documents"), target, vocabulary)
    return token_records.read_token_records(index, target, vocabulary)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, by a model that never saw the labels of the held-out quarter."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the group of near duplicates that it belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, and its source's target."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"), keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The filter rule that decides each page's URL, and its verdict."""
    judged = url_filters.judge_urls(_table(spark, folder, "pages"), url_filters.rule_table(spark), keep=["page_id"])
    return judged.select("page.page_id", "host", "path", "rule", "verdict")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Similarity digests of all documents, and how alike edited and different texts come out."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word frequencies of each source lie from those of the others, and its most typical words."""
    return source_terms.audit_sources(_table(spark, folder, "documents"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on uncorrelated components of unit variance, one row for each vector and component."""
    vectors = _table(spark, folder, "embeddings")
    fitted = whitening.fit_whitening(vectors)
    n, explained, error = (fitted.rows, fitted.explained.tolist(), fitted.identity_error) if fitted else (0, [], 0.0)
    shares = F.array(*map(F.lit, explained)) if explained else F.array().cast("array<double>")
    components = whitening.whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return components.select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of every document lie in training sequences of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), vocabulary_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
