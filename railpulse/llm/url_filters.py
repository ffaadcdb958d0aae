"""URL filter lists by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. A URL is expanded into every
suffix of its host at a label boundary, each with the starts of its path; the
expressions meet the rules on a short prefix of their SHA-256 digest, the whole
digest confirms the match, and of several rules the longest decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
DEFAULT = "allow"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, ASCII lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Rules as a table of ``host``, ``path`` and ``verdict``."""
    return spark.createDataFrame(list(rules), "host string, path string, verdict string")


def judge_urls(pages: DataFrame, rules: DataFrame, keep: Sequence[str] | None = None, default: str = DEFAULT) -> DataFrame:
    """Every row as struct ``page`` of the columns ``keep`` (default: all), with its ``host``, ``path``, ``rule``, ``verdict``.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's. The longest expression wins, then the longest host; of equal rules
    with different verdicts ``block`` wins. Without a rule, as for a null URL or
    one without ``://``, ``rule`` is null and the verdict is ``default``.
    """
    rows = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in (keep or pages.columns))).alias("page"),
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    expression, labels = F.concat("host", "path"), F.split("host", r"\.")
    listed = (
        rules.where("host is not null and path is not null")
        .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
        .select(F.sha2(expression, 256).alias("listed"), expression.alias("rule"), "verdict",
                F.length("host").alias("host_length"), F.length("path").alias("path_length"), F.size(labels).alias("host_labels")))
    # Path starts are cut at the lengths that rules have, and host suffixes have no more labels than the longest rule's.
    lengths = listed.agg(F.array_sort(F.collect_set("path_length")).alias("lengths"), F.max("host_labels").alias("most_labels"))
    suffixes = F.transform(
        F.sequence(F.greatest(F.lit(1), F.size("labels") - F.coalesce("most_labels", F.lit(0)) + 1), F.size("labels")),
        lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    urls = rows.where("host <> ''").select("host", "path").distinct().withColumn("labels", labels)
    expanded = (
        urls.crossJoin(F.broadcast(lengths))
        .withColumn("starts", F.filter("lengths", lambda n: n <= F.length("path")))
        .withColumn("suffix", F.explode(suffixes)).withColumn("start", F.explode("starts"))
        .select("host", "path", F.sha2(F.concat("suffix", F.expr("substring(path, 1, start)")), 256).alias("digest")))
    short = F.substring("digest", 1, PREFIX_DIGITS)
    candidates = expanded.withColumn("short", short).join(
        listed.withColumn("short", F.substring("listed", 1, PREFIX_DIGITS)), "short")
    precedence = F.struct(F.length("rule").alias("length"), "host_length", "verdict", "rule")
    decided = (candidates.where("digest = listed").groupBy("host", "path").agg(F.max(precedence).alias("best"))
               .select(F.col("host").alias("its_host"), F.col("path").alias("its_path"), "best"))
    return (rows.join(decided, [F.col("host") == F.col("its_host"), F.col("path") == F.col("its_path")], "left")
            .select("page", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
