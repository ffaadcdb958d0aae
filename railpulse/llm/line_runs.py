"""Removing repeated runs of lines, found by prefix doubling over line numbers.

A document is a sequence of lines. As in building a suffix array, runs of 1, 2,
4, 8, ... lines are named step by step: the name of a doubled run comes from the
names of its halves. Runs with one name are one interval of the array with that
common prefix. A run is named after its first place, so a later copy is a run
whose name isn't its own place. Only places with repeated runs stay in the next
step, and steps end when no run of that length repeats.

Longest repeated runs need not have a doubled length; two overlapping runs
cover each of them. Only for runs so short that their words decide are all
lengths named.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.mixing import word_count
from railpulse.session import run_dir

LEAST_WORDS = 5
_PLACE = ("doc", "part", "line")


def _named(runs: DataFrame, by: list[str]) -> DataFrame:
    """The repeated ones of ``runs``, with the first place that has the same values in the columns ``by``."""
    first = (runs.groupBy(*by).agg(F.min(F.struct(*_PLACE)).alias("first"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").select(*by, "first"))
    return runs.join(first, by).select(*_PLACE, "words_before", "words_after", "first")


def repeated_runs(lines: DataFrame, folder: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """Later copies of repeated runs: place, ``length`` in lines, and the place ``first`` of the first copy.

    ``lines`` has ``doc``, ``part``, ``line`` (from 0 without gaps), the two
    numbers ``id`` and ``check`` of the line's text, and the document's words
    before and up to the end of the line. Runs of fewer than ``least_words``
    words are left out.
    """
    spark = lines.sparkSession

    def stored(runs: DataFrame, length: int) -> DataFrame:
        path = f"{folder}/length={length}"
        runs.write.parquet(path)
        return spark.read.parquet(path)

    def later(runs: DataFrame, length: int) -> DataFrame:
        return runs.where((F.col("words_after") - F.col("words_before") >= least_words)
                          & (F.col("first") < F.struct(*_PLACE))).select(*_PLACE, F.lit(length).alias("length"), "first")

    def joined(halves: DataFrame, shift: int) -> DataFrame:
        second = halves.select("doc", "part", (F.col("line") - shift).alias("line"),
                               F.col("first").alias("second"), F.col("words_after").alias("end"))
        pairs = halves.withColumnRenamed("first", "one").join(second, list(_PLACE))
        return _named(pairs.select(*_PLACE, "words_before", F.col("end").alias("words_after"), "one", "second"),
                      ["one", "second"])

    runs, length = stored(_named(lines, ["id", "check"]), 1), 1
    copies = later(runs, 1)
    while not runs.isEmpty():
        for between in range(length + 1, min(2 * length, least_words + 1)):
            copies = copies.unionAll(later(stored(joined(runs, between - length), between), between))
        runs, length = stored(joined(runs, length), 2 * length), 2 * length
        copies = copies.unionAll(later(runs, length))
    return copies


def drop_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without later copies of repeated line runs, ``n_lines``, ``removed_lines``, ``longest_run``.

    The first copy is the one in the smallest ``doc_id`` (null last), then the
    one nearest the start. Lines are separated by line feeds. Lines without
    words don't count and don't interrupt a run; a document that loses lines
    loses these, too, and no other document changes. ``longest_run`` is the
    length of the longest removed stretch. A null text stays null. Rows that
    repeat both id and text are one document here and come out alike. Further
    columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "line-runs")
    keyed = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc"),
                        F.xxhash64("text").alias("part"))
    with_words = F.filter(F.split("text", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]")))
    described = F.transform(with_words, lambda line: F.struct(
        F.xxhash64(line).alias("id"), F.crc32(line.cast("binary")).alias("check"), word_count(line).alias("words")))
    so_far = F.sum("words").over(Window.partitionBy("doc", "part").orderBy("line"))
    (keyed.select("doc", "part", F.posexplode(described).alias("line", "of")).select("doc", "part", "line", "of.*")
     .dropDuplicates(["doc", "part", "line"])
     .withColumn("words_after", so_far).withColumn("words_before", F.col("words_after") - F.col("words"))
     .drop("words").write.parquet(f"{folder}/lines"))
    copies = repeated_runs(spark.read.parquet(f"{folder}/lines"), f"{folder}/runs", least_words)

    # Overlapping runs of a document become stretches.
    by_line = Window.partitionBy("doc", "part").orderBy("line")
    stop = F.max("stop").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (
        copies.groupBy(*_PLACE).agg(F.max(F.col("line") + F.col("length")).alias("stop"))
        .withColumn("new", F.when(F.col("line") <= stop, 0).otherwise(1))
        .withColumn("stretch", F.sum("new").over(by_line))
        .groupBy("doc", "part", "stretch").agg(F.min("line").alias("start"), F.max("stop").alias("stop"))
        .groupBy("doc", "part").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("removed"),
                                    F.sum(F.col("stop") - F.col("start")).alias("removed_lines"),
                                    F.max(F.col("stop") - F.col("start")).alias("longest_run")))
    # What lies between two stretches, before the first and after the last one, stays.
    between = F.transform(F.sequence(F.lit(0), F.size("removed")), lambda k: F.struct(
        F.coalesce(F.get("removed", k - 1)["stop"], F.lit(0)).alias("start"),
        F.coalesce(F.get("removed", k)["start"], F.size("lines")).alias("stop")))
    kept = F.flatten(F.transform(between, lambda s: F.slice("lines", s["start"] + 1, s["stop"] - s["start"])))
    return keyed.join(stretches, ["doc", "part"], "left").withColumn("lines", with_words).select(
        "doc_id", F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
        F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"),
        F.coalesce("longest_run", F.lit(0)).alias("longest_run"))
