"""How the words of each source differ from those of other sources in the same language.

Words are counted by sorting pointers. Each task marks the places in its Arrow
text buffer where a word starts and sorts these places by the text behind them, eight
bytes at a time: places with equal bytes form a run, and only runs that share
their first eight bytes are sorted on by the next eight, as multikey quicksort
does with single characters. A run at the end is one word; its length is the
number of occurrences, and the documents and sources of its places are counted
with it. No text is copied or split. Spark adds up the counts of all tasks.

A word is a run of ASCII letters and characters beyond ASCII; only A to Z are
lower-cased. Words found in at least ``LEAST_DOCUMENTS`` documents of a language are
kept. The share of a word in a group of documents, in billionths with two added
occurrences for each word, is a whole number, and so is the divergence
``(p - q) ** 2 // (p + q)`` of two shares; all sums are exact.

Null texts, languages and sources count as empty ones. Repeated rows count each
time. Sources without any word still take part. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.session import run_dir

LEAST_DOCUMENTS = 10
TYPICAL_TERMS = 10
BILLION = 1_000_000_000
SLICE = 8
SHARD_BYTES = 1 << 24
COUNT_SCHEMA = "lang string, source string, term string, count long, docs long"

_BYTES = np.arange(256, dtype=np.uint8)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IN_WORD = (_BYTES >= 128) | ((LOWER >= 97) & (LOWER <= 122))
# Keeps the first 0 to 8 bytes of a big-endian word.
HEADS = np.array([((1 << 64) - 1) ^ ((1 << 8 * (SLICE - n)) - 1) for n in range(SLICE + 1)], dtype=np.uint64)


def word_places(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased text buffer (padded), and each word's start, length and row, in text order."""
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    ends = ends - ends[0]
    text = np.concatenate([LOWER[raw], np.zeros(SLICE, np.uint8)])
    inside = IN_WORD[text]
    before = np.concatenate([[False], inside[:-1]])
    # A text's first byte starts a word even if the text before it ended with one.
    first = ends[:-1][ends[:-1] < ends[1:]]
    fresh = ~before
    fresh[first] = True
    starts = np.flatnonzero(inside & fresh)
    stops = np.flatnonzero(before & (~inside | fresh))
    return text, starts, stops - starts, np.searchsorted(ends, starts, side="right") - 1


def sorted_runs(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order in which equal words are neighbours, in text order, and the number of each place's run."""
    slices = np.ndarray((len(text) - SLICE + 1,), ">u8", text, 0, (1,))

    def keys(places: np.ndarray, depth: int) -> np.ndarray:
        left = lengths[places] - depth
        return slices[np.minimum(starts[places] + depth, len(slices) - 1)].astype(np.uint64) & HEADS[np.clip(left, 0, SLICE)]

    first = keys(np.arange(len(starts)), 0)
    order = np.argsort(first, kind="stable")
    key = first[order]
    changes = np.ones(len(key), bool)
    changes[1:] = key[1:] != key[:-1]
    runs, depth = np.cumsum(changes), SLICE
    open_ = np.arange(len(order))
    while True:
        # Runs with more than one place and text beyond this depth are sorted on.
        longer = lengths[order[open_]] > depth
        sizes = np.bincount(runs[open_]) if len(open_) else np.zeros(1, int)
        reach = np.zeros(len(sizes), bool)
        reach[runs[open_[longer]]] = True
        open_ = open_[(reach & (sizes > 1))[runs[open_]]]
        if not len(open_):
            return order, runs
        key = keys(order[open_], depth)
        again = np.lexsort((key, runs[open_]))
        order[open_] = order[open_][again]
        key = key[again]
        split = np.zeros(len(order) + 1, np.int64)
        split[open_[1:]] = (np.diff(runs[open_]) == 0) & (key[1:] != key[:-1])
        runs = runs + np.cumsum(split[:-1])
        depth += SLICE


def shards(batch: pa.RecordBatch, most_bytes: int = SHARD_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of neighbouring rows with about ``most_bytes`` of text; a longer text is a slice of its own."""
    sizes = pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // most_bytes
    cuts = [*np.flatnonzero(np.diff(part, prepend=-1)), len(part)]
    for start, stop in zip(cuts, cuts[1:]):
        yield batch.slice(start, stop - start)


def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Occurrences and documents of each word in each language and source of a batch (``lang``, ``source``, ``text``)."""
    groups = pa.StructArray.from_arrays([batch.column(0), batch.column(1)], names=["lang", "source"])
    keys = [(g["lang"], g["source"]) for g in groups.to_pylist()]
    names = sorted(set(keys))
    number = {name: i for i, name in enumerate(names)}
    group = np.array([number[key] for key in keys])
    text, starts, lengths, rows = word_places(batch.column(2))
    order, runs = sorted_runs(text, starts, lengths)
    row = rows[order]
    new_row = np.diff(row, prepend=-1) != 0
    new_row |= np.diff(runs, prepend=0) != 0
    pair = runs * len(names) + group[row]
    found, first, place = np.unique(pair, return_index=True, return_inverse=True)
    counts = np.bincount(place, minlength=len(found))
    docs = np.bincount(place, weights=new_row, minlength=len(found)).astype(np.int64)
    example = order[first]
    ends = np.cumsum(lengths[example])
    gather = np.repeat(starts[example] - (ends - lengths[example]), lengths[example]) + np.arange(ends[-1] if len(ends) else 0)
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(found), pa.py_buffer(offsets), pa.py_buffer(text[gather]))
    which = pa.array(found % len(names))
    return pa.RecordBatch.from_arrays(
        [pa.array([n[0] for n in names]).take(which), pa.array([n[1] for n in names]).take(which), terms.cast(pa.string()),
         pa.array(counts, pa.int64()), pa.array(docs, pa.int64())], names=["lang", "source", "term", "count", "docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Per language, source and word: occurrences (``count``) and documents (``docs``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(count_words, shards(batch))

    texts = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, COUNT_SCHEMA).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10 ** 9 * (count + 2) / (total + 2 * terms))``, exactly."""
    scaled = (count + 2).cast("decimal(20,0)") * F.lit(BILLION).cast("decimal(10,0)")
    weight = (total + 2 * terms).cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", scaled, weight)


def pair_sums(shares: DataFrame) -> DataFrame:
    """Summed divergence of each two sources of a language: ``lang, one, other, value`` with ``one < other``.

    Each row is one word: ``zero``, the shares of all sources in their order
    if the word is missing there, and the ``places`` and ``shares`` of those that have it.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), dtype=object)
            zero, places, found = (batch.column(i) for i in (1, 2, 3))
            for lang in set(langs):
                rows = pa.array(np.flatnonzero(langs == lang))
                of_lang, sources = places.take(rows), len(zero[rows[0].as_py()])
                table = zero.take(rows).flatten().to_numpy().reshape(len(rows), sources).copy()
                row = np.repeat(np.arange(len(rows)), of_lang.value_lengths().to_numpy())
                table[row, of_lang.flatten().to_numpy()] = found.take(rows).flatten().to_numpy()
                sums = totals.setdefault(lang, np.zeros((sources, sources), np.int64))
                for one in range(sources - 1):
                    p, q = table[:, one:one + 1], table[:, one + 1:]
                    sums[one, one + 1:] += ((p - q) ** 2 // (p + q)).sum(axis=0)
        for lang, sums in totals.items():
            one, other = np.triu_indices(len(sums), 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(other, pa.int32()),
                 pa.array(sums[one, other], pa.int64())], names=["lang", "one", "other", "value"])

    sums = shares.select("lang", "zero", "places", "shares").mapInArrow(add_up, "lang string, one int, other int, value long")
    return sums.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, typical: int = TYPICAL_TERMS) -> DataFrame:
    """Per language and source: the divergence from each other source, and the words most typical of it.

    Returns ``lang, source, part, item, value, rank``. In part ``pair`` the items are the other sources, furthest
    first; in part ``term`` the words whose share exceeds the language's, at most ``typical``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "source-terms")
    term_counts(docs).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    kept = counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("lang_docs")) \
        .where(F.col("lang_docs") >= least_documents).drop("lang_docs")
    counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "count", "lang_count").write.parquet(f"{folder}/kept")
    found = spark.read.parquet(f"{folder}/kept")

    names = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    per_source = found.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    per_lang = found.select("lang", "term", "lang_count").distinct().groupBy("lang").agg(
        F.sum("lang_count").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    order = Window.partitionBy("lang").orderBy("source")
    names.join(per_source, ["lang", "source"], "left").join(per_lang, "lang", "left").select(
        "lang", "source", F.coalesce("total", F.lit(0)).alias("total"), "lang_total", "terms",
        (F.row_number().over(order) - 1).alias("place")).write.parquet(f"{folder}/sources")
    sources = spark.read.parquet(f"{folder}/sources")

    shared = found.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "place", share(F.col("count"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_count"), F.col("lang_total"), F.col("terms")).alias("q"))
    terms = shared.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        F.expr("(p - q) * (p - q) div (p + q)").alias("value"))

    zero = sources.where("terms IS NOT NULL").groupBy("lang").agg(F.sort_array(F.collect_list(
        F.struct("place", share(F.lit(0), F.col("total"), F.col("terms")).alias("p")))).alias("zero"))
    by_term = shared.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "p")).alias("found"))
    sums = pair_sums(by_term.join(zero, "lang").select(
        "lang", F.col("zero.p").alias("zero"), F.col("found.place").alias("places"), F.col("found.p").alias("shares")))
    both = sums.unionAll(sums.select("lang", F.col("other").alias("one"), F.col("one").alias("other"), "value"))
    one, other = sources.select("lang", "source", F.col("place").alias("one")), sources.select(
        "lang", F.col("source").alias("item"), F.col("place").alias("other"))
    pairs = one.join(other, "lang").where("one <> other").join(both, ["lang", "one", "other"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    ranks = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item"))
    best = terms.withColumn("rank", ranks).where(F.col("rank") <= typical)
    return pairs.withColumn("rank", ranks).unionAll(best)
