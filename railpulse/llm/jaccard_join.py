"""Documents with nearly the same word shingles, linked by an exact T-occurrence search.

1. Documents with the same set of shingles form a class; the search knows
   classes only.
2. Classes that can be similar are brought together: 60 keys, each of five
   MinHash values, meet for a pair at the threshold with all but a
   millionth of certainty. Whatever keys connect is a block.
3. Inside a block, sets of at least 75 % similarity share T or more shingles. For
   each set the inverted lists of its shingles are searched with DivideSkip:
   the short lists are merged, and only what occurs there often enough is
   probed for in the long ones. Links already implied by others aren't searched.

Blocks larger than a task should hold are split. Each part also gets the block's
first set; sets not linked to it then meet all others that can be similar: the
whole block if they are few, else the sets that share a key with them. Where too
many meet, they are split again, and every two parts with such sets share a task.
Thus no pair of different components goes unseen, no task holds more than its
share, and a large group of near copies costs a comparison with one set each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.components import components
from railpulse.llm.shingles import mix, permuted_minima, shingle_hashes, shingle_sets, text_slices
from railpulse.session import run_dir

PERCENT = 75
KEYS, VALUES = 60, 5
TASK_SHINGLES = 4_000_000
BIN_SHINGLES = 1_000_000
FIRST_LISTS = 0.01


def set_number(shingles: np.ndarray) -> int:
    """A 64-bit number that stands for a set of shingles."""
    if not len(shingles):
        return 0
    mixed = mix(shingles)
    total = np.array([mixed.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(mixed)), len(shingles)], dtype=np.uint64)
    return int((mix(total) * np.array([1, 3, 5], np.uint64)).sum(dtype=np.uint64).astype(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its id, the hash of its text, the size and number of its set, and its keys."""
    for batch in batches:
        sizes, numbers, keys = [], [], []
        for _, data, offsets in text_slices(batch.column(1)):
            hashes, bounds = shingle_hashes(data, offsets)
            for a, b in zip(bounds[:-1], bounds[1:]):
                shingles = np.unique(hashes[a:b])
                sizes.append(len(shingles))
                numbers.append(set_number(shingles))
            filled = np.flatnonzero(np.diff(bounds))
            own = np.zeros((len(offsets) - 1, KEYS), dtype=np.uint64)
            if len(filled):
                minima = permuted_minima(hashes, bounds[filled], KEYS * VALUES).astype(np.uint64)
                values = minima.reshape(KEYS, VALUES, -1)
                joined = np.repeat(np.arange(1, KEYS + 1, dtype=np.uint64)[:, None], len(filled), axis=1)
                for k in range(VALUES):
                    joined = mix(joined * np.uint64(0x9E3779B97F4A7C15) + values[:, k])
                own[filled] = joined.T
            keys.append(own)
        flat = np.concatenate(keys).astype(np.int64).ravel() if keys else np.zeros(0, np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, KEYS), pa.int32()), pa.array(flat))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(numbers, pa.int64()), lists],
            names=["doc_id", "text_hash", "n_shingles", "node", "keys"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (key, a, b) from nodes with their keys.

    The smallest node with a key stands for all others of its batch: it alone is
    passed on with the key, where ``b`` equals ``a``. Each other one is linked
    with it at once, under a key of its own. However many sets share a key, few
    rows have it afterwards.
    """
    for batch in batches:
        keys = batch.column(1).flatten().to_numpy(zero_copy_only=False)
        nodes = np.repeat(batch.column(0).to_numpy(), KEYS)
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
        least = np.repeat(nodes[begins], np.diff(np.concatenate((begins, [len(keys)]))))
        linked = np.unique(np.stack((nodes, least), axis=1)[nodes != least], axis=0)
        own = mix(linked[:, 0].astype(np.uint64) ^ mix(linked[:, 1].astype(np.uint64))).astype(np.int64)
        columns = (np.concatenate((keys[begins], own)), np.concatenate((nodes[begins], linked[:, 0])),
                   np.concatenate((nodes[begins], linked[:, 1])))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "a", "b"])


class _Search:
    """Inverted lists of the sets added so far; set numbers are places in ``sets``."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        _, tokens, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        # Shingles of a single set can't be shared; the sets keep their full size.
        starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.sets = [np.sort(own[uses[own] > 1]) for own in (tokens[a:b] for a, b in zip(starts[:-1], starts[1:]))]
        self.first = np.concatenate(([0], np.cumsum(np.where(uses > 1, uses, 0))))[:-1]
        self.length = np.zeros(len(uses), dtype=np.int64)
        self.lists = np.empty(int(np.where(uses > 1, uses, 0).sum()), dtype=np.int32)

    def add(self, n: int) -> None:
        own = self.sets[n]
        self.lists[self.first[own] + self.length[own]] = n
        self.length[own] += 1

    def similar(self, n: int) -> np.ndarray:
        """All added sets that are similar enough to set ``n``."""
        own, size = self.sets[n], int(self.sizes[n])
        needed = -(-self.percent * size // 100)
        lengths = self.length[own]
        own, lengths = own[lengths > 0], lengths[lengths > 0]
        if len(own) < needed:
            return np.zeros(0, np.int64)
        order = np.argsort(lengths, kind="stable")
        long = min(needed - 1, int(needed / (FIRST_LISTS * np.log2(lengths[order[-1]] + 1) + 1)))
        short, rest = order[:len(own) - long], np.sort(own[order[len(own) - long:]])
        counts = lengths[short]
        places = np.repeat(self.first[own[short]] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        merged = np.sort(self.lists[places])
        begins = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1])))
        shared = np.diff(np.concatenate((begins, [len(merged)])))
        found, shared = merged[begins], shared.copy()
        often = (shared >= needed - long) & (self.sizes[found] * 100 >= self.percent * size) & (
            self.sizes[found] * self.percent <= 100 * size)
        found, shared = found[often], shared[often]
        for k, other in enumerate(found) if long else ():
            held = self.sets[other]
            at = np.minimum(np.searchsorted(held, rest), len(held) - 1)
            shared[k] += np.count_nonzero(held[at] == rest)
        union = size + self.sizes[found] - shared
        return found[100 * shared >= self.percent * union]


def link_sets(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set the first set that it is linked with, directly or through others."""
    parent = np.arange(len(sets))

    def root(n: int) -> int:
        while parent[n] != n:
            parent[n] = n = parent[parent[n]]
        return int(n)

    def link(a: int, b: int) -> None:
        a, b = sorted((root(a), root(b)))
        parent[b] = a

    if not len(sets):
        return parent
    # Sets similar to a leader are linked with it at once and needn't lead.
    search = _Search(sets, percent)
    for n in range(len(sets)):
        search.add(n)
    led = np.zeros(len(sets), dtype=bool)
    for n in range(len(sets)):
        if not led[n] and len(sets[n]):
            for other in search.similar(n):
                led[other] = True
                link(n, int(other))
    # What is left are links between groups: each group is searched for in the lists of the groups before it.
    groups: dict[int, list[int]] = {}
    for n in range(len(sets)):
        groups.setdefault(root(n), []).append(n)
    search.length[:] = 0
    for members in groups.values():
        if len(members) > 1 or len(search.sets[members[0]]):
            for n in members:
                for other in search.similar(n) if len(sets[n]) else ():
                    link(n, int(other))
            for n in members:
                search.add(n)
    return np.array([root(n) for n in range(len(sets))], dtype=np.int64)


def _link_bin(table: pa.Table, percent: int) -> pa.Table:
    """Links of the texts in one bin, as the smallest set number that each is linked with."""
    sets = list(shingle_sets(table["text"].combine_chunks()))
    numbers = np.array([set_number(s) for s in sets], dtype=np.int64)
    _, once = np.unique(numbers, return_index=True)
    roots = link_sets([sets[n] for n in once], percent)
    smallest = np.full(len(once), np.iinfo(np.int64).max)
    np.minimum.at(smallest, roots, numbers[once])
    return pa.table({"a": numbers[once], "b": smallest[roots]})


def one_of_each_group(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of each group of linked ones: the one with the smallest ``doc_id``.

    Different texts may share an id; rows that repeat both are one document and
    one of them stays. Rows without a ``doc_id`` all stay, as nothing can name
    them.
    """
    grouped = _grouped(docs, percent).where("doc_id is not null")
    without_words = F.when(F.col("n_shingles") == 0, F.struct("doc_id", "text_hash")).alias("alone")
    kept = (grouped.groupBy("group", without_words, "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("rows"))
            .groupBy("group", "alone").agg(F.min(F.struct("doc_id", "text_hash", "rows")).alias("first"))
            .select(F.col("first.doc_id").alias("leader"), F.col("first.text_hash").alias("leading"),
                    (F.col("first.rows") > 1).alias("repeated")))
    named = docs.select(F.struct("*").alias("row")).join(
        kept, (F.col("row.doc_id") == F.col("leader")) & F.xxhash64("row.text").eqNullSafe(F.col("leading")))
    once = named.where("not repeated").select("row.*")
    first = named.where("repeated").dropDuplicates(["leader", "leading"]).select("row.*")
    return once.unionAll(first).unionAll(docs.where("doc_id is null"))


def similar_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when their sets of distinct five-word shingles
    share ``percent`` of their union or more. ``component_id`` is the smallest
    ``doc_id`` reachable by links, the document itself included. A text with
    fewer than five words is one shingle; documents without words have none and
    are linked with nothing. Repeated rows are documents with equal sets.
    Documents without a ``doc_id`` are linked only with equal sets, and have a
    null ``component_id`` if no linked document has an id. Further columns are
    ignored.
    """
    named = _grouped(docs, percent)
    smallest = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    alone = F.col("n_shingles") == 0
    return (named.join(smallest, "group", "left")
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id")))


def _grouped(docs: DataFrame, percent: int) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``group`` of every document; linked ones have the same group."""
    spark = docs.sparkSession
    folder = run_dir(spark, "similar-documents")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    schema = "doc_id long, text_hash long, n_shingles long, node long, keys array<long>"
    texts.mapInArrow(_describe, schema).write.parquet(f"{folder}/documents")
    described = spark.read.schema(schema).parquet(f"{folder}/documents")

    filled = described.where("n_shingles > 0 and doc_id is not null")
    classes = filled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    least = F.min("a").over(Window.partitionBy("key"))
    met = (filled.select("node", "keys").mapInArrow(_meet, "key long, a long, b long")
           .select("a", F.when(F.col("a") != F.col("b"), F.col("b")).otherwise(least).alias("b")).where("a <> b"))
    blocks = components(met, f"{folder}/blocks").withColumnRenamed("component", "block")
    classes.join(blocks, "node").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    linked = _link_blocks(texts, members, described.select("node", "keys"), folder, percent)
    return (described.select("doc_id", "text_hash", "n_shingles", "node").join(linked, "node", "left")
            .withColumn("group", F.coalesce("component", "node")).drop("node", "component"))


def _link_blocks(texts: DataFrame, members: DataFrame, keys: DataFrame, folder: str, percent: int) -> DataFrame:
    """``node`` and ``component`` of all classes in blocks."""
    spark = texts.sparkSession
    sizes = members.groupBy("block").agg(F.sum("n_shingles").alias("in_block"))
    total = sizes.agg(F.sum("in_block")).first()[0] or 0
    bins = -(-total // BIN_SHINGLES) or 1
    parts = F.ceil(F.col("in_block") / TASK_SHINGLES).cast("int")
    placed = (members.join(sizes, "block").withColumn("parts", parts)
              .withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("long")))
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("parts") - F.lit(1).cast("long"))
    # Small blocks share a bin; each part of a large one is a bin, with the block's first set in all of them.
    placed = placed.withColumn("at", F.explode(F.when(F.col("node") == F.col("block"), everywhere).otherwise(F.array("part"))))
    one = F.col("parts") == 1
    binned = placed.select("doc_id", F.when(one, F.pmod(F.xxhash64("block"), F.lit(bins))).otherwise(F.col("block")).alias("n"),
                           F.when(one, -1).otherwise(F.col("at")).alias("at"))

    def link(rows: DataFrame, name: str) -> DataFrame:
        # The members of blocks grow with the corpus, so they are never broadcast.
        with_text = rows.hint("merge").join(texts, "doc_id").select("n", "at", "text")
        link_table = _link_bin

        def link_bin(table: pa.Table) -> pa.Table:
            return link_table(table, percent)

        with_text.groupBy("n", "at").applyInArrow(link_bin, "a long, b long").write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    links = link(binned, "links")
    found = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    split = members.join(sizes.where(F.col("in_block") > TASK_SHINGLES), "block", "left_semi")
    if split.isEmpty():
        return found
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    sets = split.join(least, "node").select("node", "doc_id", "block", "n_shingles", (F.col("least") != F.col("block")).alias("visits"))
    return components(links.unionAll(link(_meetings(sets, keys, folder), "visits")), f"{folder}/joined")


def _meetings(sets: DataFrame, keys: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and bin (``n``, ``at``) of sets, so that each that ``visits`` meets all others that can be similar.

    No bin is planned for more than ``TASK_SHINGLES``.
    """
    spark, half = sets.sparkSession, TASK_SHINGLES // 2
    guest = F.when(F.col("visits"), F.col("n_shingles")).otherwise(0)
    visiting = sets.groupBy("block").agg(F.sum(guest).alias("visiting")).where("visiting > 0")
    sets.join(visiting, "block").write.parquet(f"{folder}/visiting")
    sets = spark.read.parquet(f"{folder}/visiting")
    many = sets.where(F.col("visiting") > half)
    columns = ["node", "doc_id", "n_shingles", "visits"]
    own_keys = keys.join(many.select("node"), "node", "left_semi").dropDuplicates(["node"])
    (sets.where(F.col("visiting") <= half).select(F.col("block").alias("place"), *columns)
     .unionAll(many.join(own_keys, "node").select(F.explode("keys").alias("place"), *columns))
     .write.parquet(f"{folder}/places"))
    places = spark.read.parquet(f"{folder}/places")
    sizes = (places.groupBy("place").agg(F.sum(guest).alias("guests"), F.sum("n_shingles").alias("all"), F.count("*").alias("sets"))
             .where("guests > 0 and sets > 1"))
    small = F.col("all") <= TASK_SHINGLES
    bins = -(-(sizes.where(small).agg(F.sum("all")).first()[0] or 0) // BIN_SHINGLES) or 1
    placed = places.join(sizes, "place")
    together = placed.where(small).select("doc_id", F.pmod(F.xxhash64("place"), F.lit(bins)).alias("n"), F.lit(-1).cast("long").alias("at"))
    # Parts of guests come first; two parts share a bin if one of them has guests.
    guests = F.ceil(F.col("guests") / half)
    parts = guests + F.ceil((F.col("all") - F.col("guests")) / half)
    part = F.when(F.col("visits"), F.pmod(F.xxhash64("node"), guests)).otherwise(guests + F.pmod(F.xxhash64("node"), parts - guests))
    others = F.sequence(F.lit(0).cast("long"), F.when(F.col("visits"), parts).otherwise(guests) - 1)
    apart = (placed.where(~small).select("doc_id", "place", parts.alias("parts"), part.alias("part"), F.explode(others).alias("other"))
             .where("part <> other")
             .select("doc_id", F.col("place").alias("n"), (F.least("part", "other") * F.col("parts") + F.greatest("part", "other")).alias("at")))
    return together.distinct().unionAll(apart)
