"""Benchmark items inside documents, found by MinHash and confirmed by exact containment.

An item is far shorter than most documents, so the similarity of the two sets
says little. Documents are therefore cut into passages of doubling sizes, and an
item is compared only with passages of its own size class: two neighbouring
blocks, each at least as long as the item, so that every occurrence lies whole
in one passage. There a contained item has a similarity of 0.17 or more, and 64
permutations miss it fewer than once in 100,000 times. For each candidate the
item's shingles are then looked up in the whole document.

Documents stream through without a shuffle. The items are stored in files of
bounded size, which each task reads and indexes one at a time; neither the driver
nor a task ever holds the whole benchmark. Long texts are searched in sections.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.shingles import permuted_minima, shingle_hashes, shingle_sets, text_slices
from railpulse.llm.storage import open_store
from railpulse.session import run_dir

CONTAINMENT = 0.75
PERMUTATIONS = 64
FILE_CHARS = 1 << 24
SECTION_SHINGLES = 1 << 17
LEAKS = "array<struct<item_id:bigint,containment:double>>"
LEAKS_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))


@dataclass(frozen=True)
class ItemIndex:
    """Items with their shingles, and for each size class the sorted MinHash keys with their items."""

    ids: list[int]
    sets: list[np.ndarray]
    classes: dict[int, tuple[np.ndarray, np.ndarray]]


def _keys(minima: np.ndarray) -> np.ndarray:
    """Minima made comparable across permutations, as one number each."""
    return minima.astype(np.uint64) | np.arange(len(minima), dtype=np.uint64)[:, None] << np.uint64(32)


def index_items(ids: list[int], texts: pa.Array) -> ItemIndex:
    """Index items by the power of two that their number of shingles reaches; items without words are left out."""
    kept = [(i, s) for i, s in zip(ids, shingle_sets(texts)) if len(s)]
    by_class: dict[int, list[int]] = {}
    for n, (_, shingles) in enumerate(kept):
        by_class.setdefault(max(0, int(len(shingles) - 1).bit_length()), []).append(n)
    classes = {}
    for size, members in by_class.items():
        sets = [kept[n][1] for n in members]
        starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
        keys = _keys(permuted_minima(np.concatenate(sets), starts, PERMUTATIONS))
        item = np.broadcast_to(np.array(members), keys.shape).ravel()
        order = np.argsort(keys.ravel(), kind="stable")
        classes[size] = keys.ravel()[order], item[order]
    return ItemIndex([i for i, _ in kept], [s for _, s in kept], classes)


@lru_cache(maxsize=1)
def read_index(file: str) -> tuple[ItemIndex, dict[int, _Filter]]:
    """The index of one stored file of items, kept by the worker process until it needs another."""
    store, path = open_store(file)
    items = pq.read_table(path, filesystem=store)
    index = index_items(items["item_id"].to_pylist(), items["text"].combine_chunks())
    return index, {size: _Filter(keys) for size, (keys, _) in index.classes.items()}


def _sections(bounds: np.ndarray, overlap: int) -> Iterator[list[tuple[int, int, int]]]:
    """Sections of all rows (row, start, stop), in groups of bounded length.

    Sections of one row overlap by ``overlap`` places, so that each passage lies whole in one.
    """
    step = -(-SECTION_SHINGLES // overlap) * overlap
    group, held = [], 0
    for row, (first, last) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        for start in range(first, last, step):
            section = row, start, min(last, start + step + overlap)
            if group and held + section[2] - start > SECTION_SHINGLES:
                yield group
                group, held = [], 0
            group.append(section)
            held += section[2] - start
    if group:
        yield group


def _every(first: np.ndarray, counts: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts at every ``step`` places inside each run, and how many each run has."""
    pieces = -(-counts // step)
    within = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    return np.repeat(first, pieces) + within * step, pieces


class _Filter:
    """Tells quickly that most keys are in no item."""

    def __init__(self, keys: np.ndarray):
        self.mask = np.uint64((1 << max(16, int(len(keys) * 16).bit_length())) - 1)
        self.there = np.zeros(int(self.mask) + 1, dtype=bool)
        self.there[self._place(keys)] = True

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys ^ keys >> np.uint64(29)) & self.mask

    def pick(self, keys: np.ndarray) -> np.ndarray:
        return np.flatnonzero(self.there[self._place(keys)])


def _candidates(hashes: np.ndarray, sections: list[tuple[int, int, int]], index: ItemIndex,
                filters: dict[int, _Filter]) -> set[tuple[int, int]]:
    """Pairs of a row and an item of which some passage shares a MinHash value."""
    found = set()
    rows = np.array([row for row, _, _ in sections])
    lengths = np.array([stop - start for _, start, stop in sections])
    smallest = min(index.classes)
    starts, blocks = _every(np.cumsum(lengths) - lengths, lengths, 1 << smallest)
    minima = permuted_minima(np.concatenate([hashes[start:stop] for _, start, stop in sections]), starts, PERMUTATIONS)
    for size in range(smallest, max(index.classes) + 1):
        if size > smallest:
            starts, blocks = _every(np.cumsum(blocks) - blocks, blocks, 2)
            minima = np.minimum.reduceat(minima, starts, axis=1)
        if size not in index.classes:
            continue
        section = np.repeat(np.arange(len(sections)), blocks)
        passages = minima.copy()
        joined = np.flatnonzero(section[:-1] == section[1:])
        passages[:, joined] = np.minimum(minima[:, joined], minima[:, joined + 1])
        known, item = index.classes[size]
        for permutation, values in enumerate(passages):
            keys = values.astype(np.uint64) | np.uint64(permutation << 32)
            maybe = filters[size].pick(keys)
            left, right = (np.searchsorted(known, keys[maybe], side=side) for side in ("left", "right"))
            for at, a, b in zip(maybe[left < right], left[left < right], right[left < right]):
                found.update((int(rows[section[at]]), int(n)) for n in item[a:b])
    return found


def find_items(texts: pa.Array, index: ItemIndex, filters: dict[int, _Filter], least: float) -> Iterator[list[dict]]:
    """For each text the items contained in it."""
    for _, data, offsets in text_slices(texts):
        hashes, bounds = shingle_hashes(data, offsets)
        found: list[list[dict]] = [[] for _ in offsets[1:]]
        candidates = set()
        if index.classes:
            for sections in _sections(bounds, 2 << max(index.classes)):
                candidates |= _candidates(hashes, sections, index, filters)
        for text, n in sorted(candidates):
            share = np.isin(index.sets[n], hashes[bounds[text]:bounds[text + 1]]).mean()
            if share >= least:
                found[text].append({"item_id": index.ids[n], "containment": float(share)})
        yield from found


def mark_leaks(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT, leaks: str = "leaks") -> DataFrame:
    """Every row of ``docs`` with a last column of the benchmark items that it contains.

    ``containment`` is the share of the item's distinct five-word shingles that
    the whole document has; items reaching ``least`` are listed. An item of
    fewer than five words is found only in a document of exactly these words.
    Null and empty texts, on either side, match nothing; so does an item without
    an ``item_id``. An empty benchmark leaves every list empty. A column of
    ``docs`` named like ``leaks`` is replaced.
    """
    docs = docs.drop(leaks)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    folder = run_dir(docs.sparkSession, "benchmark-items")
    files = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // FILE_CHARS)
    items.repartition(max(1, files), "item_id", "text").write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder).inputFiles()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for file in stored:
                lists = [old + new for old, new in zip(lists, find_items(batch.column("text"), *read_index(file), least))]
            column = pa.array(lists, LEAKS_TYPE)
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, leaks])

    return docs.mapInArrow(mark, f"{schema}, `{leaks}` {LEAKS}")


def leaked_items(docs: DataFrame, benchmark: DataFrame, least: float = CONTAINMENT) -> DataFrame:
    """One row for each document and benchmark item that it contains: ``doc_id``, ``item_id``, ``containment``."""
    marked = mark_leaks(docs.select("doc_id", "text"), benchmark, least)
    return marked.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.item_id", "leak.containment")
