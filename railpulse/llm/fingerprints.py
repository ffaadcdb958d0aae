"""Similarity digests of documents from hashed byte triplets.

Every window of five bytes adds six triplets to 256 buckets. The digest holds
each bucket's quartile among the document's buckets in two bits, after one byte
for the length on a logarithmic scale. Unlike a checksum, digests of similar
texts are similar: their difference score is small.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.llm.shingles import mix, text_slices
from railpulse.session import run_dir

BUCKETS = 256
TRIPLETS = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
MOST_DIFFERENCE = 512
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")
_TABLES = (mix(np.arange(1, 3 * len(TRIPLETS) * 256 + 1, dtype=np.uint64)) & np.uint64(BUCKETS - 1)).astype(
    np.uint8).reshape(len(TRIPLETS), 3, 256)


def digests(texts: pa.Array) -> np.ndarray:
    """One row of 65 bytes for each text: length class, then the buckets' quartiles, four to a byte."""
    out = []
    for _, data, offsets in text_slices(texts):
        rows, lengths = len(offsets) - 1, np.diff(offsets)
        counts = np.zeros(rows * BUCKETS, dtype=np.int64)
        if len(data) > 4:
            row = np.repeat(np.arange(rows, dtype=np.int64), lengths)
            inside = row[:-4] == row[4:]
            at = (row[:-4] * BUCKETS)[inside]
            for (i, j), (one, two, three) in zip(TRIPLETS, _TABLES):
                bucket = one[data[:-4]] ^ two[data[i:len(data) - 4 + i]] ^ three[data[j:len(data) - 4 + j]]
                counts += np.bincount(at + bucket[inside], minlength=len(counts))
        counts = counts.reshape(rows, BUCKETS)
        marks = np.sort(counts, axis=1)[:, [BUCKETS // 4 - 1, BUCKETS // 2 - 1, BUCKETS * 3 // 4 - 1]]
        quartile = (counts[:, :, None] > marks[:, None, :]).sum(axis=2).astype(np.uint8).reshape(rows, -1, 4)
        body = quartile[:, :, 0] << 6 | quartile[:, :, 1] << 4 | quartile[:, :, 2] << 2 | quartile[:, :, 3]
        length = np.minimum(255, np.log1p(lengths) * 10).astype(np.uint8)
        out.append(np.concatenate((length[:, None], body), axis=1))
    return np.concatenate(out) if out else np.zeros((0, 1 + BUCKETS // 4), np.uint8)


def difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Difference scores of digests, row by row: quartile steps (opposite quartiles count double) and length."""
    steps = np.zeros(len(a), dtype=np.int64)
    for shift in (0, 2, 4, 6):
        step = np.abs((a[:, 1:] >> shift & 3).astype(np.int16) - (b[:, 1:] >> shift & 3).astype(np.int16))
        steps += np.where(step == 3, 6, step).sum(axis=1)
    length = np.abs(a[:, 0].astype(np.int64) - b[:, 0].astype(np.int64))
    return steps + np.where(length <= 1, length, 4 * length)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """1 for equal digests, falling with the difference score to 0 at ``MOST_DIFFERENCE`` and beyond."""
    return 1 - np.minimum(difference(a, b), MOST_DIFFERENCE) / MOST_DIFFERENCE


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as many characters from the start of the following text, or all."""
    changed = len(text) // 3
    return text[:len(text) - changed] + following[:changed]


def _compared(ids: pa.Array, texts: list[str], following: list[str], own: np.ndarray, after: np.ndarray) -> list[pa.Array]:
    changed = [edited(a, b) for a, b in zip(texts, following)]
    of_changed = digests(pa.array(changed, pa.large_string()))
    return [
        ids, pa.array([len(t) for t in texts], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in changed], pa.string()),
        pa.array([d.tobytes().hex() for d in own], pa.string()),
        pa.array([d.tobytes().hex() for d in of_changed], pa.string()),
        pa.array(likeness(own, of_changed)), pa.array(likeness(own, after)),
    ]


_NAMES = [part.split()[0] for part in RESULT.split(", ")]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Digest every whole text, its edited form and its neighbour, and tell how alike they are.

    The neighbour is the next document in descending ``doc_id`` (after the last
    one: the first); it also supplies the text of the edit. Null texts are
    empty. Documents with one ``doc_id`` follow each other in a fixed order,
    null ids come last. A single document is its own neighbour.

    Documents are range-partitioned once and compared while they stream by. Only
    the first and the last text of each partition are kept for the neighbours
    that another task holds.
    """
    columns = RESULT + ", part int, first_text string, last_text string"

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held: tuple[pa.Array, list[str], np.ndarray] | None = None

        def out(values: list[pa.Array], first: str | None = None, last: str | None = None) -> pa.RecordBatch:
            rows = len(values[0])
            return pa.RecordBatch.from_arrays(
                [*values, pa.array([part] * rows, pa.int32()), pa.array([first] * rows, pa.string()),
                 pa.array([last] * rows, pa.string())], names=[*_NAMES, "part", "first_text", "last_text"])

        blank = [pa.nulls(1, kind) for kind in (pa.int64(), pa.int64(), *[pa.string()] * 3, pa.float64(), pa.float64())]
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, column = batch.column(0), batch.column(1).fill_null("")
            texts, own = column.to_pylist(), digests(column)
            if held is None:
                yield out(blank, first=texts[0])
            else:
                ids, texts = pa.concat_arrays([held[0], ids]), held[1] + texts
                own = np.concatenate((held[2], own))
            if len(texts) > 1:
                yield out(_compared(ids[:-1], texts[:-1], texts[1:], own[:-1], own[1:]))
            held = ids[-1:], texts[-1:], own[-1:]
        if held is not None:
            yield out([held[0], *blank[1:]], last=held[1][0])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, following = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            own, after = digests(batch.column(1)), digests(batch.column(2))
            yield pa.RecordBatch.from_arrays(_compared(batch.column(0), texts, following, own, after), names=_NAMES)

    spark = docs.sparkSession
    order = [F.col("doc_id").desc_nulls_last()]
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order)
               .sortWithinPartitions(*order, F.xxhash64("text")))
    folder = f"{run_dir(spark, 'fingerprints')}/streamed"
    ordered.mapInArrow(stream, columns).write.parquet(folder)
    streamed = spark.read.schema(columns).parquet(folder)
    # One row for each partition, without its texts.
    parts = streamed.where("first_text is not null").select("part")
    by_part = Window.orderBy("part")
    whole = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = parts.select("part", F.coalesce(F.lead("part").over(by_part), F.first("part").over(whole)).alias("next_part"))
    first = streamed.where("first_text is not null").select(F.col("part").alias("next_part"), "first_text")
    edges = (streamed.where("last_text is not null").select("doc_id", "last_text", "part")
             .join(following, "part").join(first, "next_part").select("doc_id", "last_text", "first_text"))
    inner = streamed.where("fingerprint is not null").select(*_NAMES)
    return inner.unionAll(edges.mapInArrow(finish, RESULT))
