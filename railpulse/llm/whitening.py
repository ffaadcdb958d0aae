"""Whitened embeddings from exact integer cross-products.

Every entry becomes an integer, ``floor(64 * entry) + 1,000,000``. Blocks of rows are
cut into bit planes: one bit of one dimension, packed across the rows into
64-bit words. The AND of two planes has as many set bits as there are rows with
both bits, and these counts, weighted by the bits' values, add up to the exact
sums of products. Each block shifts a dimension by its smallest value first, so
that few planes are needed. Spark adds up the blocks. The scatter matrix is
centred in integers, and only then turned into doubles for its eigenvectors.

Rows whose vector is null, empty or holds a null, NaN or infinite entry are left
out, and so are vectors of another length than the most frequent one. Entries
are clamped so that their integers stay below 2 ** 61. Directions in
which the vectors don't vary (to double precision) give no component. Repeated
rows count each time; an empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE, OFFSET = 64, 1_000_000
COMPONENTS = 32
BLOCK_ROWS = 1 << 13
SMALLEST_SHARE = 1e-12  # of the largest eigenvalue; below it an eigenvalue is mostly rounding error
SUM_SCHEMA = "size int, i int, j int, total decimal(38,0)"


def integer_vectors(vectors: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length among the usable vectors: their places in the batch and their integers, a row each."""
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.cumsum(lengths) - lengths
    for size in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == size)
        block = entries[starts[rows][:, None] + np.arange(size)]
        usable = np.isfinite(block).all(axis=1)
        with np.errstate(over="ignore"):
            whole = np.clip(np.floor(SCALE * block[usable]), -(2.0**60), 2.0**60)
        if usable.any():
            yield rows[usable], whole.astype(np.int64) + OFFSET


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Words that hold one bit of one dimension across all rows: dimensions x bits x words."""
    rows, size = values.shape
    planes = np.zeros((size, bits, -(-rows // 64) * 8), dtype=np.uint8)
    for bit in range(bits):
        packed = np.packbits(((values >> bit) & 1).astype(np.uint8).T, axis=1)
        planes[:, bit, :packed.shape[1]] = packed
    return planes.view(np.uint64)


def cross_products(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums, and sums of products of all pairs of dimensions, of non-negative integers; exact Python integers."""
    size = values.shape[1]
    bits = max(1, int(values.max()).bit_length())
    planes = bit_planes(values, bits).reshape(size * bits, -1)
    both = np.empty((size * bits, size * bits), dtype=np.int64)
    for k, plane in enumerate(planes):
        both[k, k:] = both[k:, k] = np.bitwise_count(planes[k:] & plane).sum(axis=1, dtype=np.int64)
    kind = np.int64 if 2 * bits + len(values).bit_length() < 63 else object
    weights = np.array([1 << bit for bit in range(bits)], dtype=kind)
    counts = both.reshape(size, bits, size, bits).astype(kind)
    products = ((counts * weights).sum(axis=3) * weights[:, None]).sum(axis=1)
    ones = both.diagonal().reshape(size, bits).astype(kind)
    return (ones * weights).sum(axis=1).astype(object), products.astype(object)


def _partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per vector length of a task: rows (at -1, -1), sums (i, -1) and sums of products (i, j), without the offset."""
    rows, sums, products = Counter(), {}, {}
    for batch in batches:
        for _, found in integer_vectors(batch.column(0)):
            size = found.shape[1]
            for start in range(0, len(found), BLOCK_ROWS):
                block = found[start:start + BLOCK_ROWS] - OFFSET
                low = block.min(axis=0)
                part, both = cross_products(block - low)
                n, low = len(block), low.astype(object)
                rows[size] += n
                shift = np.outer(low, part)
                products[size] = products.get(size, 0) + both + shift + shift.T + n * np.outer(low, low)
                sums[size] = sums.get(size, 0) + part + n * low
    for size, n in rows.items():
        i, j = np.triu_indices(size)
        totals = [n, *sums[size], *products[size][i, j]]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(totals), size), pa.int32()),
            pa.array(np.concatenate([[-1], np.arange(size), i]), pa.int32()),
            pa.array(np.concatenate([np.full(size + 1, -1), j]), pa.int32()),
            pa.array([Decimal(int(total)) for total in totals], pa.decimal128(38, 0)),
        ], names=["size", "i", "j", "total"])


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``rows`` vectors with these ``sums``, and unit eigenvectors (columns) by falling eigenvalue.

    ``identity_error`` is the largest deviation of the whitened covariance from the identity.
    """

    rows: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit all usable vectors; None if there are none. One row per pair of dimensions reaches the driver."""
    found = vectors.select(F.col(column).cast("array<double>"))
    added = found.mapInArrow(_partial_sums, SUM_SCHEMA).groupBy("size", "i", "j").agg(F.sum("total").alias("total"))
    totals = added.toPandas()
    if totals.empty:
        return None
    lengths = totals[totals.i == -1].sort_values(["total", "size"])
    size, n = int(lengths["size"].iloc[-1]), int(lengths["total"].iloc[-1])
    totals = totals[totals["size"] == size]
    sums, products = np.zeros(size, dtype=object), np.zeros((size, size), dtype=object)
    for i, j, total in zip(totals.i, totals.j, totals.total):
        if j >= 0:
            products[i, j] = products[j, i] = int(total)
        elif i >= 0:
            sums[i] = int(total)
    centred = n * products - np.outer(sums, sums)
    covariance = (centred / (n * n)).astype(np.float64)
    values, directions = np.linalg.eigh(covariance)
    values, directions = values[::-1], directions[:, ::-1]
    kept = int((values[:components] > max(values[0], 0) * SMALLEST_SHARE).sum())
    values, directions = values[:kept], directions[:, :kept]
    directions = directions * np.where(directions[np.abs(directions).argmax(axis=0), np.arange(kept)] < 0, -1.0, 1.0)
    scaled = directions / np.sqrt(values)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(kept)).max() if kept else 0.0
    trace = sum(centred[i, i] for i in range(size)) / (n * n)
    return Whitening(n, sums + n * OFFSET, directions, values, values / trace if kept else values, float(error))


def squared_deviations(centred: np.ndarray) -> list[int | None]:
    """Exact sums of squares of each row; None where one doesn't fit 63 bits."""
    if np.square(centred.astype(np.float64)).sum(axis=1).max(initial=0) < 2.0**62:
        return np.square(centred.astype(np.int64)).sum(axis=1).tolist()
    exact = (centred.astype(object) ** 2).sum(axis=1)
    return [int(total) if total < 1 << 63 else None for total in exact]


def whiten(vectors: DataFrame, fitted: Whitening | None, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """Each usable vector's coordinate on every component, scaled to unit variance.

    Returns ``key``, ``deviation`` (the exact sum of squares of ``rows * x - sums``, null beyond 63 bits) and
    ``whitened``, an array with one entry per component.
    """
    schema = f"{key} long, deviation long, whitened array<double>"
    source = vectors.select(F.col(key).cast("long"), F.col(column).cast("array<double>"))
    if fitted is None:
        return source.sparkSession.createDataFrame([], schema)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scaled = fitted.vectors / np.sqrt(fitted.values)
        fits = fitted.rows.bit_length() <= 30
        sums = fitted.sums.astype(np.int64) if fits and max(map(abs, fitted.sums)) < 1 << 62 else fitted.sums
        for batch in batches:
            for places, found in integer_vectors(batch.column(1)):
                if found.shape[1] != len(sums):
                    continue
                small = sums.dtype != object and np.abs(found).max() < 1 << 32
                centred = found * fitted.rows - sums if small else found.astype(object) * fitted.rows - fitted.sums
                whitened = (centred / fitted.rows).astype(np.float64) @ scaled
                offsets = np.arange(len(found) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(places)), pa.array(squared_deviations(centred), pa.int64()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(whitened.ravel()))], names=[key, "deviation", "whitened"])

    return source.mapInArrow(project, schema)
