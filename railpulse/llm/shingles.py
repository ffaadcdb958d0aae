"""Word shingles of whole Arrow batches as 64-bit hashes, computed with array operations.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return; ASCII letters are lower-cased. A text with
fewer words than a shingle has its whole word sequence as its only shingle; a
text without words, or no text, has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

WORDS = 5
SLICE_BYTES = 1 << 21
_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


@lru_cache(maxsize=4)
def _powers(bits: int, inverse: bool) -> np.ndarray:
    out = np.full(1 << bits, _INVERSE if inverse else _ODD, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of whole texts of about ``slice_bytes``; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8) if column.buffers()[2] else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _pieces(inside: np.ndarray, cut: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of about ``SLICE_BYTES`` that end between words."""
    first, size = 0, len(inside)
    while first < size:
        last = first + SLICE_BYTES
        while last < size:
            gaps = np.flatnonzero(~inside[last:last + SLICE_BYTES] | cut[last:last + SLICE_BYTES][:size - last])
            if len(gaps):
                last += int(gaps[0])
                break
            last += SLICE_BYTES
        yield first, min(last, size)
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and the row that holds it."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    before = np.concatenate(([False], inside[:-1]))
    starts = np.flatnonzero(inside & (~before | cut[:-1]))
    after = np.concatenate((inside[1:], [False]))
    ends = np.flatnonzero(inside & (~after | cut[1:])) + 1
    hashes, done = [], 0
    for first, last in _pieces(inside, cut):
        own = slice(done, int(np.searchsorted(starts, last)))
        done = own.stop
        bits = max(22, int(last - first).bit_length())
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(
            _BYTE[_LOWER[data[first:last]]] * _powers(bits, False)[:last - first], dtype=np.uint64)))
        hashes.append((total[ends[own] - first] - total[starts[own] - first]) * _powers(bits, True)[starts[own] - first])
    return mix(np.concatenate(hashes)), np.searchsorted(offsets, starts, side="right") - 1


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all rows in order (repeats kept), and the bounds of each row's run."""
    word, row = word_hashes(data, offsets)
    rows = len(offsets) - 1
    counts = np.bincount(row, minlength=rows)
    if len(word) >= words:
        summed = np.zeros(len(word) - words + 1, dtype=np.uint64)
        for k in range(words):
            summed = summed * _ODD + word[k:len(word) - words + 1 + k]
        whole = row[:len(summed)] == row[words - 1:]
        full, full_row = mix(summed[whole]), row[:len(summed)][whole]
    else:
        full, full_row = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        first = np.concatenate(([0], np.cumsum(counts)))[short]
        value = np.zeros(len(short), dtype=np.uint64)
        for k in range(words - 1):
            there = k < counts[short]
            value[there] = value[there] * _ODD + word[first[there] + k]
        extra = mix(value + counts[short].astype(np.uint64))
        order = np.argsort(np.concatenate((full_row, short)), kind="stable")
        full, full_row = np.concatenate((full, extra))[order], np.concatenate((full_row, short))[order]
    return full, np.searchsorted(full_row, np.arange(rows + 1))


def shingle_sets(column: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(column):
        hashes, bounds = shingle_hashes(data, offsets, words)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(hashes[a:b])


def permuted_minima(values: np.ndarray, starts: np.ndarray, permutations: int) -> np.ndarray:
    """MinHash values, one row per permutation and one column per run of ``values`` that begins at ``starts``."""
    low = (values >> np.uint64(32)).astype(np.uint32)
    seeds = mix(np.arange(1, 2 * permutations + 1, dtype=np.uint64) * _ODD).astype(np.uint32)
    out = np.empty((permutations, len(starts)), dtype=np.uint32)
    moved = np.empty_like(low)
    for i in range(permutations):
        np.bitwise_xor(low, seeds[2 * i], out=moved)
        np.multiply(moved, seeds[2 * i + 1] | np.uint32(1), out=moved)
        np.minimum.reduceat(moved, starts, out=out[i])
    return out
