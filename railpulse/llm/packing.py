"""Documents packed into training sequences of equal length and like attention cost.

A piece of n tokens costs n for the linear layers and a share that grows with the
square of n for attention within the piece. Documents longer than a sequence are
cut into whole sequences first. The rest, longest first, goes to the sequence
with the lowest cost so far among those with room for it; a piece
that fits nowhere whole is cut to the largest room there is.

Each task packs its own documents, up to a million tokens at a time, so memory
is bounded, nothing is shuffled and no document is too long. Such a batch gets
exactly as much room as it has tokens: full sequences, and for the rest, which fills
none, shorter ones whose lengths are powers of two. So no sequence needs padding.

Null and empty texts consist of the end id alone. Repeated rows are packed each
time. Columns other than ``doc_id`` and ``text`` are ignored; an empty table
gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.tokens import piece_encoder

END_ID = 1
SEQUENCE_TOKENS = 2048
BATCH_TOKENS = 1 << 20
HIDDEN_SIZE = 4096
PIECE_COLUMNS = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + length`` of a document that has ``doc_tokens``."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` tokens and the others."""
        return (Piece(self.doc_id, self.start, length, self.doc_tokens, self.ids[:length]),
                Piece(self.doc_id, self.start + length, self.length - length, self.doc_tokens, self.ids[length:]))


def attention_cost(length: int, hidden_size: int = HIDDEN_SIZE) -> float:
    """The cost of a piece in tokens: linear layers, and attention of each token to those before it."""
    return length + length * length / (6 * hidden_size)


def sequence_lengths(tokens: int, longest: int) -> list[int]:
    """Lengths of sequences that hold exactly ``tokens``: full ones, then powers of two."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]


def pack(pieces: list[Piece], longest: int = SEQUENCE_TOKENS) -> Iterator[tuple[Piece, int, int]]:
    """Each piece with its sequence and its offset there; pieces that fit nowhere whole are cut."""
    lengths = np.array(sequence_lengths(sum(piece.length for piece in pieces), longest), dtype=np.int64)
    room, cost = lengths.copy(), np.zeros(len(lengths))
    for piece in sorted(pieces, key=lambda piece: -piece.length):
        while piece.length:
            wanted = min(piece.length, int(room.max()))
            place = int(np.where(room >= wanted, cost, np.inf).argmin())
            head, piece = piece.cut(wanted)
            yield head, place, int(lengths[place] - room[place])
            room[place] -= wanted
            cost[place] += attention_cost(wanted)


def placed_pieces(documents: Iterator[tuple[int | None, np.ndarray]], sequence: int, longest: int,
                  batch_tokens: int) -> Iterator[tuple[Piece, int, int]]:
    """The pieces of all documents (id and tokens) with their sequence, counted from ``sequence``, and offset."""
    waiting: list[Piece] = []

    def packed() -> Iterator[tuple[Piece, int, int]]:
        nonlocal sequence
        last = sequence - 1
        for piece, place, offset in pack(waiting, longest):
            last = max(last, sequence + place)
            yield piece, sequence + place, offset
        sequence = last + 1
        waiting.clear()

    tokens = 0
    for doc_id, ids in documents:
        rest = Piece(doc_id, 0, len(ids), len(ids), ids)
        while rest.length >= longest:
            full, rest = rest.cut(longest)
            yield full, sequence, 0
            sequence += 1
        if rest.length:
            waiting.append(rest)
            tokens += rest.length
        if tokens >= batch_tokens:
            yield from packed()
            tokens = 0
    yield from packed()


def pack_documents(docs: DataFrame, vocabulary: str, longest: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                   batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Encode every whole text and place all its tokens in sequences of at most ``longest`` (a power of two) tokens.

    One row per piece: ``doc_id``, ``start`` (the document's tokens before it), ``length``, ``doc_tokens``,
    ``sequence_id`` (unique, with gaps), ``offset`` there, and ``ids``, little-endian unsigned 32-bit integers.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(vocabulary)
        end = np.array([end_id], dtype=encoder.dtype)
        documents = ((doc_id, np.append(np.frombuffer(encoder.encode(text.as_py()), encoder.dtype), end))
                     for batch in batches for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)))
        pieces = placed_pieces(documents, TaskContext.get().partitionId() << 40, longest, batch_tokens)
        for some in batched(pieces, 2000):
            rows = ((p.doc_id, p.start, p.length, p.doc_tokens, sequence, offset, p.ids.astype("<u4").tobytes())
                    for p, sequence, offset in some)
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()])]
            yield pa.RecordBatch.from_arrays(columns, names=PIECE_COLUMNS)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(write, PIECES_SCHEMA)
