"""Packed sequences hold every token once, without gaps or padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from railpulse.llm import packing
from railpulse.llm.tokens import vocabulary_path


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(1, 150), max_size=60), st.integers(1, 500))
def test_every_token_lies_in_one_full_sequence(lengths, batch_tokens):
    documents = [(n, np.arange(length) + 1000 * n) for n, length in enumerate(lengths)]
    sequences, texts = defaultdict(dict), defaultdict(dict)
    for piece, sequence, offset in packing.placed_pieces(iter(documents), 7, 64, batch_tokens):
        assert piece.length == len(piece.ids) > 0 and piece.doc_tokens == lengths[piece.doc_id]
        sequences[sequence][offset] = piece.length
        texts[piece.doc_id][piece.start] = piece.ids
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces.items()):
            assert offset == end
            end += length
        assert end <= 64 and end & (end - 1) == 0
    for n, ids in documents:
        assert np.concatenate([part for _, part in sorted(texts[n].items())]).tolist() == ids.tolist()
    assert len(texts) == len(lengths)


def test_costs_are_alike():
    rng = np.random.default_rng(5)
    pieces = [packing.Piece(n, 0, length, length, np.zeros(length)) for n, length in enumerate(rng.integers(1, 1500, 2000).tolist())]
    costs = defaultdict(float)
    for piece, sequence, _ in packing.pack(pieces):
        costs[sequence] += packing.attention_cost(piece.length)
    full = sorted(costs.values())[11:]
    assert full[-1] < 1.05 * full[0]


def test_documents_come_back_whole(odd_docs, odd_rows, no_docs):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(vocabulary_path())
    pieces = defaultdict(list)
    for r in packing.pack_documents(odd_docs, vocabulary_path(), longest=256, batch_tokens=3000).collect():
        pieces[r.doc_id].append((r.start, list(np.frombuffer(r.ids, "<u4")), r.doc_tokens))
    expected = defaultdict(list)
    for doc_id, text, *_ in odd_rows:
        expected[doc_id].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [1])
    assert pieces.keys() == expected.keys()
    for doc_id, texts in expected.items():
        assert sum(len(ids) for _, ids, _ in pieces[doc_id]) == sum(map(len, texts))
        if len(texts) == 1:
            assert [i for _, ids, _ in sorted(pieces[doc_id]) for i in ids] == texts[0]
            assert {total for *_, total in pieces[doc_id]} == {len(texts[0])}
    assert packing.pack_documents(no_docs, vocabulary_path()).count() == 0
