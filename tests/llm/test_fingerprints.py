from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest

from railpulse.llm.fingerprints import digests, fingerprint_edits, likeness
from tests.llm.conftest import made_up_text


def test_edits_and_neighbours(odd_docs, odd_rows):
    found = {r["doc_id"]: r for r in fingerprint_edits(odd_docs).collect()}
    rows = sorted((r for r in odd_rows if r[0] is not None and r[0] != 60), key=lambda r: -r[0])
    for (doc_id, text, *_), (_, following, *_) in zip(rows, rows[1:]):
        text, following = text or "", following or ""
        third = len(text) // 3
        changed = text[:len(text) - third] + following[:third]
        row = found[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        own, edited, after = digests(pa.array([text, changed, following]))
        assert (row["fingerprint"], row["edited_fingerprint"]) == (own.tobytes().hex(), edited.tobytes().hex())
        assert row["near_edited"] == pytest.approx(likeness(own[None], edited[None])[0])
        assert row["near_next"] == pytest.approx(likeness(own[None], after[None])[0])
    assert found[30]["fingerprint"] == found[31]["fingerprint"]


def test_counts_and_single_documents(spark, odd_docs, no_docs):
    assert fingerprint_edits(odd_docs).count() == odd_docs.count()
    assert fingerprint_edits(no_docs).count() == 0
    alone = fingerprint_edits(spark.createDataFrame([(1, "abcdefghi")], "doc_id long, text string")).collect()
    assert alone[0]["edited_sha256"] == hashlib.sha256(b"abcdefabc").hexdigest() and alone[0]["near_next"] == 1


def test_similar_texts_have_similar_digests():
    texts = [made_up_text(i, 300) for i in range(30)]
    edited = [" ".join([*t.split()[:200], *made_up_text(i + 99, 100).split()]) for i, t in enumerate(texts)]
    own, changed = digests(pa.array(texts)), digests(pa.array(edited))
    assert likeness(own, changed).min() > likeness(own[:-1], own[1:]).max()
