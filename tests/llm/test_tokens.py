from __future__ import annotations

import io
import zlib
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from railpulse.llm import tokens
from railpulse.llm.token_counts import at_limit, length_histogram, token_lengths
from railpulse.llm.token_records import END_ID, frame, read_record, read_token_records, record_files, write_token_records
from railpulse.llm.tokens import piece_encoder, vocabulary_path
from railpulse.session import run_dir


@lru_cache
def library() -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path())


def direct_ids(text: str | None) -> list[int]:
    return library().encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [
    "", " ", "  ", "a  b", "a   b ", "x\n \nfoo", "a\n b \nc d", " \u00a0 b", "it's <|endoftext|> don 't", "é 你好 wörld\t b",
    "a \r\n b\n\n c", "1 234 5", "word " * 50,
    "we'll they'RE 'tis ''s", "x\x1c\x1d y\x85 z\u2003\u2003q", "¼ ²x ªº µ", "naïve—“quoted”… 10€", "Привет, мир! שלום العربية १२३",
    "\u180e a\u200b b", "😀 fine 👍🏽", "e\u0301a \u0300", "\ufeffBOM \ufffd", "x" * 5000 + " y", "日本語、テスト。", "\u1c80 \ua7c2"])
def test_pieces_encode_like_whole_texts(text):
    encoder = piece_encoder(vocabulary_path())
    for _ in range(2):  # the second time from known pieces
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == direct_ids(text)


def test_added_tokens_have_their_own_id():
    end = library().token_to_id("<|endoftext|>")
    encoder = piece_encoder(vocabulary_path())
    ids = np.frombuffer(encoder.encode("one<|endoftext|> two <|endoftext|>"), encoder.dtype).tolist()
    assert ids.count(end) == 2 and ids == direct_ids("one<|endoftext|> two <|endoftext|>")


def test_every_character_splits_like_the_library():
    encoder = piece_encoder(vocabulary_path())
    for first in range(0, 0x11000, 64):
        chars = [chr(c) for c in range(first, first + 64) if not 0xD800 <= c < 0xE000]
        text = "".join(f"a{c}1{c} {c}{c}!" for c in chars)
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == direct_ids(text), hex(first)
        for c in chars:
            text = f"a{c}1{c} {c}{c}!"
            assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == direct_ids(text), hex(ord(c))


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 3)
    encoder = tokens.PieceEncoder(vocabulary_path())
    for text in ["one two three four", "five one six seven", "eight nine ten", "one two five"] * 2:
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == direct_ids(text)


def test_records_detect_damage():
    record = frame(b"payload")
    assert read_record(io.BytesIO(record)) == b"payload"
    for place in (0, 9, 13, len(record) - 1):
        damaged = bytearray(record)
        damaged[place] ^= 1
        with pytest.raises(ValueError):
            read_record(io.BytesIO(bytes(damaged)))


def test_round_trip(spark, odd_docs, odd_rows):
    folder = run_dir(spark, "records-test")
    index = write_token_records(odd_docs, folder, vocabulary_path())
    found = read_token_records(index, folder, vocabulary_path()).orderBy("start").collect()
    start = 0
    for row, (doc_id, text, *_) in zip(found, sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = np.array([*direct_ids(text), END_ID], dtype="<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert set(record_files(folder)) == {r["file"] for r in index.select("file").distinct().collect()}


def test_no_documents(spark, no_docs):
    folder = run_dir(spark, "records-test")
    index = write_token_records(no_docs, folder, vocabulary_path())
    assert read_token_records(index, folder, vocabulary_path()).count() == 0 and record_files(folder) == []
    assert length_histogram(token_lengths(no_docs, vocabulary_path())).count() == 0


def test_histogram_answers_every_limit(odd_docs, odd_rows):
    lengths = [len(direct_ids(r[1])) for r in odd_rows]
    histogram = length_histogram(token_lengths(odd_docs, vocabulary_path()))
    rows = {r["n_tokens"]: r for r in histogram.collect()}
    assert set(rows) == set(lengths)
    for limit, row in rows.items():
        longer = [n for n in lengths if n > limit]
        assert row["documents"] == lengths.count(limit)
        assert (row["documents_longer"], row["tokens_longer"]) == (len(longer), sum(longer))
        assert row["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert row["tokens_kept"] + row["tokens_cut"] == sum(lengths)
        assert row["documents_share"] == pytest.approx(1 - len(longer) / len(lengths))
    for limit in (0, 3, 100, 10**6):
        kept = at_limit(histogram, limit).first()
        assert kept["tokens_kept"] == sum(min(n, limit) for n in lengths)
        assert kept["documents_longer"] == sum(n > limit for n in lengths)
