"""The corpus queries and the pipeline on small tables made up for these tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from railpulse.llm import queries
from railpulse.llm.token_records import read_record
from railpulse.llm.tokens import vocabulary_path
from tests.llm.conftest import made_up_text

INSULTS = ("zorblig", "quimpet", "drongle")
TOXIC = {n for n in range(400) if n % 5 == 0}


def text_of(n: int) -> str:
    """Made-up prose; every fifth text holds made-up insults."""
    words = made_up_text(n, 60).split()
    if n in TOXIC:
        words[9:9] = [INSULTS[n % 3], INSULTS[(n + 1) % 3]]
        words[40:40] = INSULTS
    return " ".join(words)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = str(tmp_path_factory.mktemp("corpus"))
    item = made_up_text(7000, 30)
    rows = [(n, text_of(n), "en", f"src{n % 3}", 1) for n in range(400)]
    rows += [(500, text_of(1), "en", "src0", 1), (501, f"{text_of(2)} tail", "en", "src1", 1),
             (502, f"{made_up_text(7001, 50)} {item} end", "en", "src2", 1), (503, None, None, None, 0), (504, "", "en", "src0", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, 1, int(n in TOXIC)) for n in range(400)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, item), (2, made_up_text(7002, 30))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_toxicity_learns_from_three_quarters_of_the_labels(spark, folder, monkeypatch):
    learned = []
    learn = queries.toxicity.learn_toxicity

    def note(docs, labels):
        learned.extend(r["doc_id"] for r in labels.collect())
        return learn(docs, labels)

    monkeypatch.setattr(queries.toxicity, "learn_toxicity", note)
    found = queries.toxicity_scores(spark, folder).collect()
    held_out = {n for n in range(600) if zlib.crc32(str(n).encode()) % 4 == 2}
    assert len(found) == 405 and set(learned) == set(range(400)) - held_out
    for r in found:
        assert r["held_out"] == (r["doc_id"] in held_out) and r["predicted"] == int(r["score"] >= 0.3) == int(r["doc_id"] in TOXIC)


def test_source_mix_takes_whole_documents(spark, folder):
    words = {n: len(text_of(n).split()) for n in range(400)}
    for r in queries.source_mix(spark, folder).collect():
        assert r["taken"] in (0, r["size"], 2 * r["size"]) and r["size"] == words.get(r["doc_id"], r["size"])


def test_the_pipeline_drops_what_it_should_and_writes_the_rest(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected = {n for n in range(400) if n not in TOXIC} | {503, 504}
    for (name, stage), gone in zip(corpus_pipeline.STAGES[:3], (TOXIC, {500, 501}, {502})):
        before = {r["doc_id"] for r in docs.collect()}
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        assert before - {r["doc_id"] for r in docs.collect()} == gone, name
    assert {r["doc_id"] for r in docs.collect()} == expected

    tokenizer = Tokenizer.from_file(vocabulary_path())
    index = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in index} <= expected and len(index) > 300
    for r in index[::25]:
        with open(r["file"].removeprefix("file:"), "rb") as stream:
            stream.seek(r["position"])
            ids = np.frombuffer(read_record(stream), "<u2").tolist()
        text = text_of(r["doc_id"]) if r["doc_id"] < 400 else ""
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [2]
