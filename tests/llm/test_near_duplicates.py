from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from railpulse.llm import jaccard_join
from railpulse.llm.components import components
from railpulse.llm.shingles import shingle_sets
from railpulse.session import run_dir
from tests.llm.conftest import made_up_text


def plain_shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def plain_components(texts: list[str | None]) -> list[int]:
    """Components over all pairs, as the first place of each."""
    sets, parent = [plain_shingles(t) for t in texts], list(range(len(texts)))

    def root(n: int) -> int:
        return n if parent[n] == n else root(parent[n])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return [root(n) for n in range(len(texts))]


def edited_copies(seed: int, copies: int, words: int) -> list[str]:
    """A chain of texts, each a small edit of the one before, so that its ends are not linked directly."""
    words_now = made_up_text(seed, words).split()
    out = []
    for n in range(copies):
        out.append(" ".join(words_now))
        words_now[(n * 7) % words] = f"edit{n}"
    return out


def test_shingle_sets_match_plain_python(odd_rows):
    texts = [r[1] for r in odd_rows] + ["A b C", "é ü\x0bx\x0cy z w", "a  b\r\nc d e f"]
    sets = list(shingle_sets(pa.array(texts, pa.string())))
    plain = [plain_shingles(t) for t in texts]
    assert [len(s) for s in sets] == [len(p) for p in plain]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert len(np.intersect1d(a, b)) == len(plain[i] & plain[j])


def test_links_match_all_pairs():
    texts = [t for seed in range(12) for t in edited_copies(seed, 12, 60)] + [made_up_text(500 + i, 50) for i in range(40)]
    linked = jaccard_join.link_sets(list(shingle_sets(pa.array(texts))))
    assert linked.tolist() == plain_components(texts)


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = components(spark.createDataFrame(pairs, "a long, b long"), run_dir(spark, "components-test"))
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {200: 200, 201: 200}
    assert {r["node"]: r["component"] for r in found.collect()} == expected


@pytest.mark.parametrize("task_shingles", [jaccard_join.TASK_SHINGLES, 400])
def test_groups_match_all_pairs(spark, odd_rows, monkeypatch, task_shingles):
    """Also when blocks are split, which the second size forces on small texts."""
    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", task_shingles)
    rows = [(r[0], r[1]) for r in odd_rows if r[0] is not None]
    rows += [(1000 + i, t) for i, t in enumerate(edited_copies(77, 30, 60))]
    rows.sort(key=lambda r: r[0])
    plain = plain_components([t for _, t in rows])
    expected = sorted((i, len(plain_shingles(t)), rows[p][0]) for (i, t), p in zip(rows, plain))
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, found.collect())) == expected


def test_no_task_holds_a_whole_group_of_texts_with_a_shared_passage(spark, monkeypatch):
    """The passage connects all texts, though most of them aren't similar; those that are must still be found."""
    passage = made_up_text(5, 60)
    rows = [(i, f"{passage} {made_up_text(2000 + i // 2 * (i < 40) + i * (i >= 40), 40)}{' end' * (i % 2)}") for i in range(300)]
    link_bin, most = jaccard_join._link_bin, 100

    def link_few(table: pa.Table, percent: int) -> pa.Table:
        if table.num_rows > most:
            raise ValueError(f"{table.num_rows} texts in one task")
        return link_bin(table, percent)

    monkeypatch.setattr(jaccard_join, "TASK_SHINGLES", 5000)
    monkeypatch.setattr(jaccard_join, "BIN_SHINGLES", 1250)
    monkeypatch.setattr(jaccard_join, "_link_bin", link_few)
    found = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    plain = plain_components([t for _, t in rows])
    assert {r["doc_id"]: r["component_id"] for r in found} == dict(enumerate(plain))
    assert len(set(plain)) == 280


def test_different_texts_with_one_id_both_stay(spark):
    first, second, third = (made_up_text(n, 50) for n in (1, 2, 3))
    rows = [(1, first), (1, second), (1, first), (2, second), (3, third), (4, third), (5, ""), (5, None), (5, "")]
    kept = jaccard_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame(
        [(1, first), (1, second), (3, third), (5, ""), (5, None)], "doc_id long, text string").collect()))


def test_odd_rows_and_one_of_each_group(odd_docs, no_docs):
    found = jaccard_join.similar_documents(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert [r["component_id"] for r in found if r["doc_id"] is None] == [None]
    assert [r["n_shingles"] for r in found if r["doc_id"] in (40, 41, 42)] == [0, 0, 0]
    kept = jaccard_join.one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = sorted(r["doc_id"] or 0 for r in kept.collect())
    assert ids == [0, *range(1, 21), 30, 40, 41, 42, 43, 50, 60]
    assert jaccard_join.similar_documents(no_docs).count() == 0
