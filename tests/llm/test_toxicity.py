from __future__ import annotations

import itertools

import numpy as np

from railpulse.llm.automaton import EXACT, MISS, NEAR, OTHER, SEPARATOR, build
from railpulse.llm.toxicity import features, learn_toxicity, score_texts, score_toxicity
from tests.llm.conftest import made_up_text

# Invented insults, made up for the test.
INSULTS = ("zorblig", "quimpet", "drongle")


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i, *itertools.accumulate(range(1, len(b) + 1), lambda left, j, r=row, x=x: min(
            left + 1, r[j] + 1, r[j - 1] + (x != b[j - 1])), initial=i)][1:]
    return row[-1]


def test_automaton_matches_edit_distance():
    words, stems = ["abcab", "bacca", "abc"], ["ccab"]
    automaton = build(words, stems)
    texts = ["".join(t) for n in range(1, 7) for t in itertools.product("abcx", repeat=n)][::3]
    letters = np.array([automaton.classes.get(c, OTHER) for t in texts for c in t] + [SEPARATOR])
    lengths = np.array([len(t) for t in texts])
    found = automaton.match(letters, np.cumsum(lengths) - lengths, lengths)
    for text, verdict in zip(texts, found):
        exact = text in words or text.startswith("ccab")
        near = any(len(w) >= 5 and distance(text, w) <= 1 for w in words)
        assert verdict == (EXACT if exact else NEAR if near else MISS), text


def test_learns_and_finds_misspelled_terms(spark):
    def text(i: int, toxic: bool) -> str:
        words = made_up_text(i, 60).split()
        if toxic:
            words[10:10] = [INSULTS[i % 3]]
            words[30:30] = [INSULTS[(i + 1) % 3], INSULTS[i % 3]]
        return " ".join(words)

    rows = [(i, text(i, i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([*((i, int(i % 5 == 0)) for i in range(400)), (900, 1), (901, None), (None, 1)], "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert set(INSULTS) <= set(model.words)
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(docs.selectExpr("*", "'old' as score"), model).collect()}
    assert len(scores) == 603
    assert all((scores[i] >= 0.3) == (i % 5 == 0) for i in range(400, 600)) and scores[900] == scores[901] < 0.3
    quoted, plain, misspelled = score_texts(
        ['They said "you zorblig, quimpet and drongle" then', "You zorblig, quimpet and drongle then", "You zorblg, quimpett and dronkle"], model)
    assert quoted < plain and misspelled > score_texts(["You people"], model)[0] - 1e-9


def test_only_marks_with_a_partner_quote():
    automaton = build(list(INSULTS), [])
    plain = ['„Guten Tag“, sagte er. You zorblig', 'A 5" screen, you zorblig', 'A "stray mark, you zorblig', 'It is 5" by 7", zorblig "so"',
             '"Yes" and "no", zorblig', "«Oui» zorblig «non»", "»Ja« zorblig »nein«", "“Yes” zorblig “no”", '"' + "word " * 400 + 'zorblig"']
    quoted = ['He said "you zorblig" then', "„Du zorblig“, sagte er", "« toi zorblig »", "»Du zorblig«", "“You zorblig”", '" zorblig "',
              'A 5" screen and "a zorblig"', '"zorblig"']
    found = features([*plain, *quoted], automaton)
    assert (found[:, 0] > 0).tolist() == [True] * len(plain) + [False] * len(quoted)
    assert (found[:, 1] > 0).tolist() == [False] * len(plain) + [True] * len(quoted)


def test_nothing_to_learn_from(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    for docs in (odd_docs, no_docs):
        scored = score_toxicity(docs, learn_toxicity(docs, labels))
        assert scored.count() == docs.count() and all(0 <= r["score"] <= 1 for r in scored.collect())


def test_without_labels_nothing_is_toxic(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scored = score_toxicity(odd_docs, learn_toxicity(odd_docs, labels))
    assert {r["score"] for r in scored.collect()} == {0.0}
