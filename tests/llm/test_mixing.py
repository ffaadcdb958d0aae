from __future__ import annotations

import pytest

from railpulse.llm.mixing import mix_sources, source_targets, taken_documents


def plain_targets(sizes: list[float], weights=(3, 1, 2), share=1.5, most=2.0) -> list[float]:
    """Give every source its share by weight, cap it, and deal the excess out again until nothing exceeds a cap."""
    weight = {i: weights[i % len(weights)] for i in range(len(sizes))}
    target, rest, free = {}, share * sum(sizes), set(weight)
    while True:
        level = rest / sum(weight[i] for i in free) if free else 0
        full = {i for i in free if weight[i] * level > most * sizes[i]}
        if not full:
            return [target.get(i, weight[i] * level) for i in range(len(sizes))]
        for i in full:
            target[i] = most * sizes[i]
            rest -= target[i]
        free -= full


@pytest.mark.parametrize("sizes", [[10, 1000, 20], [5, 5, 5, 5], [1000, 1, 1, 1, 900], [7], [0, 10, 3], [1, 2, 3, 4, 5, 6, 500]])
def test_targets(spark, sizes):
    table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
    found = [r["target"] for r in source_targets(table).orderBy("source_no").collect()]
    assert found == pytest.approx(plain_targets(sizes))


def test_taken_words_come_near_the_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 400), ("b", "a", None, "a", "a")[i % 5]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).cache()
    by_source: dict = {}
    for r in mixed.collect():
        assert 0 <= r["copies"] <= 2
        taken = by_source.setdefault(r["doc"]["source"], [0, r["target"]])
        taken[0] += r["copies"] * r["size"]
    assert set(by_source) == {"a", "b", None}
    for taken, target in by_source.values():
        assert taken == pytest.approx(target, rel=0.01)
    again = mix_sources(docs.repartition(7))
    assert sorted((r["doc"]["doc_id"], r["copies"]) for r in again.collect()) == sorted(
        (r["doc"]["doc_id"], r["copies"]) for r in mixed.collect())


def test_odd_rows(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.count() == odd_docs.count()
    assert {r["size"] for r in mixed.where("doc.doc_id in (40, 41, 42)").collect()} == {0}
    taken = taken_documents(mixed)
    assert taken.columns == odd_docs.columns
    assert taken.count() == mixed.selectExpr("sum(copies)").first()[0]
    assert mix_sources(no_docs).count() == 0
