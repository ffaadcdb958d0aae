from __future__ import annotations

import pyarrow as pa

from railpulse.llm import decontamination
from railpulse.llm.decontamination import leaked_items, mark_leaks
from tests.llm.conftest import made_up_text
from tests.llm.test_near_duplicates import plain_shingles


def test_leaks_match_exact_containment(spark):
    items = [(i, made_up_text(i, 5 + 3 * i)) for i in range(1, 30)]
    items += [(90, None), (91, ""), (92, "only three words"), (None, made_up_text(3, 20)), (5, items[4][1])]
    docs = []
    for i, text in items[:29]:
        words = text.split()
        docs.append((i, f"{made_up_text(900 + i, 37 * i)} {text} {made_up_text(950 + i, 400)}"))
        docs.append((100 + i, f"{made_up_text(800 + i, 61)} {' '.join(words[:-len(words) // 4 or None])} tail"))
        docs.append((200 + i, f"{made_up_text(700 + i, 11)} {' '.join(words[:len(words) // 2])}"))
    docs += [(300, None), (301, ""), (302, "Only three words"), (303, " ".join(t for _, t in items[:29]))]
    expected = set()
    for doc, text in docs:
        for item, wanted in items:
            own = plain_shingles(wanted)
            if item is not None and own and len(own & plain_shingles(text)) >= 0.75 * len(own):
                expected.add((doc, item))
    found = leaked_items(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == expected
    assert len(found) == len(expected)


def test_sections_and_files_change_nothing(spark, monkeypatch):
    """Long texts are searched in sections, large benchmarks file by file; small limits force both."""
    monkeypatch.setattr(decontamination, "FILE_CHARS", 400)
    items = [(i, made_up_text(i, 6 + 7 * i)) for i in range(1, 12)]
    texts = pa.array([" ".join(made_up_text(50 + k, 41 * k) + " " + text for k, (_, text) in enumerate(items)), items[2][1], None, "a b"])
    index = decontamination.index_items([i for i, _ in items], pa.array([text for _, text in items]))
    filters = {size: decontamination._Filter(keys) for size, (keys, _) in index.classes.items()}
    whole = list(decontamination.find_items(texts, index, filters, 0.75))
    monkeypatch.setattr(decontamination, "SECTION_SHINGLES", 100)
    assert list(decontamination.find_items(texts, index, filters, 0.75)) == whole
    assert [item["item_id"] for item in whole[0]] == [i for i, _ in items] and whole[2:] == [[], []]
    docs = spark.createDataFrame(list(enumerate(texts.to_pylist())), "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(n, item["item_id"]) for n, row in enumerate(whole) for item in row}


def test_odd_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, made_up_text(101, 40))], "item_id long, text string")
    marked = mark_leaks(odd_docs, items)
    assert marked.count() == odd_docs.count()
    assert [r["doc_id"] for r in marked.where("size(leaks) > 0").collect()] == [1]
    assert leaked_items(odd_docs, items.where("false")).count() == 0
    assert leaked_items(no_docs, items).count() == 0
