from __future__ import annotations

import random
import time

from railpulse.llm.line_runs import drop_repeated_lines


def plain_removal(docs: list[tuple[int, str]], least_words: int = 5) -> dict[int, list[str]]:
    """Remove every run of lines that occurred before and has enough words, by trying all runs."""
    seen: dict[tuple, tuple] = {}
    lines = {i: [x for x in t.split("\n") if x.split()] for i, t in docs}
    for i, own in sorted(lines.items()):
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                seen.setdefault(tuple(own[a:b]), (i, a))
    out = {}
    for i, own in lines.items():
        gone = set()
        for a in range(len(own)):
            for b in range(a + 1, len(own) + 1):
                if seen[tuple(own[a:b])] < (i, a) and sum(len(x.split()) for x in own[a:b]) >= least_words:
                    gone.update(range(a, b))
        out[i] = [x for n, x in enumerate(own) if n not in gone]
    return out


def test_runs_match_all_runs(spark):
    rng = random.Random(4)
    pool = ["a", "b", "c d", "e f g", "one two three four five", "h i", "j k l m"]
    docs = [(i, "\n".join(rng.choices(pool, k=rng.randint(1, 9)) + [f"own line of document {i}"] * (i % 2))) for i in range(40)]
    docs += [(100, docs[3][1]), (101, "\n".join(f"long copy {i} of a text" for i in range(30)))]
    docs += [(102, docs[-1][1]), (103, "x\n\n y \n\nz")]
    found = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    expected = plain_removal(docs)
    for row in found:
        kept = [x for x in row["text"].split("\n") if x.split()]
        assert kept == expected[row["doc_id"]], row["doc_id"]
        assert row["n_lines"] - row["removed_lines"] == len(kept)
    assert {r["doc_id"]: r["text"] for r in found}[103] == "x\n\n y \n\nz"
    assert {r["doc_id"]: r["longest_run"] for r in found}[102] == 30


def test_many_removed_stretches_take_time_in_proportion(spark):
    def seconds(lines: int) -> float:
        text = "\n".join(f"only line {i} of this text\nthe same five words again" for i in range(lines))
        started = time.monotonic()
        row = drop_repeated_lines(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
        assert row["removed_lines"] == lines - 1 and row["text"].endswith(f"only line {lines - 1} of this text")
        return time.monotonic() - started

    seconds(100)
    assert seconds(60_000) < 20 + 10 * seconds(6_000)


def test_odd_rows(odd_docs, no_docs, odd_rows):
    found = drop_repeated_lines(odd_docs).collect()
    assert len(found) == len(odd_rows)
    texts = {r["doc_id"]: r["text"] for r in found}
    assert texts[40] is None and texts[31] == "" and texts[30] and texts[60] and texts[43] == texts[44] == "two words"
    assert drop_repeated_lines(no_docs).count() == 0
