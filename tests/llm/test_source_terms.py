"""Word statistics of sources against plain counting."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from railpulse.llm import source_terms

WORD = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: str | None) -> list[str]:
    return [word.translate(LOWER) for word in WORD.findall(text or "")]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.text("aBé b\x00Z~ß漢", max_size=60)), min_size=1, max_size=12))
def test_sorted_pointers_count_like_a_dictionary(rows):
    batch = pa.RecordBatch.from_arrays([pa.array(["x"] * len(rows)), pa.array([r[0] for r in rows]), pa.array([r[1] for r in rows])],
                                       names=["lang", "source", "text"])
    expected, docs = Counter(), Counter()
    for source, text in rows:
        expected.update((source, word) for word in words(text))
        docs.update({(source, word) for word in words(text)})
    found = [r for part in source_terms.shards(batch, 20) for r in source_terms.count_words(part).to_pylist()]
    counts, in_docs = Counter(), Counter()
    for r in found:
        counts[r["source"], r["term"]] += r["count"]
        in_docs[r["source"], r["term"]] += r["docs"]
    assert counts == expected and in_docs == docs
    whole = source_terms.count_words(batch).to_pylist()
    assert len(whole) == len(expected) and {(r["source"], r["term"]): r["docs"] for r in whole} == docs


def test_words_that_differ_in_their_last_letters_stay_apart():
    # Made-up words: only the seventh and eighth bytes differ, and some go on after them.
    texts = ["aimentoi aimentpa", "aimentpa aimentpaoi aimentoi aimentoipa", "cióntara ciónasue"]
    batch = pa.RecordBatch.from_arrays([pa.array(["x"] * 3), pa.array(["a"] * 3), pa.array(texts)], names=["lang", "source", "text"])
    found = {r["term"]: r["count"] for r in source_terms.count_words(batch).to_pylist()}
    assert found == Counter(word for text in texts for word in words(text))


def by_hand(rows: list[tuple], least: int, typical: int) -> set[tuple]:
    """The whole report by dictionaries."""
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        sources[lang].add(source)
        counts[lang, source].update(words(text))
        docs[lang].update(set(words(text)))
    report = set()
    for lang, names in sources.items():
        kept = [term for term, n in docs[lang].items() if n >= least]

        def shares(groups):
            total = Counter()
            for group in groups:
                total.update(counts[lang, group])
            n = sum(total[term] for term in kept)
            return {term: 1 + 10**9 * (total[term] + 2) // (n + 2 * len(kept)) for term in kept}

        share, q = {name: shares([name]) for name in names}, shares(names)
        for name in names:
            p = share[name]
            pairs = [(-sum((p[t] - share[o][t]) ** 2 // (p[t] + share[o][t]) for t in kept), o.encode(), o) for o in names - {name}]
            terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t.encode(), t) for t in kept if counts[lang, name][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:typical])):
                report |= {(lang, name, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)}
    return report


def test_audit_equals_plain_counting(odd_docs, odd_rows, no_docs, spark):
    rows = [(r[2], r[3], r[1]) for r in odd_rows]
    # Made-up texts in two more languages; one has no word that is common enough.
    rows += [("xx", f"s{n % 4}", " ".join(["Alpha"] * n + ["beta", "a-longer-word-than-eight", f"longwordwithnumber{'abc'[n % 3]}"])) for n in range(12)]
    rows += [("yy", "s1", "one"), ("yy", "s2", None), ("yy", None, "two")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 as place", "2 as p", "'z' as term").repartition(3)
    for least, typical in ((1, 3), (3, 10)):
        found = source_terms.audit_sources(docs, least, typical).collect()
        assert len(found) == len(by_hand(rows, least, typical))
        assert {tuple(r) for r in found} == by_hand(rows, least, typical)
    assert source_terms.audit_sources(no_docs).count() == 0
