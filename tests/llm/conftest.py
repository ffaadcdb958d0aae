"""Small made-up documents with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

LETTERS = "abcdefghijklmnop"


def made_up_text(seed: int, words: int) -> str:
    """Words that no other seed is likely to repeat in the same order."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """(doc_id, text, lang, source, n_chars): copies, near copies, nulls, empty and long texts, repeated rows."""
    base = made_up_text(1, 80)
    near = " ".join([*base.split()[:-3], "quite", "another", "end"])
    rows = [(i, made_up_text(100 + i, 40), "en", f"src{i % 3}", 1) for i in range(1, 21)]
    rows += [
        (30, base, "en", "src0", 1), (31, base, "en", "src1", 1), (32, near, None, None, None),
        (40, None, "en", "src0", 0), (41, "", "en", None, 0), (42, " \n\t ", "en", "src0", 3), (43, "two words", "en", "src2", 9),
        (44, "two words", "en", "src2", 9), (50, made_up_text(7, 30_000), "en", "src0", 1),
        (60, "the same row twice " * 3, "en", "src0", 1), (60, "the same row twice " * 3, "en", "src0", 1),
        (None, made_up_text(9, 20), "en", "src0", 1),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The rows with further columns whose names the operators use inside."""
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(odd_rows, schema)
    clashing = ("score", "size", "copies", "node", "block", "part", "line", "first", "leaks", "target", "doc", "row", "key")
    return docs.selectExpr("*", *(f"'x' as {name}" for name in clashing)).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
