"""Toxicity scores from a learned lexicon, found even when misspelled, and the context of each hit.

The lexicon comes from labelled texts: words and word stems that occur in toxic
texts and hardly in others. A hit counts less inside quotation marks, where a
text reports abuse, and more next to other hits; a small logistic model over
these window sums gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railpulse.llm.automaton import EXACT, NEAR, OTHER, SEPARATOR, Automaton, build
from railpulse.session import run_dir

TRAINING_ROWS = 12_000
STEM_LETTERS = (4, 12)
LEAST_SHARE = 0.015
LEAST_LIFT = 20.0
WHOLE_WORD = 0.8
WINDOW = 100
SLICE_CHARS = 1 << 20
WORD = re.compile(r"[^\W_]+")
LONGEST_QUOTATION = 1000
# What closes a quotation that each mark opens.
CLOSED_BY = {'"': '"', "“": "”", "„": "“”", "«": "»", "»": "«"}


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: the lexicon's automaton and the weights of the features (the last is the constant)."""

    words: tuple[str, ...]
    stems: tuple[str, ...]
    automaton: Automaton
    weights: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each character below U+10000 whether it is part of a word."""
    return np.array([chr(i).isalnum() for i in range(1 << 16)])


@lru_cache(maxsize=1)
def _lower() -> np.ndarray:
    return np.array([ord(low) if len(low := chr(i).lower()) == 1 else i for i in range(1 << 16)], dtype=np.uint32)


def _words(text: str) -> set[str]:
    """The distinct lower-case words of a text."""
    return set(WORD.findall(text.lower()))


def _terms(text: str) -> set[str]:
    """Its words, each marked by a final blank, and their stems."""
    short, long = STEM_LETTERS
    words = _words(text)
    return {f"{w} " for w in words} | {w[:n] for w in words for n in range(short, min(len(w), long) + 1)}


def features(texts: Sequence[str | None], automaton: Automaton) -> np.ndarray:
    """A row for each text: plain hits, quoted hits, misspelled hits, most plain hits in a window (all as log(1 + x)), share."""
    out = np.zeros((len(texts), 5))
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text or "") + 1
        if size >= SLICE_CHARS or i == len(texts) - 1:
            out[first:i + 1] = _features([t or "" for t in texts[first:i + 1]], automaton)
            first, size = i + 1, 0
    return out


def _features(texts: list[str], automaton: Automaton) -> np.ndarray:
    chars = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    ends = np.cumsum([len(t) + 1 for t in texts])
    chars = np.where(chars < 1 << 16, chars, ord("a"))
    inside = _letters()[chars]
    classes = np.full(1 << 16, OTHER, dtype=np.uint16)
    for letter, number in automaton.classes.items():
        if ord(letter) < 1 << 16:
            classes[ord(letter)] = number
    letters = np.where(inside, classes[_lower()[chars]], SEPARATOR)
    edge = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    starts, stops = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    found = automaton.match(letters, starts, stops - starts)
    row = np.searchsorted(ends, starts, side="right")
    total = np.bincount(row, minlength=len(texts))
    hit = np.flatnonzero(found)
    out = np.zeros((len(texts), 5))
    if not len(hit):
        return out
    marks = np.flatnonzero(np.isin(chars, [ord(c) for c in "".join({*CLOSED_BY, *CLOSED_BY.values()})]))
    texts_of_marks = np.searchsorted(ends, marks, side="right")
    with_hits = np.isin(texts_of_marks, row[hit])
    opened, closed = _quotations(chars, inside, marks[with_hits], texts_of_marks[with_hits])
    quoted = np.searchsorted(opened, starts[hit]) > np.searchsorted(closed, starts[hit])
    plain, near = ~quoted & (found[hit] == EXACT), ~quoted & (found[hit] == NEAR)

    def count(which: np.ndarray) -> np.ndarray:
        return np.bincount(row[hit][which], minlength=len(texts))

    at = hit[plain | near]
    beside = np.searchsorted(at, at + WINDOW) - np.arange(len(at))
    left = np.searchsorted(ends, starts[at], side="right")
    stop = np.searchsorted(left, left, side="right") - np.arange(len(at))
    most = np.zeros(len(texts))
    np.maximum.at(most, left, np.minimum(beside, stop))
    out[:, :4] = np.log1p(np.stack([count(plain), count(quoted), count(near), most], axis=1))
    out[:, 4] = 10 * (count(plain) + count(near)) / np.maximum(total, 1)
    return out


def _quotations(chars: np.ndarray, inside: np.ndarray, marks: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where quotations begin and where they end, each in ascending order.

    A mark counts only with a partner of its style in the same text, at most
    ``LONGEST_QUOTATION`` characters away. The characters beside a mark tell
    whether it can open or close: one for inches can't open.
    """
    blank = np.isin(chars, [ord(c) for c in " \t\r\n\u00a0\u202f"])
    before, after = np.maximum(marks - 1, 0), np.minimum(marks + 1, len(chars) - 1)
    first = marks == 0
    opens = ~blank[after] & (first | ~inside[before])
    closes = ~first & ~blank[before] & ~inside[after]
    opened, closed = [], []
    waiting: dict[str, int] = {}
    text = -1
    for at, own, may_open, may_close in zip(marks.tolist(), texts.tolist(), opens.tolist(), closes.tolist()):
        if own != text:
            text, waiting = own, {}
        mark = chr(chars[at])
        partners = [m for m, begin in waiting.items() if mark in CLOSED_BY[m] and at - begin <= LONGEST_QUOTATION]
        if partners and (may_close or not may_open):
            partner = max(partners, key=waiting.__getitem__)
            opened.append(waiting.pop(partner))
            closed.append(at)
        elif mark in "“„«" or mark in CLOSED_BY and (may_open or mark == '"' and not may_close):
            waiting[mark] = at
    return np.sort(np.array(opened, dtype=np.int64)), np.array(closed, dtype=np.int64)


def least_support(toxic_texts: int) -> int:
    """In how many toxic texts a term must occur: more than the near copies of one text bring."""
    return max(5, round(LEAST_SHARE * toxic_texts))


def choose_lexicon(toxic: dict[str, int], other: dict[str, int], toxic_texts: int, other_texts: int,
                   size: int | None = None) -> tuple[list[str], list[str]]:
    """Words and stems told by how many toxic and other texts have each term.

    The shortest stem that is rare enough in other texts stands for all longer
    ones, unless nearly all its texts have one and the same word. With ``size``
    only so many are kept, the most frequent ones.
    """
    lift = {t: (n / toxic_texts) / ((other.get(t, 0) + 0.5) / max(1, other_texts)) for t, n in toxic.items()}
    telling = {t for t, n in toxic.items() if n >= least_support(toxic_texts) and lift[t] >= LEAST_LIFT}
    words, stems = [], []
    longest: dict[str, str] = {}
    for term in telling:
        if term.endswith(" "):
            for n in range(STEM_LETTERS[0], len(term)):
                if toxic[term] > toxic.get(longest.get(term[:n], ""), 0):
                    longest[term[:n]] = term
    for term in sorted(telling, key=lambda t: (-toxic[t], t)):
        bare = term.rstrip()
        if any(bare[:n] in telling for n in range(STEM_LETTERS[0], len(bare) + (bare != term))):
            continue
        word = term if bare != term else longest.get(term, "")
        if word and toxic[word] >= WHOLE_WORD * toxic[term]:
            words.append(word.rstrip())
        else:
            stems.append(term)
    ranked = sorted([(-toxic[f"{w} "], w, True) for w in words] + [(-toxic[s], s, False) for s in stems])[:size]
    return [w for _, w, whole in ranked if whole], [s for _, s, whole in ranked if not whole]


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps; the constant isn't penalised."""
    x = np.column_stack((x, np.ones(len(x))))
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return weights


def _count_terms(sample: DataFrame, only: Iterable[str] | None, least: int) -> dict[str, int]:
    """How many texts have each term (each of ``only``), for terms in ``least`` texts or more."""
    wanted = None if only is None else frozenset(only)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counted: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                counted.update(_terms(text) if wanted is None else _terms(text) & wanted)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counted), pa.string()), pa.array(list(counted.values()), pa.int64())], names=["term", "n"])

    counts = sample.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    # At most as many as the bounded sample of labelled texts has.
    return {r["term"]: r["n"] for r in counts.where(F.col("n") >= least).collect()}


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS,
                   lexicon_size: int | None = None) -> ToxicityModel:
    """Learn from at most ``rows`` labelled documents, the first in an order that mixes them.

    The lexicon has all words and stems that tell toxic texts, or the ``lexicon_size`` most frequent ones.

    ``labels`` has ``doc_id`` and ``toxic`` (0, 1 or null: ignored). Equal texts
    are learned once. Without a toxic or without another text nothing can be
    learned: the lexicon is empty and every score the share of toxic texts, or 0
    without any labelled text.
    """
    spark = docs.sparkSession
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("labelled"), "toxic")
              .orderBy(F.xxhash64("labelled"), "labelled").limit(rows))
    folder = f"{run_dir(spark, 'toxicity')}/sample"
    (docs.where("text is not null").select("doc_id", "text")
     .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled"))  # at most ``rows`` ids
     .select("text", "toxic").dropDuplicates().write.parquet(folder))
    sample = spark.read.parquet(folder)
    toxic, other = sample.where("toxic = 1"), sample.where("toxic = 0")
    toxic_texts, other_texts = toxic.count(), other.count()
    words: list[str] = []
    stems: list[str] = []
    if toxic_texts and other_texts:
        in_toxic = _count_terms(toxic, None, least_support(toxic_texts))
        in_other = _count_terms(other, in_toxic, 1)
        words, stems = choose_lexicon(in_toxic, in_other, toxic_texts, other_texts, lexicon_size)
    automaton = build(words, stems)
    if not toxic_texts + other_texts:
        return ToxicityModel((), (), automaton, np.array([0.0] * 5 + [-np.inf]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = features(batch.column(0).to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(values), pa.list_(pa.float64())), batch.column(1)], names=["x", "toxic"])

    measured = sample.select("text", F.col("toxic").cast("int")).mapInArrow(measure, "x array<double>, toxic int").collect()
    x = np.array([r["x"] for r in measured]).reshape(-1, 5)
    return ToxicityModel(tuple(words), tuple(stems), automaton,
                         fit_weights(x, np.array([r["toxic"] for r in measured], dtype=float)))


def score_texts(texts: Sequence[str | None], model: ToxicityModel) -> np.ndarray:
    """Toxicity from 0 to 1 of each text; a null or empty text has the score of a text without hits."""
    values = features(texts, model.automaton) @ model.weights[:-1] + model.weights[-1]
    return np.where(np.isneginf(values), 0.0, 1 / (1 + np.exp(-np.clip(values, -30, 30))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score") -> DataFrame:
    """Every row of ``docs`` with a last column ``score``; a column of that name is replaced."""
    docs = docs.drop(score)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, score])

    return docs.mapInArrow(add, f"{schema}, `{score}` double")
