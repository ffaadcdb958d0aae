"""A lexicon trie intersected with Levenshtein automata, as one table that many words walk at once.

Entries are whole words, found up to one edit away when they are long enough,
or stems, found exactly at the start of a word. Each state of the table stands
for all places in the trie that the letters read so far can have led to, with
the edits spent on the way.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MISS, NEAR, EXACT = 0, 1, 2
SEPARATOR = 0
OTHER = 1


@dataclass(frozen=True)
class Automaton:
    """``step[state, letter class]`` and what it means when a word ends in a state; state 0 is a dead end."""

    classes: dict[str, int]
    step: np.ndarray
    verdict: np.ndarray
    start: int = 1

    def match(self, letters: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """MISS, NEAR or EXACT for each word, a run in the array of letter classes."""
        found = np.zeros(len(starts), dtype=np.int8)
        word, at, left = np.arange(len(starts)), starts, lengths
        state = np.full(len(starts), self.start, dtype=np.int32)
        while len(word):
            state = self.step[state, letters[at]]
            ended = left == 1
            found[word[ended]] = self.verdict[state[ended]]
            on = (state != 0) & ~ended
            word, at, left, state = word[on], at[on] + 1, left[on] - 1, state[on]
        return found


def build(words: Iterable[str], stems: Iterable[str], edits: int = 1, least_length: int = 5) -> Automaton:
    """The automaton of a lexicon; words shorter than ``least_length`` are only found exactly."""
    words, stems = sorted(set(words)), sorted(set(stems))
    children: list[dict[str, int]] = [{}]
    ends: list[str] = [""]

    def insert(word: str, root: int, end: str) -> None:
        node = root
        for letter in word:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                ends.append("")
            node = children[node][letter]
        ends[node] = end if ends[node] != "stem" else "stem"

    # Two tries: where edits are allowed, and where they are not. The second one's root is node 1.
    children.append({})
    ends.append("")
    for word in words:
        insert(word, 0 if len(word) >= least_length else 1, "word")
    for stem in stems:
        insert(stem, 1, "stem")
    letters = sorted({letter for word in (*words, *stems) for letter in word})

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With every place reachable by leaving out letters of the lexicon, without places that spent more edits."""
        todo = list(places)
        while todo:
            node, spent = todo.pop()
            if spent < edits and node_edits[node]:
                for child in children[node].values():
                    if (child, spent + 1) not in places:
                        places.add((child, spent + 1))
                        todo.append((child, spent + 1))
        return frozenset((n, e) for n, e in places if not any((n, less) in places for less in range(e)))

    node_edits = [False] * len(children)
    todo = [0]
    while todo:
        node = todo.pop()
        node_edits[node] = True
        todo.extend(children[node].values())

    accepted = frozenset([(-1, 0)])
    numbers = {frozenset(): 0}
    queue = [closed({(0, 0), (1, 0)})]
    numbers[queue[0]] = 1
    rows: list[list[int]] = [[0] * (len(letters) + 2)]
    verdict = [MISS]
    for places in queue:
        row = [0]
        for letter in ("", *letters):
            if places == accepted:
                following = accepted
            else:
                reached: set[tuple[int, int]] = set()
                for node, spent in places:
                    if letter in children[node]:
                        reached.add((children[node][letter], spent))
                    if spent < edits and node_edits[node]:
                        reached.add((node, spent + 1))
                        reached.update((child, spent + 1) for child in children[node].values())
                following = accepted if any(ends[n] == "stem" for n, _ in reached) else closed(reached)
            if following not in numbers:
                numbers[following] = len(numbers)
                queue.append(following)
            row.append(numbers[following])
        rows.append(row)
        reached_ends = [spent for node, spent in places if node < 0 or ends[node]]
        verdict.append(MISS if not reached_ends else EXACT if min(reached_ends) == 0 else NEAR)
    classes = {letter: i + 2 for i, letter in enumerate(letters)}
    return Automaton(classes, np.array(rows, dtype=np.int32), np.array(verdict, dtype=np.int8))
