"""Token ids of whole texts from a vocabulary file of the tokenizers library.

A byte-level vocabulary splits a text into words, runs of white space and runs
of other characters, and merges bytes only inside them. Most of the library's
time goes into that split, so it is done here with one regular expression, and
the library's model encodes each distinct word once for as long as it keeps
coming back. Texts with characters whose class depends on the version of
Unicode or with one of the vocabulary's added tokens (such as an end mark), and
vocabularies of other kinds, are encoded by the library alone. The result always
equals encoding the whole text directly.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache
from itertools import groupby

import numpy as np
from tokenizers import Tokenizer

VOCABULARY = "byte_bpe_50k.json"
CACHED_WORDS = 300_000
LONGEST_CACHED = 40
PLACES = (1 << 22) - 1


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _kind(category: str) -> str:
    """Letter, number, white space or other."""
    return category[0] if category[0] in "LNZ" else "-"


def _stable_kind(code: int) -> str | None:
    """The kind of a character if it is the same in all versions of Unicode since 3.2, else None."""
    char = chr(code)
    if char in "\t\n\v\f\r\x85":
        return "Z"
    kind = _kind(unicodedata.category(char))
    return kind if kind == _kind(unicodedata.ucd_3_2_0.category(char)) else None


@lru_cache(maxsize=1)
def word_patterns() -> tuple[re.Pattern, re.Pattern]:
    """What splits a text into words, and what finds characters that it must not be used with."""
    ranges: dict[str | None, str] = {"L": "", "N": "", "Z": "", "-": "", None: ""}
    for kind, run in groupby(range(0x10000), _stable_kind):
        codes = list(run)
        ranges[kind] += f"\\U{codes[0]:08x}-\\U{codes[-1]:08x}"
    letter, number, space = ranges["L"], ranges["N"], ranges["Z"]
    words = re.compile(f"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+"
                       f"|[{space}]+(?![^{space}])|[{space}]+")
    return words, re.compile(f"[{ranges[None]}\\U00010000-\\U0010ffff]")


def byte_characters() -> dict[int, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in prints]
    return {byte: 256 + i for i, byte in enumerate(others)}


class WordIds(dict):
    """Packed ids of words, encoded when first asked for."""

    def __init__(self, model, dtype: np.dtype, earlier: dict[str, bytes]):
        super().__init__()
        self._tokenize, self._dtype, self.earlier = model.tokenize, dtype, earlier
        self._pack = [struct.Struct(f"<{n}{dtype.char}").pack for n in range(LONGEST_CACHED)]
        self._characters, self._seen = byte_characters(), bytearray(PLACES + 1)
        self._space = chr(self._characters[ord(" ")])  # the only printing ASCII character that doesn't stand for itself

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            if word.isascii() and word.isprintable():
                written = word.replace(" ", self._space)
            else:
                written = word.encode().decode("latin-1").translate(self._characters)
            found = [token.id for token in self._tokenize(written)]
            ids = self._pack[len(found)](*found) if len(found) < LONGEST_CACHED else np.array(found, self._dtype).tobytes()
        # Most new words never come back, so a word is kept when it is seen again.
        place = hash(word) & PLACES
        if self._seen[place] and len(word) <= LONGEST_CACHED:
            self[word] = ids
        self._seen[place] = 1
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned ids, packed in two bytes each where the vocabulary allows."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        split = self._tokenizer.pre_tokenizer
        rule = json.loads(split.__getstate__()) if split is not None else {}
        self._by_words = (self._tokenizer.normalizer is None and rule.get("type") == "ByteLevel"
                          and rule.get("use_regex", True) and not rule.get("add_prefix_space"))
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._words = self._new_words({})

    def _new_words(self, earlier: dict[str, bytes]) -> WordIds:
        return WordIds(self._tokenizer.model, self.dtype, earlier)

    def encode(self, text: str | None) -> bytes:
        """The packed ids of one text; a null text is empty."""
        if not text:
            return b""
        words, unusable = word_patterns()
        if not self._by_words or unusable.search(text) or any(token in text for token in self._added):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype=self.dtype).tobytes()
        if len(self._words) > CACHED_WORDS:
            # Words that come back are taken over from the earlier ones; the others go at the next change.
            self._words.earlier = {}
            self._words = self._new_words(self._words)
        return b"".join(map(self._words.__getitem__, words.findall(text)))


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder per worker process and vocabulary."""
    return PieceEncoder(path)
