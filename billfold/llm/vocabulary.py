"""Byte-pair vocabularies read from a tokenizer file, and the pieces they merge within.

Byte-level vocabularies work on UTF-8 bytes, which their files write as printable
characters.  A text is first split at special strings, then into pieces (a word
with the space before it, digits, punctuation, blanks); merges never cross pieces.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import regex

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# Pieces held at once; longer texts are taken in several steps.
STEP = 200_000


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class Vocabulary:
    """Merges of a byte-level BPE file: for each pair of ids its rank and the id it becomes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        ids = file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.size = 1 + max(*ids.values(), *self.special.values())
        letters = byte_characters()
        self.byte_ids = np.array([ids[c] for c in letters], np.int64)
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(file["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.pairs[ids[left], ids[right]] = rank, ids[left + right]
        as_byte = {c: b for b, c in enumerate(letters)}
        self.tokens = [b""] * self.size
        for token, i in ids.items():
            self.tokens[i] = bytes(as_byte[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def pieces(self, text: str) -> Iterator[list[str]]:
        """The text's pieces in order, at most about ``STEP`` in a list; special strings are pieces."""
        if self.special and any(s in text for s in self.special):
            parts = self._split.split(text)
        else:
            parts = [text]
        if len(text) <= STEP:
            yield list(chain.from_iterable([p] if p in self.special else PIECES.findall(p) for p in parts))
            return
        for part in parts:
            if part in self.special:
                yield [part]
                continue
            found = (m.group() for m in PIECES.finditer(part))
            while step := list(islice(found, STEP)):
                yield step


@lru_cache(maxsize=2)
def vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, read once in each Python process."""
    return Vocabulary(path)
