"""Cut many texts into the pieces within which a vocabulary merges, and encode each piece once.

Letters, numbers, blanks and other characters form runs.  A piece is a run, with three
exceptions: endings such as ``'re`` are pieces of their own, a space belongs to the run after
it, and the last of several blanks stands alone or, as a space, with what follows.  For
vocabularies without blanks the last two don't apply, but each number character is a piece.

Equal pieces are found by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import regex

from billfold.llm.words import text_hashes

BLANK, LETTER, NUMBER, OTHER = range(4)
# Characters cut at a time, and pieces remembered in a process.
STEP, REMEMBERED = 500_000, 300_000
WORD_END = re.compile(r"\S(?= )")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point."""
    points = np.concatenate([np.arange(0xD800), np.arange(0xE000, 0x110000)])
    characters, kinds = "".join(map(chr, points)), np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((BLANK, r"\p{White_Space}+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, characters):
            kinds[points[run.start():run.end()]] = kind
    return kinds


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``flat[s:s + n]`` of every (s, n), one after another."""
    ends = np.cumsum(length)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(start - ends + length, length) + np.arange(total)]


def _after_apostrophe(characters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many letters after each apostrophe at ``at`` belong to it: those of 's, 't, 'm, 'd, 're, 've and 'll."""
    one, two = (characters[np.minimum(at + k, len(characters) - 1)] for k in (1, 2))
    pairs = np.isin(one.astype(np.int64) << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
    return np.where(np.isin(one, [ord(c) for c in "stmd"]), 1, np.where(pairs, 2, 0))


def cut(parts: list[str], whole: list[int], blanks: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-empty ``parts``, first and last byte (exclusive) of each piece, and its part.

    The parts numbered in ``whole`` are one piece each.  ``blanks`` tells whether blanks are kept.
    """
    text = "".join(parts)
    characters = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds, n = character_kinds()[characters], len(characters)
    bounds = np.append(0, np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))))
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    opens = edge.copy()
    opens[1:n] |= kinds[1:] != kinds[:-1]
    if blanks:
        last = np.flatnonzero((kinds[:-1] == BLANK) & (kinds[1:] != BLANK) & ~edge[1:n])
        opens[last] = True
        opens[last + 1] = characters[last] != ord(" ")
    else:
        opens[:n] |= kinds == NUMBER
    quotes = np.flatnonzero((characters == ord("'")) & opens[:n] & ~edge[1:])
    letters = _after_apostrophe(characters, quotes)
    # An ending of two letters must not reach into the next part.
    letters[(letters == 2) & edge[np.minimum(quotes + 2, n)]] = 0
    quotes, letters = quotes[letters > 0], letters[letters > 0]
    opens[quotes + 1] = False
    opens[quotes + 1 + letters] = True
    for i in whole:
        opens[bounds[i] + 1:bounds[i + 1]] = False
    start = np.flatnonzero(opens[:n])
    end = np.append(start[1:], n)
    if not blanks:
        kept = kinds[start] != BLANK
        start, end = start[kept], end[kept]
    part = np.searchsorted(bounds, start, side="right") - 1
    data = np.frombuffer(text.encode(), np.uint8)
    if len(data) > n:
        width = 1 + (characters >= 0x80) + (characters >= 0x800).astype(np.int64) + (characters >= 0x10000)
        place = np.append(0, np.cumsum(width))
        start, end = place[start], place[end]
    return data, start, end, part


class PieceEncoder:
    """Encodes texts piece by piece; remembers the pieces found in most steps.

    ``encode`` takes bytes, and the first and last (exclusive) of each new piece, and gives
    the ids of all in one flat array and how many each has.  ``special`` strings are pieces
    wherever they occur; ``normalize`` applies to all between them.
    """

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]],
                 special: Iterable[str], blanks: bool, normalize: Callable[[str], str] | None = None):
        self.encode, self.special, self.blanks, self.normalize = encode, set(special), blanks, normalize
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.known, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.length, self.uses = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _parts(self, texts: Iterable[str]) -> Iterator[tuple[int, str]]:
        """(number of the text, part): special strings, and what is between them, cut before spaces if it is long."""
        for i, text in enumerate(texts):
            for part in self.split.split(text) if any(s in text for s in self.special) else [text]:
                at = 0
                while len(part) - at > STEP and (end := WORD_END.search(part, at + STEP)):
                    yield i, part[at:end.end()]
                    at = end.end()
                yield i, part[at:] if at else part

    def encode_texts(self, texts: Iterable[str], count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``count`` texts in a row, and how many each has."""
        sizes, out = np.zeros(count, np.int64), [np.zeros(0, np.int32)]
        parts: list[str] = []
        owners: list[int] = []
        whole: list[int] = []
        held = 0

        def flush() -> None:
            data, start, end, part = cut(parts, whole, self.blanks)
            ids, length = self.look_up(data, start, end)
            np.add.at(sizes, owners, np.bincount(part, length, len(parts)).astype(np.int64))
            out.append(ids)

        for i, part in self._parts(texts):
            if part in self.special:
                whole.append(len(parts))
            elif self.normalize:
                part = self.normalize(part)
            if part:
                parts.append(part)
                owners.append(i)
                held += len(part)
            if held >= STEP:
                flush()
                parts, owners, whole, held = [], [], [], 0
        if parts:
            flush()
        return np.concatenate(out), sizes

    def look_up(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the given pieces in order, and how many each has."""
        distinct, first, which = np.unique(text_hashes(data, start, end), return_index=True, return_inverse=True)
        new = np.flatnonzero(~np.isin(distinct, self.known, assume_unique=True))
        if len(new):
            ids, length = self.encode(data, start[first[new]], end[first[new]])
            self._keep(np.append(self.known, distinct[new]), np.append(self.ids, ids.astype(np.int32)),
                       np.append(self.length, length), np.append(self.uses, np.zeros(len(new), np.int64)))
        at = np.searchsorted(self.known, distinct)
        self.uses[at] += 1
        place, at = np.cumsum(self.length) - self.length, at[which]
        found = gather(self.ids, place[at], self.length[at]), self.length[at]
        if len(self.known) > REMEMBERED:
            commonest = np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2]
            self._keep(self.known, self.ids, self.length, self.uses // 2, commonest)
        return found

    def _keep(self, known: np.ndarray, ids: np.ndarray, length: np.ndarray, uses: np.ndarray, some: np.ndarray | None = None) -> None:
        """Remember the given pieces, or ``some`` of them, sorted by hash."""
        order = np.argsort(known) if some is None else some[np.argsort(known[some])]
        self.ids = gather(ids, (np.cumsum(length) - length)[order], length[order])
        self.known, self.length, self.uses = known[order], length[order], uses[order]
