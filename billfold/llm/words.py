"""Words of many texts at once, found and hashed on the raw UTF-8 bytes.

Separators are ASCII, so a table of 256 flags tells word bytes from the rest in
any language.  Texts are taken in slabs of bounded size, so a batch with very
long texts never multiplies its memory; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLAB_BYTES = 1 << 20


def _flags(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Everything but blanks: tab to carriage return, and space.
NOT_BLANK = ~_flags((0x09, 0x0D), (0x20, 0x20))
# Digits, letters and all non-ASCII characters.
ALPHANUMERIC = _flags((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
NOT_NEWLINE = ~_flags((0x0A, 0x0A))

_BYTE_VALUES = np.random.default_rng(20240701).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]
_BYTES = np.arange(1, 257, dtype=np.uint64)
_LOWER_BYTES = _BYTES.copy()
_LOWER_BYTES[0x41:0x5B] = _BYTES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
# Some long texts of a regular build have equal hashes modulo 2^64 under any base, so those
# of bytes are joined with a second one, modulo a prime.
_PRIME, _SECOND_BASE = (1 << 31) - 1, 1_178_694_541
_STEP = 2048


class _Powers:
    """Powers of a number modulo 2^64, or modulo a prime below 2^31, made from two short tables."""

    def __init__(self, base: int, size: int, prime: int | None = None):
        modulus = prime or 1 << 64
        self.prime = prime and np.uint64(prime)
        self.low, self.high = (self._table(pow(base, step, modulus), count, modulus) for step, count in ((1, _STEP), (_STEP, size // _STEP + 1)))

    @staticmethod
    def _table(base: int, count: int, modulus: int) -> np.ndarray:
        out = np.ones(count, np.uint64)
        done = 1
        while done < count:
            more = out[:min(done, count - done)] * np.uint64(pow(base, done, modulus))
            out[done:done + len(more)] = more if modulus >> 64 else more % np.uint64(modulus)
            done += len(more)
        return out

    def first(self, count: int) -> np.ndarray:
        """The powers from 0 to ``count - 1``."""
        out = np.multiply.outer(self.high[:-(-count // _STEP)], self.low).ravel()[:count]
        return np.remainder(out, self.prime, out=out) if self.prime else out

    def at(self, exponents: np.ndarray) -> np.ndarray:
        out = self.high[exponents // _STEP] * self.low[exponents % _STEP]
        return out % self.prime if self.prime else out


def _sums_between(terms: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(terms) + 1, np.uint64)
    np.cumsum(terms, out=sums[1:])
    return sums[end] - sums[start]


def _polynomials(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    # An odd base has an inverse, which moves every span to the same power.
    found = _sums_between(values * _Powers(_BASE, len(values)).first(len(values)), start, end)
    return found * _Powers(pow(_BASE, -1, 1 << 64), len(values)).at(start)


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Rabin-Karp hashes (modulo 2^64) of ``values[start:end]`` for many short spans at once."""
    return mix(_polynomials(values, start, end))


def text_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hashes of the bytes ``data[start:end]`` for many spans of any length; with ``lower``, A-Z count as a-z."""
    first = _polynomials((_LOWER_VALUES if lower else _BYTE_VALUES)[data], start, end)
    small = (_LOWER_BYTES if lower else _BYTES)[data]
    terms = small * _Powers(_SECOND_BASE, len(data), _PRIME).first(len(data))
    if len(data) >> 24:  # sums of longer spans would pass 64 bits
        terms %= np.uint64(_PRIME)
    second = _sums_between(terms, start, end) % np.uint64(_PRIME)
    second = second * _Powers(pow(_SECOND_BASE, -1, _PRIME), len(data), _PRIME).at(start) % np.uint64(_PRIME)
    return mix(first ^ mix(second))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Slab:
    """Some consecutive texts of a batch: ``data[bounds[i]:bounds[i + 1]]`` is text i."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def spans(self, keep: np.ndarray, lower: bool = False) -> "Spans":
        """The maximal runs of bytes that ``keep`` flags, none across two texts."""
        inside = keep[self.data]
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = np.flatnonzero(self.bounds[1:] > self.bounds[:-1])
        opens[self.bounds[filled]] = inside[self.bounds[filled]]
        closes[self.bounds[filled + 1] - 1] = inside[self.bounds[filled + 1] - 1]
        start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
        return Spans(self, start, end, np.searchsorted(start, self.bounds), lower)


@dataclass
class Spans:
    """Byte spans of a slab in text order; text i has those from ``first[i]`` to ``first[i + 1]``."""

    slab: Slab
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    lower: bool

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def text(self) -> np.ndarray:
        """The text that each span belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return text_hashes(self.slab.data, self.start, self.end, self.lower)

    def windows(self, size: int) -> np.ndarray:
        """First spans of all runs of ``size`` consecutive spans within one text."""
        left = self.first[1:][self.text] - np.arange(len(self))
        return np.flatnonzero(left >= size)

    def window_hashes(self, at: np.ndarray, size: int) -> np.ndarray:
        return span_hashes(self.hashes, at, at + size)


def slabs(texts: pa.Array, most: int = SLAB_BYTES) -> Iterator[Slab]:
    """Cut a batch of texts (null: empty) into slabs of about ``most`` bytes, whole texts each."""
    if not len(texts):
        return
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield Slab(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def union_length(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Flags of the positions below ``size`` that some span ``[start, end)`` covers."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, start, 1)
    np.add.at(edges, end, -1)
    return np.cumsum(edges[:-1]) > 0


def order_within(text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order by text, then key, then place."""
    order = np.argsort(keys, kind="stable")
    # Short integers sort by counting, much faster than a second comparison sort.
    short = text.astype(np.uint16) if len(text) and text.max() < 1 << 16 else text
    return order[np.argsort(short[order], kind="stable")]
