"""Find benchmark passages in training texts with an FM-index of each shard, and cut them.

A shard is a slab of texts as one sequence of word numbers.  Words that no benchmark
item has cannot be part of a match, so they only separate the stretches between them,
and stretches shorter than the shortest phrase are left out.  The index is the shard's
Burrows-Wheeler transform in a wavelet matrix, which gives the ranks for backward
search, and every eighth suffix position, from which occurrences are located.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.repetition import _sums
from billfold.llm.suffixes import suffix_levels
from billfold.llm.words import ALPHANUMERIC, Spans, slabs, union_length
from billfold.session import work_dir

FOUND = ("n_words bigint, n_hit bigint, items array<string>, spans array<struct<start: bigint, end: bigint>>")
SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
# Benchmark items, and bytes of them, that one pass over the texts searches for; an item is never cut.
BLOCK_ITEMS, BLOCK_BYTES = 50_000, 8 << 20
SAMPLED = 8


@dataclass
class Phrases:
    """Windows of benchmark items as numbers of their words, from 2; filled up with 0 on the left."""

    words: np.ndarray
    windows: np.ndarray
    length: np.ndarray
    item: np.ndarray
    names: list[str | None]

    @classmethod
    def of(cls, names: list, texts: list[str | None], size: int) -> "Phrases":
        words, windows, length, items = [np.zeros(0, np.uint64)], [], [], []
        for slab in slabs(pa.array(texts, pa.string())):
            spans = slab.spans(ALPHANUMERIC, lower=True)
            words.append(spans.hashes)
            short = np.flatnonzero((spans.counts > 0) & (spans.counts < size))
            for at, n in ((spans.windows(size), size), *((spans.first[[i]], spans.counts[i]) for i in short)):
                rows = np.zeros((len(at), size), np.uint64)
                rows[:, size - n:] = spans.hashes[at[:, None] + np.arange(n)]
                windows.append(rows)
                length.append(np.full(len(at), n))
                items.append(slab.first + spans.text[at])
        known = np.unique(np.concatenate(words))
        if not windows:
            return cls(known, np.zeros((0, size), np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), names)
        length = np.concatenate(length)
        numbers = np.searchsorted(known, np.concatenate(windows)) + 2
        numbers[np.arange(size) < size - length[:, None]] = 0
        return cls(known, numbers, length, np.concatenate(items), names)


class FmIndex:
    """Backward search and location in a sequence whose last symbol is its only 0."""

    def __init__(self, text: np.ndarray):
        n = len(text)
        rank = suffix_levels(text, np.full(n, n))[-1]
        suffixes = np.empty(n, np.int64)
        suffixes[rank] = np.arange(n)
        last = text[suffixes - 1]
        self.size, self.bits = n, max(1, int(text.max()).bit_length())
        self.smaller = np.append(0, np.cumsum(np.bincount(text)))
        self.last = last
        self.levels = []
        for bit in reversed(range(self.bits)):
            ones = (last >> bit) & 1
            self.levels.append((bit, np.append(0, np.cumsum(ones)), n - int(ones.sum())))
            last = np.concatenate((last[ones == 0], last[ones == 1]))
        sampled = suffixes % SAMPLED == 0
        self.sampled, self.place, self.positions = sampled, np.cumsum(sampled) - 1, suffixes[sampled]

    def step(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The row of ``symbol`` followed by the suffix that each ``row`` begins with."""
        start, at = np.zeros_like(row), row
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit) & 1 == 1
            start = np.where(one, zeros + ones[start], start - ones[start])
            at = np.where(one, zeros + ones[at], at - ones[at])
        return self.smaller[symbol] + at - start

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last row (exclusive) of the suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for k in range(1, phrases.shape[1] + 1):
            on = np.flatnonzero((length >= k) & (low < high))
            symbol = phrases[on, -k]
            absent = symbol >= len(self.smaller) - 1
            high[on[absent]] = low[on[absent]]
            on, symbol = on[~absent], symbol[~absent]
            low[on], high[on] = self.step(symbol, low[on]), self.step(symbol, high[on])
        return low, np.maximum(low, high)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: go back word by word to a sampled one."""
        out, walked = np.empty(len(row), np.int64), 0
        at = np.arange(len(row))
        while len(at):
            hit = self.sampled[row]
            out[at[hit]] = self.positions[self.place[row[hit]]] + walked
            at, row = at[~hit], row[~hit]
            row, walked = self.step(self.last[row], row), walked + 1
        return out


def search_shard(words: Spans, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of phrases in a shard: first word, last word (exclusive), item."""
    none = np.zeros(0, np.int64)
    if not len(phrases.windows) or not len(words):
        return none, none, none
    at = np.minimum(np.searchsorted(phrases.words, words.hashes), len(phrases.words) - 1)
    known = phrases.words[at] == words.hashes
    # Stretches of known words within one text.
    begins = known & np.append(True, ~known[:-1] | (words.text[1:] != words.text[:-1]))
    number = np.cumsum(begins)[known] - 1
    sizes = np.bincount(number)
    place = np.flatnonzero(known)[sizes[number] >= phrases.length.min()]
    if not len(place):
        return none, none, none
    breaks = np.flatnonzero(np.append(True, (np.diff(place) != 1) | begins[place[1:]]))
    text = np.append(np.insert(at[place] + 2, breaks, 1), 0)
    origin = np.append(np.insert(place, breaks, -1), -1)
    index = FmIndex(text)
    low, high = index.search(phrases.windows, phrases.length)
    count = high - low
    phrase = np.repeat(np.arange(len(count)), count)
    rows = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    first = origin[index.locate(rows)]
    return first, first + phrases.length[phrase], phrases.item[phrase]


def _runs(covered: np.ndarray, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    """First and last word (exclusive) of each stretch of covered words within a text."""
    change = np.append(True, words.text[1:] != words.text[:-1])
    start = np.flatnonzero(covered & (change | ~np.append(False, covered[:-1])))
    end = np.flatnonzero(covered & (np.append(change[1:], True) | ~np.append(covered[1:], False))) + 1
    return start, end


def find(text: Column, phrases: Phrases, earlier: Column | None = None) -> Column:
    """Benchmark items in ``text`` and the word spans they cover, merged with ``earlier`` findings."""
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array, before: pa.Array) -> pa.Array:
        rows = []
        for slab in slabs(texts):
            words = slab.spans(ALPHANUMERIC, lower=True)
            start, end, item = search_shard(words, phrases)
            names: dict[int, set[str]] = {}
            size = max(1, len(phrases.names))
            for pair in np.unique(words.text[start] * size + item).tolist():
                if (name := phrases.names[pair % size]) is not None:
                    names.setdefault(pair // size, set()).add(name)
            old = before.slice(slab.first, len(slab)).to_pylist()
            spans = [(words.first[i] + s["start"], words.first[i] + s["end"]) for i, x in enumerate(old) if x for s in x["spans"]]
            more = np.array(spans, np.int64).reshape(-1, 2)
            covered = union_length(np.append(start, more[:, 0]), np.append(end, more[:, 1]), len(words))
            begin, stop = _runs(covered, words)
            cuts = np.searchsorted(begin, words.first)
            hits = _sums(covered, words.first)
            for i, n in enumerate(words.counts.tolist()):
                ours = range(cuts[i], cuts[i + 1])
                items = names.get(i, set()) | set(old[i]["items"] if old[i] else ())
                rows.append((n, int(hits[i]), sorted(items),
                             [{"start": int(begin[k] - words.first[i]), "end": int(stop[k] - words.first[i])} for k in ours]))
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(SPAN)]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "n_hit", "items", "spans"])

    return found(text, F.lit(None).cast(f"struct<{FOUND.replace(' bigint', ': bigint').replace(' array', ': array').replace('::', ':')}>")
                 if earlier is None else earlier)


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list, list[str], bool]]:
    """Names and texts of the items of (name, text), as many at a time as one pass takes, and whether they are the last."""
    names, texts, held = [], [], 0
    for row in benchmark.toLocalIterator():
        more = len(row.text.encode())
        if names and (len(names) == BLOCK_ITEMS or held + more > BLOCK_BYTES):
            yield names, texts, False
            names, texts, held = [], [], 0
        names.append(row.name)
        texts.append(row.text)
        held += more
    yield names, texts, True


def find_items(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` with a column ``found``: benchmark items in the text, and the word spans they cover.

    Words are runs of letters, digits and non-ASCII characters, A-Z as a-z.  An item is
    found by any ``size`` consecutive words of it, or by all its words if it has fewer.
    Items without words are never found; those without an id count as hits but are not
    listed; equal ids are listed once.  A null text has no words.

    A large benchmark takes several passes over ``docs`` (doc_id, text and others).  What
    each but the last finds is written before the next begins, so only one block of items
    is held at a time.
    """
    benchmark = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where(F.col("text").isNotNull())
    written, text = [], F.col("text")
    for names, texts, last in _blocks(benchmark):
        phrases = Phrases.of(names, texts, size)
        if not last:
            written.append(f"{work_dir(docs.sparkSession, 'benchmark')}/found")
            (docs.select("doc_id", F.xxhash64("text").alias("salt"), find(text, phrases).alias("found")).where("found.n_hit > 0")
             .select("doc_id", "salt", "found.items", "found.spans").dropDuplicates(["doc_id", "salt"]).write.parquet(written[-1]))
    if not written:
        return docs.withColumn("found", find(text, phrases))
    earlier = (docs.sparkSession.read.parquet(*written).groupBy(F.col("doc_id").alias("_doc_id"), F.col("salt").alias("_salt"))
               .agg(F.struct(*(F.flatten(F.collect_list(c)).alias(c) for c in ("items", "spans"))).alias("_earlier")))
    both = docs.join(earlier, docs.doc_id.eqNullSafe(earlier._doc_id) & (F.xxhash64(docs.text) == earlier._salt), "left")
    return both.withColumn("found", find(text, phrases, F.col("_earlier"))).select(*docs.columns, "found")


def cut(text: Column, spans: Column) -> Column:
    """``text`` without the given word spans; what stands between their words goes too."""
    @F.arrow_udf("string")
    def kept(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for slab in slabs(texts):
            words = slab.spans(ALPHANUMERIC)
            for i in range(len(slab)):
                if ours := found[slab.first + i].as_py():
                    first = words.first[i]
                    edges = [slab.bounds[i], *(e for s in ours for e in (words.start[first + s["start"]], words.end[first + s["end"] - 1])),
                             slab.bounds[i + 1]]
                    out[slab.first + i] = b"".join(slab.data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()
        return pa.array(out, pa.string())

    return kept(text, spans)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """For every document of a folder of tables, the benchmark items in it and the words they cover."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "found.*")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
