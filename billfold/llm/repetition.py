"""Quality rules on repetition, from a suffix array over each text's words.

Suffixes of all texts of a slab are sorted together by prefix doubling, each text
apart from the others.  The longest common prefix of neighbours in that order gives,
for every word, the longest passage that starts there and also starts elsewhere in
the text; the union of those passages is the text's repeated part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.suffixes import suffix_levels
from billfold.llm.words import NOT_BLANK, NOT_NEWLINE, Slab, Spans, mix, slabs, union_length

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CHARACTER_STARTS = (np.arange(256) & 0xC0) != 0x80
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_copied_words", "longest_repeat")


def repeat_lengths(words: Spans, least: int) -> np.ndarray:
    """For each word, the length in words of the longest passage from it that also
    starts at another word of the same text; 0 where that is under ``least``."""
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not n:
        return longest
    ends = words.first[1:][words.text]
    levels = suffix_levels(words.hashes ^ mix(words.text.astype(np.uint64)), ends)
    # Compare only neighbours that share the largest power of two up to ``least`` words.
    enough = min(int(least).bit_length() - 1, len(levels) - 1)
    if 1 << enough < least // 2:
        return longest
    suffixes = np.empty(n, np.int64)
    suffixes[levels[-1]] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    near = levels[enough][a] == levels[enough][b]
    a, b = a[near], b[near]
    shared = np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        x, y = a + shared, b + shared
        inside = (x < ends[a]) & (y < ends[b])
        same = inside & (levels[k][np.minimum(x, n - 1)] == levels[k][np.minimum(y, n - 1)])
        shared[same] += 1 << k
    shared[shared < least] = 0
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[bounds])


def measure(slab: Slab, window: int, passage: int) -> list[np.ndarray]:
    """The ``MEASURES`` of each text of a slab."""
    words = slab.spans(NOT_BLANK)
    lines = slab.spans(NOT_NEWLINE)
    seen = np.append(0, np.cumsum(NOT_BLANK[slab.data]))
    filled = seen[lines.end] > seen[lines.start]
    keys = (lines.hashes ^ mix(lines.text.astype(np.uint64)))[filled]
    _, first = np.unique(keys, return_index=True)
    repeated = np.ones(len(keys), bool)
    repeated[first] = False
    longest = repeat_lengths(words, window)
    at = np.arange(len(words))
    covered = [union_length(at[m], (at + longest)[m], len(words)) for m in (longest >= window, longest >= passage)]
    most = np.zeros(len(slab), np.int64)
    np.maximum.at(most, words.text, longest)
    return [words.counts,
            _sums(CHARACTER_STARTS[slab.data] & NOT_BLANK[slab.data], slab.bounds),
            _sums(SYMBOLS[slab.data], slab.bounds),
            np.bincount(lines.text[filled][repeated], minlength=len(slab)),
            *(_sums(c, words.first) for c in covered), most]


def repetition(text: Column, window: int = 5, passage: int = 20) -> Column:
    """The ``MEASURES`` of ``text`` (null: empty) as a struct of bigints.

    ``n_repeat_words`` are the words in repeated windows of ``window`` words,
    ``n_copied_words`` those in repeated passages of ``passage`` words or more.
    """
    @F.arrow_udf(", ".join(f"{m} bigint" for m in MEASURES))
    def measures(texts: pa.Array) -> pa.Array:
        found = [measure(slab, window, passage) for slab in slabs(texts)]
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] or [np.zeros(0, np.int64)] * len(MEASURES)
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))

    return measures(text)


def rate(docs: DataFrame, max_copied: float = 0.15, max_longest: int = 200) -> DataFrame:
    """Each document's measures and whether it is kept.

    A document fails the base rules with under 10 words or over a fifth of its words
    in repeated 5-word windows.  It fails on copied passages if they cover more than
    ``max_copied`` of its words, or if the longest has over ``max_longest`` words.
    One row for each row of ``docs``; a null or empty text has no words and fails.
    """
    m = docs.select("doc_id", repetition(F.col("text")).alias("m")).select("doc_id", "m.*")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    copied = (F.col("n_copied_words") > max_copied * F.col("n_words")) | (F.col("longest_repeat") > max_longest)
    return m.withColumn("base_failed", failed).withColumn("kept", ~failed & ~copied)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdicts of every document of a folder of tables."""
    return rate(spark.read.parquet(f"{folder}/documents.parquet"))
