"""Count the BPE tokens of every text without making their ids.

Each piece of a text is merged with a heap of adjacent pairs over a linked list of
symbols: the lowest-ranked pair is taken again and again, and the count is the
number of bytes less the number of merges.  A null text counts as empty; rows are
kept one for one, whatever their other columns hold.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.vocabulary import Vocabulary, vocabulary

# Pieces whose counts a Python process remembers, and the longest of them.
REMEMBERED, LONGEST = 400_000, 64


def count_tokens(piece: bytes, vocab: Vocabulary) -> int:
    """Tokens of one piece: its bytes less the merges it goes through."""
    symbols = [int(vocab.byte_ids[b]) for b in piece]
    n, pairs = len(symbols), vocab.pairs
    after, before = list(range(1, n + 1)), list(range(-1, n))
    heap = [(*found, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:]))
            if (found := pairs.get(pair))]
    heapify(heap)
    merges = 0
    while heap:
        _, merged, i, (left, right) = heappop(heap)
        j = after[i]
        if symbols[i] != left or j >= n or symbols[j] != right:
            continue  # one of the two was merged meanwhile
        merges += 1
        symbols[i], symbols[j] = merged, -1
        after[i] = k = after[j]
        before[k] = i
        if k < n and (found := pairs.get((merged, symbols[k]))):
            heappush(heap, (*found, i, (merged, symbols[k])))
        if (h := before[i]) >= 0 and (found := pairs.get((symbols[h], merged))):
            heappush(heap, (*found, h, (symbols[h], merged)))
    return n - merges


class _Counts(dict):
    """Token counts by piece, worked out when first asked for."""

    def __init__(self, path: str):
        self.vocab = vocabulary(path)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update(dict.fromkeys(self.vocab.special, 1))

    def __missing__(self, piece: str) -> int:
        n = count_tokens(piece.encode(), self.vocab)
        if len(piece) <= LONGEST:
            self[piece] = n
        return n

    def of(self, text: str | None) -> int:
        if len(self) > REMEMBERED:
            self.forget()
        return sum(sum(map(self.__getitem__, step)) for step in self.vocab.pieces(text or ""))


@lru_cache(maxsize=2)
def _counts(path: str) -> _Counts:
    return _Counts(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """The number of tokens of ``text`` under a byte-level BPE file."""
    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counts = _counts(tokenizer)
        return pa.array((counts.of(t.as_py()) for t in texts), pa.int64(), size=len(texts))

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of each document, and whether its tokens exceed ``limit``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                        token_count(F.col("text"), tokenizer).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
