"""Encode texts to BPE ids and decode ids to text, many words at a time.

The symbols of all new words lie in one flat array.  In each round, binary search
over the sorted pair keys finds every adjacent pair's rank, and each word merges
its lowest-ranked pair wherever it occurs; words without a pair left are done.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.pieces import PieceEncoder, gather
from billfold.llm.vocabulary import Vocabulary, vocabulary

NO_PAIR = np.iinfo(np.int64).max


class WordMerger:
    """A vocabulary's merges as sorted arrays.

    Merging all occurrences of a pair at once equals merging them one by one only
    if a pair's parts come before it, as in every trained vocabulary; others are refused.
    """

    def __init__(self, vocab: Vocabulary):
        self.vocab, self.size = vocab, vocab.size
        pairs = np.array([(left * vocab.size + right, rank, merged)
                          for (left, right), (rank, merged) in vocab.pairs.items()], np.int64).reshape(-1, 3)
        made = np.full(vocab.size, -1)
        made[pairs[:, 2]] = pairs[:, 1]
        if len(set(pairs[:, 2])) < len(pairs) or (made[np.stack(divmod(pairs[:, 0], vocab.size))] >= pairs[:, 1]).any():
            raise ValueError("the vocabulary's merges do not build on earlier ones")
        self.keys, self.ranks, self.merged = pairs[np.argsort(pairs[:, 0])].T.copy()

    def encode(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words ``data[start:end]`` in a row, and how many each has."""
        length, named = end - start, []
        for text, number in self.vocab.special.items():
            text = np.frombuffer(text.encode(), np.uint8)
            same = np.flatnonzero(length == len(text))
            same = same[(data[start[same, None] + np.arange(len(text))] == text).all(1)]
            named.append(np.stack((same, np.full(len(same), number))))
            length = length.copy()
            length[same] = 0
        word = np.repeat(np.arange(len(start)), length)
        ids = self.vocab.byte_ids[gather(data, start, length)]
        done = [np.zeros((2, 0), np.int64), *named]
        # For each symbol the rank of its pair with the next one, and what they merge to.
        ranks, merged = np.full(len(ids), NO_PAIR), np.zeros(len(ids), np.int64)
        changed = np.arange(len(ids))
        while len(ids):
            ranks[changed] = NO_PAIR
            changed = changed[changed < len(ids) - 1]
            changed = changed[word[changed] == word[changed + 1]]
            keys = ids[changed] * self.size + ids[changed + 1]
            at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            found = self.keys[at] == keys
            ranks[changed[found]], merged[changed[found]] = self.ranks[at[found]], self.merged[at[found]]
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), np.diff(np.append(first, len(ids))))
            hit = np.flatnonzero((ranks == lowest) & (ranks < NO_PAIR))
            # In a run such as aaaa the pairs overlap: take every second from the left.
            opens = np.append(True, np.diff(hit) != 1)[:len(hit)]
            since = np.arange(len(hit)) - np.flatnonzero(opens)[np.cumsum(opens) - 1] if len(hit) else hit
            hit = hit[since % 2 == 0]
            ids[hit] = merged[hit]
            over = lowest == NO_PAIR
            done.append(np.stack((word[over], ids[over])))
            keep = ~over
            keep[hit + 1] = False
            # Only pairs beside a merge are looked up again.
            beside = np.zeros(len(ids), bool)
            beside[hit] = True
            beside = beside[keep]
            beside[:-1] |= beside[1:]
            changed = np.flatnonzero(beside)
            ids, word, ranks, merged = ids[keep], word[keep], ranks[keep], merged[keep]
        word, ids = np.concatenate(done, axis=1)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(start))


@lru_cache(maxsize=2)
def _encoder(path: str) -> PieceEncoder:
    return PieceEncoder(WordMerger(vocabulary(path)).encode, vocabulary(path).special, blanks=True)


@lru_cache(maxsize=2)
def _token_bytes(path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tokens = vocabulary(path).tokens
    length = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def encode(text: Column, tokenizer: str) -> Column:
    """Token ids of ``text`` (null: empty) under a byte-level BPE file, as an array of ints."""
    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        found, sizes = _encoder(tokenizer).encode_texts((t.as_py() or "" for t in texts), len(texts))
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32), found)

    return ids(text)


def decode(ids: Column, tokenizer: str) -> Column:
    """The text of an array of ids (null: empty); bytes that are no UTF-8 become U+FFFD.

    Ids outside the vocabulary, and null ids, stand for nothing.
    """
    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        data, start, length = _token_bytes(tokenizer)
        out = []
        for one in lists:
            values = one.values
            found = np.zeros(0, np.int64) if values is None else values.fill_null(-1).to_numpy(zero_copy_only=False)
            found = found[(found >= 0) & (found < len(start))]
            out.append(gather(data, start[found], length[found]).tobytes().decode("utf-8", "replace"))
        return pa.array(out, pa.string())

    return text(ids)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Digests of each document's ids and of the text they decode to.

    One row for each row of ``docs``; a null text counts as empty.
    """
    coded = docs.select("doc_id", encode(F.col("text"), tokenizer).alias("ids"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                        F.sha2(decode(F.col("ids"), tokenizer), 256).alias("decoded_sha256"))


def document_round_trip(spark: SparkSession, folder: str, tokenizer: str) -> DataFrame:
    """Encode and decode every document of a folder of tables."""
    return round_trip(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer)
