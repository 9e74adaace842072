"""Remove passages that the corpus has seen before.

Every window of 20 words gets a Rabin-Karp hash.  Windows are dealt out by hash, so
that each hash is counted in one place; all but its first occurrence are marked, and
the marked windows of a document merge into intervals of words to remove.

Hashes travel packed: one row holds a slab's windows of one bucket, with the documents
they are from.  Where a slab has a hash several times, only the first one is compared
with other slabs and the rest are marked at once, so that a passage of every document
never piles up in one bucket.  Two given windows that differ share a hash with odds of
about one in 2^60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.words import NOT_BLANK, mix, slabs

WINDOWS = "bucket int, ids array<bigint>, salts binary, counts binary, low binary, high binary, hashes binary"
MARKS = "id bigint, salt bigint, places binary"
KEPT = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept string"
# Bytes of a hash that are sent; its bucket stands for the highest bits.
HASH_BYTES = 7
SLAB = 4 << 20
_NO_HASHES = np.zeros(0, np.uint64)


def split_repeats(hashes: np.ndarray, ids: np.ndarray, salts: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first window of each hash by (id, salt, place), and the windows that come after one."""
    order = np.argsort(hashes)
    same = hashes[order][1:] == hashes[order][:-1]
    tied = np.append(False, same) | np.append(same, False) if len(order) else np.zeros(0, bool)
    single, tied = order[~tied], order[tied]
    tied = tied[np.lexsort((places[tied], salts[tied], ids[tied], hashes[tied]))]
    opens = np.append(True, hashes[tied][1:] != hashes[tied][:-1])[:len(tied)]
    first = tied[opens]
    lead = first[np.cumsum(opens) - 1]
    # A row that is stored twice has the same windows, not repeated ones.
    later = (ids[tied] != ids[lead]) | (salts[tied] != salts[lead]) | (places[tied] != places[lead])
    return np.concatenate((single, first)), tied[later]


def _pack(bucket: int, ids: np.ndarray, salts: np.ndarray, text: np.ndarray, places: np.ndarray, hashes: np.ndarray) -> dict:
    """Windows in text order as one row; without hashes they are known to be repeated."""
    opens = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
    return {"bucket": bucket, "ids": ids[text[opens]], "salts": salts[text[opens]].astype("<i8").tobytes(),
            "counts": np.diff(np.append(opens, len(text))).astype("<u4").tobytes(),
            "low": (places & 0xFFFF).astype("<u2").tobytes(),
            "high": (places >> 16).astype("<u4").tobytes() if places.max() >> 16 else b"",
            "hashes": hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()}


def _unpack(row: dict) -> tuple[np.ndarray, ...]:
    counts = np.frombuffer(row["counts"], "<u4")
    places = np.frombuffer(row["low"], "<u2").astype(np.int64)
    if row["high"]:
        places |= np.frombuffer(row["high"], "<u4").astype(np.int64) << 16
    hashes = np.zeros((len(places) if row["hashes"] else 0, 8), np.uint8)
    hashes[:, :HASH_BYTES] = np.frombuffer(row["hashes"], np.uint8).reshape(-1, HASH_BYTES)
    return (hashes.view("<u8").ravel(), np.repeat(np.array(row["ids"], np.int64), counts),
            np.repeat(np.frombuffer(row["salts"], "<i8"), counts), places)


def _arrow(rows: list[dict], ddl: str) -> pa.Table:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64())}
    return pa.Table.from_pylist(rows, pa.schema([(n, kinds[t]) for n, t in (c.split() for c in ddl.split(", "))]))


def hashed_windows(docs: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed windows of ``docs`` (id, salt, text), by bucket of their hash."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch["text"], SLAB):
                words = slab.spans(NOT_BLANK)
                at = words.windows(size)
                if not len(at):
                    continue
                ids, salts = (batch[n].to_numpy()[slab.first:slab.first + len(slab)] for n in ("id", "salt"))
                text, hashes = words.text[at], words.window_hashes(at, size)
                places = at - words.first[text]
                first, repeated = split_repeats(hashes, ids[text], salts[text], places)
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                first.sort()
                first = first[np.argsort(bucket[first], kind="stable")]
                edges = np.searchsorted(bucket[first], np.arange(buckets + 1))
                rows = [_pack(b, ids, salts, text[x], places[x], hashes[x])
                        for b in range(buckets) if len(x := first[edges[b]:edges[b + 1]])]
                if len(repeated):
                    x = np.sort(repeated)
                    rows.append(_pack(int(hashes[x[0]] % np.uint64(buckets)), ids, salts, text[x], places[x], hashes[:0]))
                yield from _arrow(rows, WINDOWS).to_batches()

    return docs.mapInArrow(pack, WINDOWS)


def _mark(buckets: int):
    def mark(table: pa.Table) -> pa.Table:
        """Repeated windows of one bucket of hashes, packed by bucket of their documents."""
        rows = [_unpack(row) for row in table.drop_columns("bucket").to_pylist()]
        known = [r[1:] for r in rows if not len(r[0])]
        fresh = [np.concatenate(c) for c in zip(*(r for r in rows if len(r[0])))]
        if fresh:
            _, later = split_repeats(*fresh)
            known.append(tuple(c[later] for c in fresh[1:]))
        ids, salts, places = (np.concatenate(c) for c in zip(*known))
        bucket = (mix(ids.view(np.uint64) ^ salts.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((places, salts, ids, bucket))
        ids, salts, places, bucket = ids[order], salts[order], places[order], bucket[order]
        opens = np.append(True, (ids[1:] != ids[:-1]) | (salts[1:] != salts[:-1]))[:len(ids)]
        text, cuts = np.cumsum(opens) - 1, np.searchsorted(bucket, np.arange(buckets + 1))
        return _arrow([_pack(k, ids[opens], salts[opens], text[a:b], places[a:b], _NO_HASHES)
                       for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b], WINDOWS)

    return mark


def _gather(table: pa.Table) -> pa.Table:
    """The repeated windows of one bucket of documents, a row for each."""
    _, ids, salts, places = (np.concatenate(c) for c in zip(*map(_unpack, table.drop_columns("bucket").to_pylist())))
    order = np.lexsort((places, salts, ids))
    ids, salts, places = ids[order], salts[order], places[order].astype("<i4")
    edges = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (salts[1:] != salts[:-1])))
    return _arrow([{"id": int(ids[a]), "salt": int(salts[a]), "places": places[a:b].tobytes()}
                   for a, b in zip(edges, np.append(edges[1:], len(ids)))], MARKS)


def _keep(size: int):
    interval = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def keep(texts: pa.Array, places: pa.Array) -> pa.Array:
        rows = []
        for text, marks in zip(texts, places):
            words = (text.as_py() or "").encode().split()
            runs = []
            if marks.is_valid:
                at = np.unique(np.frombuffer(marks.as_py(), "<i4")).astype(np.int64)
                opens = np.flatnonzero(np.append(True, np.diff(at) > size))
                runs = list(zip(at[opens].tolist(), (at[np.append(opens[1:], len(at)) - 1] + size).tolist()))
            removed = sum(b - a for a, b in runs)
            left = words if not runs else [w for a, b in zip([0, *(b for _, b in runs)], [*(a for a, _ in runs), len(words)]) for w in words[a:b]]
            rows.append((len(words), removed, [{"start": a, "end": b} for a, b in runs], b" ".join(left).decode()))
        columns = list(zip(*rows)) or [()] * 4
        types = [pa.int64(), pa.int64(), pa.list_(interval), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["n_words", "n_removed", "removed", "kept"])

    return keep


def remove_repeats(docs: DataFrame, size: int = 20, buckets: int | None = None) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) without the passages that occur earlier in the corpus.

    Returns doc_id, n_words, n_removed, the removed intervals of words, and the kept
    words joined by single spaces.  Earlier means a smaller doc_id (null is smallest),
    then an earlier place; rows of one id go by a 64-bit hash of their text, and equal rows
    count as one document, so neither loses words to the other.  A null text is empty.
    ``buckets`` divides the work; it defaults to the session's shuffle partitions.
    """
    buckets = buckets or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("id"), F.xxhash64("text").alias("salt"))
    marks = (hashed_windows(docs.select("id", "salt", "text"), size, buckets)
             .groupBy("bucket").applyInArrow(_mark(buckets), WINDOWS)
             .groupBy("bucket").applyInArrow(_gather, MARKS))
    return (docs.join(marks, ["id", "salt"], "left")
            .select("doc_id", F.arrow_udf(_keep(size), KEPT)("text", "places").alias("k")).select("doc_id", "k.*"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated passages of all documents of a folder of tables: words, words removed, digest of the rest."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
