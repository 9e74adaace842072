"""Link documents whose sets of word shingles are alike, and group what is linked.

Equal sets are one node.  Two sets that are alike share several of the rarest shingles
of each, their prefixes; documents that do so, directly or through others, form a
cluster.  Within a cluster each set's prefix is lengthened as far as that pays: with k
more shingles, other sets must share k + 1 of them before they are compared in full.

How rare a shingle is comes from counts over the whole corpus in slots whose number grows
with it, so a passage of many documents is the last to enter a prefix.  With few slots for
many shingles that order would be chance, and common phrases would join unlike documents
to huge clusters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.components import components
from billfold.llm.words import NOT_BLANK, Slab, mix, order_within, slabs
from billfold.session import materialize

# Least and most slots, shingles for each in between, and slots in a row of their table.
SLOTS, MOST_SLOTS, SLOT_SHINGLES, ROW_SLOTS = 1 << 20, 1 << 25, 32, 1 << 14
MOST_COUNTED = (1 << 16) - 1
MOST_SHARED = 6
# Shingles of one comparison task; larger clusters are compared block against block.
BLOCK_SHINGLES = 4_000_000
LINKS = "a bigint, b bigint"
# Sets of a shingle up to which all their pairs are counted, and the count of a pair beyond.
NARROW, ALWAYS = 16, 1 << 20
NODES, WIDE, PAIRS = range(3)


def shingle_sets(slab: Slab, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs in text order; a shorter text is one shingle."""
    words = slab.spans(NOT_BLANK, lower=True)
    at = words.windows(size)
    text, hashes = words.text[at], words.window_hashes(at, size)
    for n in range(1, size):
        short = words.first[:-1][words.counts == n]
        text, hashes = np.append(text, words.text[short]), np.append(hashes, words.window_hashes(short, n))
    order = order_within(text, hashes)
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
    return text[new], hashes[new]


def set_keys(text: np.ndarray, hashes: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The size of each text's set and a 64-bit key that equal sets share (0: empty)."""
    edges = np.searchsorted(text, np.arange(count + 1))
    sizes = np.diff(edges)
    sums = np.append(np.uint64(0), np.cumsum(mix(hashes ^ np.uint64(0x5851F42D4C957F2D))))
    return sizes, np.where(sizes > 0, mix(sums[edges[1:]] - sums[edges[:-1]]), 0).view(np.int64)


def document_sets(text: Column, size: int) -> Column:
    """Size and key of the shingle set of ``text``; without words 0 and null."""
    @F.arrow_udf("n_shingles bigint, node bigint")
    def keys(texts: pa.Array) -> pa.Array:
        found = [set_keys(*shingle_sets(slab, size), len(slab)) for slab in slabs(texts)]
        sizes, nodes = (np.concatenate(c).astype(np.int64) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(nodes, mask=sizes == 0)], ["n_shingles", "node"])

    return keys(text)


def slots_for(shingles: int) -> int:
    """How many slots tell the common among so many shingles from the rare; a power of two."""
    return min(max(SLOTS, 1 << (shingles // SLOT_SHINGLES).bit_length()), MOST_SLOTS)


def slot_counts(docs: DataFrame, size: int, slots: int) -> np.ndarray:
    """Documents' shingles counted in ``slots`` slots, each up to ``MOST_COUNTED``."""
    row = min(ROW_SLOTS, slots)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(slots, np.uint16)
        for batch in batches:
            for slab in slabs(batch["text"]):
                at, found = np.unique(shingle_sets(slab, size)[1] % np.uint64(slots), return_counts=True)
                at = at.astype(np.int64)
                total[at] = np.minimum(total[at] + found, MOST_COUNTED)
        for first in range(0, slots // row, 64):
            parts = range(first, min(first + 64, slots // row))
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.int32()), pa.array([total[p * row:(p + 1) * row].tobytes() for p in parts], pa.binary())],
                                             ["part", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(row, np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_py(), np.uint16)
        return pa.table({"part": table["part"][:1], "counts": pa.array([np.minimum(total, MOST_COUNTED).astype(np.uint16).tobytes()], pa.binary())})

    rows = docs.select("text").mapInArrow(count, "part int, counts binary").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r.counts, np.uint16) for r in sorted(rows, key=lambda r: r.part)]) if rows else np.zeros(slots, np.uint16)


def overlap(size: np.ndarray, percent: int) -> np.ndarray:
    """Shingles that a set of ``size`` shares at least with any set alike."""
    return -(-size * percent // 100)


def _meetings(tokens: np.ndarray, nodes: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What the nodes of each token have in common with each other.

    Gives all pairs of nodes at a token with few; for a token with more than ``NARROW``,
    or that is ``wide`` already, a chain through its nodes that stands for any number of
    meetings; and the first place of each wide token.
    """
    order = np.lexsort((nodes, tokens))
    tokens, nodes, wide = tokens[order], nodes[order], wide[order]
    new = np.append(True, (tokens[1:] != tokens[:-1]) | (nodes[1:] != nodes[:-1]))[:len(tokens)]
    group = np.cumsum(np.append(True, tokens[1:] != tokens[:-1])[:len(tokens)]) - 1
    many = (np.bincount(group, new) > NARROW) | (np.bincount(group, wide) > 0) if len(group) else np.zeros(0, bool)
    tokens, nodes, group = tokens[new], nodes[new], group[new]
    pairs = []
    for gap in range(1, NARROW):
        same = np.flatnonzero((group[gap:] == group[:-gap]) & (~many[group[gap:]] | (gap == 1)))
        if not len(same):
            break
        meets = np.where(many[group[same]], ALWAYS, 1)
        pairs.append(np.stack((nodes[same], nodes[same + gap], meets), 1))
    pairs = np.concatenate(pairs) if pairs else np.zeros((0, 3), np.int64)
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)] & many[group])
    return pairs, tokens[first], nodes[first]


def _count_pairs(pairs: np.ndarray) -> np.ndarray:
    order = np.lexsort((pairs[:, 1], pairs[:, 0]))
    pairs = pairs[order]
    new = np.flatnonzero(np.append(True, (pairs[1:, :2] != pairs[:-1, :2]).any(1))[:len(pairs)])
    return np.column_stack((pairs[new, :2], np.add.reduceat(pairs[:, 2], new))) if len(new) else pairs


def _by_bucket(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple]:
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        yield int(b), *(c[order[cuts[b]:cuts[b + 1]]].tobytes() for c in columns)


def _pair_rows(pairs: np.ndarray, buckets: int) -> list[tuple]:
    bucket = (mix(pairs[:, 0].view(np.uint64) ^ pairs[:, 1].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
    return [(b, PAIRS, b"", data) for b, data in _by_bucket(bucket, buckets, pairs)]


ROW = "bucket int, kind int, tokens binary, nodes binary"


def _table(rows: list[tuple]) -> pa.Table:
    columns = list(zip(*rows)) or [()] * 4
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.binary(), pa.binary()))],
                    ["bucket", "kind", "tokens", "nodes"])


def prefix_edges(docs: DataFrame, size: int, percent: int, buckets: int, shingles: int) -> DataFrame:
    """Edges (a, b) that connect all sets which may be alike; all sets have about ``shingles`` in sum.

    Sets that are alike share ``matches`` of the rarest shingles in their prefixes.  Those
    meetings are counted by pair, except at shingles of many sets, where a chain connects all.
    """
    slots = slots_for(shingles)
    counts = slot_counts(docs, size, slots)
    # The smallest set that is like a different one, less the shingle it lacks.
    matches = min(4, -(-100 // (100 - percent)) - 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch["text"]):
                text, hashes = shingle_sets(slab, size)
                sizes, nodes = set_keys(text, hashes, len(slab))
                order = order_within(text, counts[(hashes % np.uint64(slots)).astype(np.int64)])  # ties by hash
                place = np.arange(len(text)) - (np.cumsum(sizes) - sizes)[text]
                spare = sizes - overlap(sizes, percent)
                # A set with one shingle more is the nearest to any; a smaller set is like its equals only.
                others = 100 * sizes >= percent * (sizes + 1)
                chosen = (place < (spare + matches)[text]) & others[text]
                tokens, nodes = hashes[order][chosen], nodes[text[chosen]]
                pairs, wide, lead = _meetings(tokens, nodes, np.zeros(len(tokens), bool))
                # A shingle of many sets here is sent once; all others with every set.
                single = ~np.isin(tokens, wide)
                rows = _pair_rows(pairs[pairs[:, 2] == ALWAYS], buckets)
                for kind, t, n in ((NODES, tokens[single], nodes[single]), (WIDE, wide, lead)):
                    place = ((t >> np.uint64(20)) % np.uint64(buckets)).astype(np.int64)
                    rows += [(b, kind, x, y) for b, x, y in _by_bucket(place, buckets, t, n)]
                yield from _table(rows).to_batches()

    def meet(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        tokens, nodes = (np.concatenate([np.zeros(0, t), *(np.frombuffer(r[c], t) for r in rows if r["kind"] != PAIRS)])
                         for c, t in (("tokens", np.uint64), ("nodes", np.int64)))
        wide = np.concatenate([np.zeros(0, bool), *(np.full(len(r["tokens"]) // 8, r["kind"] == WIDE) for r in rows if r["kind"] != PAIRS)])
        pairs = np.concatenate([_meetings(tokens, nodes, wide)[0], *(np.frombuffer(r["nodes"], np.int64).reshape(-1, 3) for r in rows if r["kind"] == PAIRS)])
        return _table(_pair_rows(_count_pairs(pairs), buckets))

    def tally(table: pa.Table) -> pa.Table:
        pairs = _count_pairs(np.concatenate([np.frombuffer(x, np.int64).reshape(-1, 3) for x in table["nodes"].to_pylist()]))
        pairs = pairs[pairs[:, 2] >= matches]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return (docs.select("text").mapInArrow(send, ROW).groupBy("bucket").applyInArrow(meet, ROW)
            .groupBy("bucket").applyInArrow(tally, LINKS))


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The group of each set, where sets whose Jaccard similarity is ``percent`` or more are linked.

    Sets already in one group are not compared again.
    """
    n, sizes = len(sets), np.fromiter(map(len, sets), np.int64, len(sets))
    group, members = np.arange(n), {i: [i] for i in range(n)}
    owner = np.repeat(np.arange(n), sizes)
    _, token, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarest = np.argsort(frequency, kind="stable")
    rank = np.empty_like(rarest)
    rank[rarest] = np.arange(len(rarest))
    token = rank[token]
    token = token[np.lexsort((token, owner))]
    start = np.cumsum(sizes) - sizes
    spare = sizes - overlap(sizes, percent)
    # A shingle at place p is in the prefix for k shared ones if p < spare + k.
    level = np.maximum(np.arange(len(token)) - start[owner] - spare[owner] + 1, 1)
    listed = np.flatnonzero(level <= MOST_SHARED)
    listed = listed[np.argsort(token[listed], kind="stable")]
    lists = np.searchsorted(token[listed], np.arange(len(rarest) + 1))
    length = np.diff(lists)
    marked = np.zeros(len(rarest), bool)
    for i in np.argsort(sizes, kind="stable"):
        own = token[start[i]:start[i] + sizes[i]]
        # Cost of k: lists to read, and sets to compare if each of them shares just k.
        k = np.arange(1, min(MOST_SHARED, int(sizes[i] - spare[i])) + 1)
        read = np.cumsum(length[own[:spare[i] + k[-1]]])[spare[i] + k - 1]
        k = int(k[np.argmin(read + read / k * sizes[i] / 8)])
        prefix = own[:spare[i] + k]
        prefix = prefix[length[prefix] > 1]
        if not len(prefix):
            continue
        found = listed[np.concatenate([np.arange(lists[t], lists[t + 1]) for t in prefix])]
        shared = np.bincount(owner[found[level[found] <= k]], minlength=n)
        others = np.flatnonzero((shared >= k) & (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
        others = others[np.argsort(-shared[others], kind="stable")]
        marked[own] = True
        while len(others := others[group[others] != group[i]]):
            some, others = others[:32], others[32:]
            at = np.repeat(start[some] - np.cumsum(sizes[some]) + sizes[some], sizes[some]) + np.arange(sizes[some].sum())
            common = np.add.reduceat(marked[token[at]].astype(np.int64), np.cumsum(sizes[some]) - sizes[some])
            for j in some[100 * common >= percent * (sizes[some] + sizes[i] - common)]:
                a, b = sorted((group[i], group[j]), key=lambda g: len(members[g]))
                if a != b:
                    group[members[a]] = b
                    members[b] += members.pop(a)
        marked[own] = False
    return group


def _compare(size: int, percent: int):
    def compare(table: pa.Table) -> pa.Table:
        sets, nodes, wanted = [], [], table["node"].to_numpy()
        for slab in slabs(table["text"].combine_chunks()):
            text, hashes = shingle_sets(slab, size)
            edges = np.searchsorted(text, np.arange(len(slab) + 1))
            _, keys = set_keys(text, hashes, len(slab))
            for i in np.flatnonzero(keys == wanted[slab.first:slab.first + len(slab)]):
                sets.append(hashes[edges[i]:edges[i + 1]])
                nodes.append(keys[i])
        nodes = np.array(nodes, np.int64)
        group = link_sets(sets, percent) if len(sets) > 1 else np.arange(len(sets))
        linked = np.flatnonzero(nodes[group] != nodes)
        return pa.table({"a": nodes[group[linked]], "b": nodes[linked]})

    return compare


def group_near_copies(docs: DataFrame, size: int = 4, percent: int = 85) -> DataFrame:
    """Each row of ``docs`` (doc_id, text) with the size of its shingle set and its group.

    Words are what stands between blanks, A-Z as a-z; a set holds all distinct runs of
    ``size`` words, or the whole text if it is shorter.  Two documents are linked if
    their sets' Jaccard similarity is at least ``percent`` percent; ``component_id`` is the
    smallest doc_id that links lead to (nulls aside), and a document without words is
    its own group.  Also returns ``salt``, a hash of the text, which with doc_id tells
    rows of equal id apart, and ``group``, which tells groups apart whose smallest ids are
    equal or null (null without words).  Sets are told apart by 64-bit keys.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", F.xxhash64("text").alias("salt"), "text")
    keyed = materialize(docs.select("doc_id", "salt", document_sets(F.col("text"), size).alias("s")).select("doc_id", "salt", "s.*"))
    shingles = keyed.agg(F.sum("n_shingles")).first()[0] or 0
    clusters = components(prefix_edges(docs, size, percent, buckets, shingles))

    # One document of each set in a cluster, and how many blocks the cluster is cut into.
    sets = (keyed.where("node is not null").groupBy("node")
            .agg(F.min(F.struct("doc_id", "salt")).alias("d"), F.max("n_shingles").alias("n")).join(clusters, "node"))
    blocks = sets.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chosen = (sets.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
              .select("root", "node", F.col("d.doc_id").alias("id"), F.col("d.salt").alias("s"), "block",
                      F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")))
    texts = (docs.join(chosen, docs.doc_id.eqNullSafe(chosen.id) & (docs.salt == chosen.s))
             .select("root", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "node", "text"))
    links = texts.groupBy("root", "x", "y").applyInArrow(_compare(size, percent), LINKS)

    grouped = keyed.join(components(links), "node", "left").withColumn("group", F.coalesce("root", "node"))
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return (grouped.join(least, "group", "left")
            .select("doc_id", "salt", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"), "group"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents of a folder of tables."""
    return group_near_copies(spark.read.parquet(f"{folder}/documents.parquet")).drop("salt", "group")


def drop_near_copies(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: of each group one stored row stays, all columns kept.

    It is one with the group's smallest id, or without an id if no document of the group
    has any.  Documents without words all stay.
    """
    groups = group_near_copies(docs.select("doc_id", "text"), size, percent).where("n_shingles > 0")
    stored = groups.groupBy("group", "component_id", "doc_id", "salt").agg(F.count("*").alias("rows"))
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    least = stored.groupBy("group").agg(F.min(F.when(first, F.col("salt"))).alias("least"))
    # All rows that go, and those that stay but are stored several times.
    marked = materialize(stored.join(least, "group").withColumn("stays", first & (F.col("salt") == F.col("least")))
                         .where("NOT stays OR rows > 1").select(F.col("doc_id").alias("_doc_id"), F.col("salt").alias("_salt"), "stays"))
    keyed, repeated = docs.withColumn("_own_salt", F.xxhash64("text")), marked.where("stays")
    same = keyed.doc_id.eqNullSafe(F.col("_doc_id")) & (keyed._own_salt == F.col("_salt"))
    left = keyed.join(marked, same, "left_anti")
    if not repeated.isEmpty():
        left = left.union(keyed.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "_own_salt"]))
    return left.select(docs.columns)
