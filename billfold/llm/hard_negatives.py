"""Hard negatives: vectors of another label that score almost as high as a true match.

Anchors are searched against all vectors in blocks, by a threshold algorithm.  Each
block sorts its vectors by every component.  An anchor reads these lists together, each
from the end that its own component favours, and scores every vector that it meets
exactly.  No unread vector can score more than the values last read from all lists, so
reading stops once that bound lies strictly below the last place of every wanted window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.session import materialize

# Vectors and anchors that meet in one task, and entries first read from each list.
BLOCK_VECTORS, BLOCK_ANCHORS, FIRST_READ = 16_384, 4_096, 32
# Scaled components beyond this are clipped, so that scores stay within 64 bits.
LARGEST = 1 << 27

FOUND = "anchor_id BIGINT, bound BIGINT, vec_id BIGINT, score BIGINT"


class SortedLists:
    """Vectors in one sorted list for each component."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        self.order = np.argsort(values, axis=0, kind="stable")

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], most: int) -> list[np.ndarray]:
        """For each (least, greatest) score the rows of the ``most`` best ``wanted`` vectors in it, best first."""
        n, lists = len(self.ids), np.flatnonzero(anchor)
        lists = lists if len(lists) else np.arange(1)
        up = anchor[lists] < 0
        seen, scores = np.zeros(n, bool), np.zeros(n, np.int64)
        depth, step, places = 0, FIRST_READ, [np.zeros(0, np.int64)] * len(windows)
        while depth < n:
            to = min(n, depth + step)
            met = np.zeros(n, bool)
            met[self.order[depth:to, lists[up]]] = True
            met[self.order[n - to:n - depth, lists[~up]]] = True
            fresh = np.flatnonzero(met & ~seen)
            seen[fresh] = True
            scores[fresh] = self.values[fresh] @ anchor
            last = np.where(up, self.order[to - 1, lists], self.order[n - to, lists])
            bound = int(self.values[last, lists] @ anchor[lists])
            depth, step = to, 2 * step
            fresh, done = fresh[wanted[fresh]], True
            for i, (least, greatest) in enumerate(windows):
                rows = np.append(places[i], fresh[(scores[fresh] >= least) & (scores[fresh] <= greatest)])
                places[i] = rows = rows[np.lexsort((self.ids[rows], -scores[rows]))[:most]]
                done &= bound < least or (len(rows) == most and bound < scores[rows[-1]])
            if done:
                break
        self.scores = scores
        return places


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists as rows, shorter ones filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), max(sizes, default=0)), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _search(anchors: DataFrame, vectors: DataFrame, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best vectors of the same or of another label in each of the anchors' windows.

    ``anchors`` has windows: an array of (least, greatest) scores; ``bound`` names the window by its greatest.
    """
    n_vectors, n_anchors = vectors.count(), anchors.count()
    parts, sets = max(1, math.ceil(n_vectors / BLOCK_VECTORS)), max(1, math.ceil(n_anchors / BLOCK_ANCHORS))

    def block(count: int, of: str) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    left = anchors.withColumn("set", block(sets, "vec_id")).withColumn("part", every(parts))
    right = (vectors.select(*(F.col(c).alias(c) for c in ("vec_id", "label", "units")))
             .withColumn("part", block(parts, "vec_id")).withColumn("set", every(sets)))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = []
        if len(queries) and len(rows):
            ids, labels, values = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["units"])
            asked = _matrix(queries["units"])
            width = max(values.shape[1], asked.shape[1], 1)
            values, asked = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (values, asked))
            lists = {}
            for i, query in enumerate(queries.select(["vec_id", "label", "windows"]).to_pylist()):
                label = query["label"] if same_label else None
                if label not in lists:
                    at = labels == label if same_label else np.ones(len(ids), bool)
                    lists[label] = SortedLists(ids[at], values[at]), labels[at]
                found, found_labels = lists[label]
                wanted = found.ids != query["vec_id"] if same_label else found_labels != query["label"]
                windows = [(w["least"], w["greatest"]) for w in query["windows"]]
                for (_, greatest), places in zip(windows, found.best(asked[i], wanted, windows, most)):
                    out += [(query["vec_id"], greatest, int(found.ids[p]), int(found.scores[p])) for p in places]
        columns = list(zip(*out)) or [[]] * 4
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["anchor_id", "bound", "vec_id", "score"])

    found = left.groupBy("set", "part").cogroup(right.groupBy("set", "part")).applyInArrow(search, FOUND)
    place = F.row_number().over(Window.partitionBy("anchor_id", "bound").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= most)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score no higher.

    ``vectors`` has vec_id, embedding and label.  Rows with a null id, label, vector or component, or with
    a component that is not finite, take no part; shorter vectors count as filled up with zeros.
    Components count in steps of 1/256, rounded down, so scores are exact integers; ties go to the
    smaller id.  Positives are the best other vectors of the anchor's label.  Negatives have another
    label and at least ``least_percent`` of the positive's score.  An anchor without either gives no rows.
    """
    clipped = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), 256 * x.cast("double")))).cast("bigint")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = materialize(vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
                          .select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), is_anchor.alias("is_anchor"),
                                  F.transform(F.col("embedding"), clipped).alias("units")))
    anchors, vectors = vectors.where("is_anchor").drop("is_anchor"), vectors.drop("is_anchor")
    lowest, highest = F.lit(-(1 << 62)), F.lit(1 << 62)
    everything = F.array(F.struct(lowest.alias("least"), highest.alias("greatest")))
    matches = materialize(_search(anchors.withColumn("windows", everything), vectors, True, positives)
                          .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # A window starts at the lowest score with 100 * score >= least_percent * positive score.
    asked = (matches.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
             .select("vec_id", F.transform("scores", lambda s: F.struct(
                 F.ceil(least_percent * s.cast("decimal(20,0)") / 100).cast("bigint").alias("least"),
                 s.alias("greatest"))).alias("windows")))
    found = _search(anchors.join(asked, "vec_id"), vectors, False, negatives)
    return (matches.join(found, (matches["anchor_id"] == found["anchor_id"]) & (matches["positive_score"] == found["bound"]))
            .select(matches["anchor_id"], "positive_id", "rank", F.col("vec_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
