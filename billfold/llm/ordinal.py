"""A quality classifier for graded ratings: one score, ordered thresholds.

The chance that a text is graded k or lower is ``sigmoid(threshold[k] - score)``.
The score is a sum of weights of the text's features, which are 64-bit hashes of its
words, their beginnings, their last two bytes, and coarse shares of capitals,
symbols and distinct words; each counts once a text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm.repetition import _sums
from billfold.llm.words import ALPHANUMERIC, NOT_BLANK, Slab, mix, slabs, span_hashes

BEGINNING = 5
CAPITALS = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)


def features(slab: Slab) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of a slab; pairs may repeat."""
    words = slab.spans(ALPHANUMERIC, lower=True)
    raw = slab.spans(NOT_BLANK)
    data = slab.data.astype(np.uint64) + np.uint64(1)
    lowered = np.where(CAPITALS[slab.data], data + np.uint64(32), data)
    long = words.end - words.start > BEGINNING
    kinds = [(words.text, words.hashes),
             (words.text[long], span_hashes(lowered, words.start[long], words.start[long] + BEGINNING)),
             (raw.text, span_hashes(data, np.maximum(raw.start, raw.end - 2), raw.end))]
    size = np.maximum(_sums(NOT_BLANK[slab.data], slab.bounds), 1)
    distinct = np.unique(words.hashes ^ mix(words.text.astype(np.uint64)), return_index=True)[1]
    at = np.arange(len(slab))
    for share in (_sums(CAPITALS[slab.data], slab.bounds) / size,
                  _sums(NOT_BLANK[slab.data] & ~ALPHANUMERIC[slab.data], slab.bounds) / size,
                  np.bincount(words.text[distinct], minlength=len(slab)) / np.maximum(words.counts, 1)):
        kinds.append((at, np.floor(share * 20).astype(np.uint64)))
    return (np.concatenate([t for t, _ in kinds]),
            np.concatenate([mix(h + np.uint64(k << 40)) for k, (_, h) in enumerate(kinds)]))


@dataclass
class OrdinalModel:
    """Weights of the known features (sorted hashes) and the thresholds between grades."""

    known: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def scores(self, slab: Slab) -> np.ndarray:
        text, column = known_features(slab, self.known)
        return np.bincount(text, self.weights[column], len(slab))


def known_features(slab: Slab, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, place in ``known``) pairs of a slab."""
    text, feature = features(slab)
    at = np.minimum(np.searchsorted(known, feature), len(known) - 1)
    hit = known[at] == feature
    return np.divmod(np.unique(text[hit] * len(known) + at[hit]), len(known))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_weights(rows: np.ndarray, columns: np.ndarray, grades: np.ndarray, size: int, grade_count: int,
                steps: int = 250, rate: float = 0.05, penalty: float = 2e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the likeliest cumulative-link model, by Adam on all rows."""
    n, cuts = len(grades), grade_count - 1
    share = np.clip(np.cumsum(np.bincount(grades, minlength=grade_count))[:-1] / n, 0.01, 0.99)
    first = np.log(share / (1 - share))
    # Thresholds are the first one plus positive gaps, so they stay in order.
    gaps = np.log(np.maximum(np.diff(first), 0.1))
    x = np.concatenate([np.zeros(size), first[:1], gaps])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        cut = np.cumsum(np.append(x[size], np.exp(x[size + 1:])))
        score = np.bincount(rows, x[columns], n)
        upper = np.where(grades < cuts, sigmoid(cut[np.minimum(grades, cuts - 1)] - score), 1.0)
        lower = np.where(grades > 0, sigmoid(cut[np.maximum(grades - 1, 0)] - score), 0.0)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = (np.bincount(grades, -up, grade_count)[:cuts] + np.bincount(np.maximum(grades - 1, 0), low, grade_count)[:cuts]) / n
        after = np.cumsum(by_cut[::-1])[::-1]
        slope = np.concatenate([np.bincount(columns, (up - low)[rows], size) / n + penalty * x[:size],
                                after[:1], after[1:] * np.exp(x[size + 1:])])
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope ** 2
        x = x - rate * (mean / (1 - 0.9 ** t)) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
    return x[:size], np.cumsum(np.append(x[size], np.exp(x[size + 1:])))


def fit(docs: DataFrame, ratings: DataFrame, grade_count: int = 3, sample: int = 8000,
        least_texts: int = 5, most_features: int = 1 << 16) -> OrdinalModel:
    """Fit the model on at most ``sample`` rated texts, taken by a hash of their id.

    ``ratings`` has doc_id and grade (0 to ``grade_count - 1``; others are left out).
    Features of under ``least_texts`` sampled texts are ignored; the ``most_features``
    commonest are used.  Without any rated text the model gives all texts the top grade.
    """
    chosen = (ratings.select("doc_id", F.col("grade").cast("int").alias("grade"))
              .where(F.col("grade").between(0, grade_count - 1))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample))
    rated = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``sample`` small rows

    @F.arrow_udf("array<bigint>")
    def hashes(texts: pa.Array) -> pa.Array:
        out = []
        for slab in slabs(texts):
            text, feature = features(slab)
            pairs = np.unique(np.stack((text.astype(np.uint64), feature), 1), axis=0) if len(text) else np.zeros((0, 2), np.uint64)
            out += np.split(pairs[:, 1].astype(np.int64), np.searchsorted(pairs[:, 0], np.arange(1, len(slab))))
        return pa.array(out, pa.list_(pa.int64()))

    common = (rated.select(F.explode(hashes("text")).alias("feature")).groupBy("feature").count()
              .where(F.col("count") >= least_texts).orderBy(F.desc("count"), "feature").limit(most_features))
    known = np.sort(np.array([r.feature for r in common.select("feature").collect()], np.int64).astype(np.uint64))
    if not len(known):
        return OrdinalModel(np.zeros(1, np.uint64), np.zeros(1), np.full(grade_count - 1, -40.0))

    @F.arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        out = []
        for slab in slabs(texts):
            text, column = known_features(slab, known)
            out += np.split(column.astype(np.int32), np.searchsorted(text, np.arange(1, len(slab))))
        return pa.array(out, pa.list_(pa.int32()))

    found = rated.select("grade", places("text").alias("places")).toArrow()
    lists = found["places"].combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    weights, thresholds = fit_weights(np.repeat(np.arange(len(sizes)), sizes), lists.flatten().to_numpy(),
                                      found["grade"].to_numpy(), len(known), grade_count)
    return OrdinalModel(known, weights, thresholds)


def grade(text: Column, model: OrdinalModel) -> Column:
    """The expected grade of ``text`` (null: empty) and its chance of the top grade."""
    @F.arrow_udf("expected_grade double, top_chance double")
    def graded(texts: pa.Array) -> pa.Array:
        scores = np.concatenate([np.zeros(0), *(model.scores(slab) for slab in slabs(texts))])
        above = 1 - sigmoid(model.thresholds[:, None] - scores)
        return pa.StructArray.from_arrays([pa.array(above.sum(0)), pa.array(above[-1])], ["expected_grade", "top_chance"])

    return graded(text)


def ratings_from_labels(labels: DataFrame) -> DataFrame:
    """Grades from the labels: 0 toxic, 1 poor, 2 good; rows with a null label have none."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("toxic") == 0, 1 + F.col("quality")).alias("grade"))


def rate(docs: DataFrame, model: OrdinalModel, least_chance: float = 0.5) -> DataFrame:
    """``docs`` with their expected grade, chance of the top grade, and whether that reaches ``least_chance``."""
    return (docs.withColumn("_graded", grade(F.col("text"), model))
            .withColumns({"expected_grade": F.col("_graded.expected_grade"), "top_chance": F.col("_graded.top_chance"),
                          "kept": F.col("_graded.top_chance") >= least_chance}).drop("_graded"))


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the classifier on a folder's labels and grade all its documents, one row each."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    model = fit(docs, ratings_from_labels(spark.read.parquet(f"{folder}/labels.parquet")))
    return rate(docs, model).drop("text")
