"""Hashes and empty texts in the shared text helpers."""

import numpy as np
import pyarrow as pa
import pytest

from billfold.llm import decontamination, near_copies, ordinal, repetition, substrings, words


def test_equal_spans_have_equal_hashes_wherever_they_stand():
    draw = np.random.default_rng(1)
    data = np.tile(draw.integers(0, 256, 5000, dtype=np.uint8), 2)
    start = draw.integers(0, 4000, 300)
    end = start + draw.integers(0, 1000, 300)
    first = words.text_hashes(data, start, end)
    assert (first == words.text_hashes(data, start + 5000, end + 5000)).all()
    assert len(np.unique(first)) == len({data[a:b].tobytes() for a, b in zip(start, end)})


def test_regular_strings_have_different_hashes():
    # Each string is followed by its inverse, ten times over: a sum of powers modulo 2^64 cannot tell them apart.
    text = "a"
    for _ in range(10):
        text += text.translate({97: 98, 98: 97})
    slab = next(words.slabs(pa.array([f"{text} {text.translate({97: 98, 98: 97})}"])))
    assert len(set(slab.spans(words.NOT_BLANK).hashes)) == 2


@pytest.mark.parametrize("job", ["benchmark", "near copies", "repetition", "classifier", "repeats"])
def test_texts_that_are_all_empty(spark, job):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, None)], "doc_id BIGINT, text STRING")
    items, ratings = docs.withColumnRenamed("doc_id", "item_id"), spark.createDataFrame([(1, 2), (2, 0)], "doc_id BIGINT, grade INT")
    result = {"benchmark": lambda: decontamination.find_items(docs, items).select("found.n_words"),
              "near copies": lambda: near_copies.group_near_copies(docs).select("n_shingles"),
              "repetition": lambda: repetition.rate(docs).select("n_words"),
              "classifier": lambda: ordinal.rate(docs, ordinal.fit(docs, ratings, least_texts=1)).select(ordinal.F.length("text").cast("bigint") * 0),
              "repeats": lambda: substrings.remove_repeats(docs).select("n_words")}[job]()
    assert [r[0] or 0 for r in result.collect()] == [0, 0, 0]
