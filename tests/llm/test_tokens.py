import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billfold.llm import bpe, packed_ids, pieces, token_counts


def library_ids(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_counts_and_ids_equal_the_library(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rows = odd_docs.select("text", token_counts.token_count(F.col("text"), path).alias("n"), bpe.encode(F.col("text"), path).alias("ids"))
    rows = rows.withColumn("back", bpe.decode(F.col("ids"), path)).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert r.ids == library_ids(path, r.text) and r.n == len(r.ids) and r.back == (r.text or "")


def test_packed_ids_read_back(odd_docs, tokenizer_dir, spark, scratch_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    packed_ids.write_packed(odd_docs, f"{scratch_dir}/ids", path, 2)
    got = packed_ids.read_packed(spark, f"{scratch_dir}/ids").orderBy("start").collect()
    docs = sorted(((r.doc_id, r.text) for r in odd_docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, (r[1] or "").encode()))
    at = 0
    for row, (doc_id, text) in zip(got, docs, strict=True):
        ids = np.array([*library_ids(path, text), 2], "<u4")
        assert tuple(row) == (doc_id, at, len(ids), zlib.crc32(ids))
        at += len(ids)


def test_word_ids_of_mixed_characters_equal_the_library(tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    parts = ["a", "É", "e", "\u0301", " ", " ", "\u2003", "\n", "'s", "'S", "'", "ß", "İ", "Σ", "ς", "9", "½", "Ⅷ", "<|endoftext|>",
             "<|ENDOFTEXT|>", "<|", "漢字", "😀", "\u200b", "\x1c", "\x85", "\0", "\x7f", "_", "-", "ﬁ", "</w>", "Ā"]
    draw = np.random.default_rng(1)
    texts = ["".join(draw.choice(parts, draw.integers(0, 40))) for _ in range(2000)]
    library = Tokenizer.from_file(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    for longest in (pieces.STEP, 5):  # whole texts, then texts cut into steps before spaces
        monkeypatch.setattr(pieces, "STEP", longest)
        ids, sizes = packed_ids.word_encoder(path)[0].encode_texts(texts, len(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


def test_byte_ids_of_mixed_characters_equal_the_library(tokenizer_dir, monkeypatch):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    parts = [" ", "  ", "\n", "\t ", "a", "b's", "'s", "'re", "'", "r", "e", "'l", "l", "don't", "9", "12", "é", "\u2003", "\x1c", "\0", "!!",
             "<|endoftext|>", "漢字", "  \n", " '", "aaaa", "😀"]
    draw = np.random.default_rng(2)
    texts = ["".join(draw.choice(parts, draw.integers(0, 30))) for _ in range(2000)]
    library = Tokenizer.from_file(path)
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    # Few pieces are remembered, so that most are forgotten and encoded again.
    for longest, remembered in ((pieces.STEP, pieces.REMEMBERED), (5, 40)):
        monkeypatch.setattr(pieces, "STEP", longest)
        monkeypatch.setattr(pieces, "REMEMBERED", remembered)
        ids, sizes = bpe._encoder(path).encode_texts(texts, len(texts))
        assert [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])] == expected


@pytest.mark.parametrize("width", [1, 5, 16, 17, 31, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(1).integers(0, 2**width, 1001)
    assert (packed_ids.unpack(packed_ids.pack(ids, width), width, len(ids)) == ids).all()


def test_packing_refuses_ids_beyond_the_width():
    with pytest.raises(ValueError):
        packed_ids.pack(np.array([70_000]), 16)
