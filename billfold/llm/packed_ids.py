"""Store token ids in the fewest bits their vocabulary needs, and read them back.

A store is a folder of Parquet files, one for each range of document ids.  A row is
a block of whole documents: their ids packed at a fixed width, where each document
ends, and how many ids of the file come before the block.  So any document can be
read from its block alone, and a whole block unpacks with a few numpy steps.

Packing takes 64 ids at a time into ``width`` words of 64 bits.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billfold.llm.pieces import PieceEncoder
from billfold.llm.vocabulary import byte_characters
from billfold.session import work_dir

BLOCK_IDS = 1 << 20
BLOCKS = ("file INT, block INT, before BIGINT, width INT, n_ids BIGINT, "
          "doc_ids ARRAY<BIGINT>, ends ARRAY<BIGINT>, data BINARY")
DOCUMENTS = ("file INT, before BIGINT, doc_id BIGINT, n_tokens BIGINT, ids_crc32 BIGINT")


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` at ``width`` bits each, filled up with zeros to a multiple of 64 ids."""
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> width):
        raise ValueError(f"ids beyond {width} bits")
    lanes = np.zeros((-(-len(ids) // 64), 64), np.uint64)
    lanes.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(lanes), width), np.uint64)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        words[:, word] |= lanes[:, i] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= lanes[:, i] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block."""
    words = np.frombuffer(data, "<u8").reshape(-1, width)
    lanes = np.empty((len(words), 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value |= words[:, word + 1] << np.uint64(64 - shift)
        lanes[:, i] = value & mask
    return lanes.reshape(-1)[:count]


def _lower(text: str, normalize: Callable[[str], str]) -> str:
    """Composed and in lower case as the file's normalizer has it, but faster where Python's rules are the same."""
    if text.isascii():
        return text.lower()
    return normalize(text) if "\u03a3" in text else unicodedata.normalize("NFC", text).lower()


@lru_cache(maxsize=2)
def word_encoder(path: str) -> tuple[PieceEncoder, int]:
    """Encodes texts by the tokenizers library, for files that drop blanks and mark the ends of words; and its number of ids.

    The file's model does the merging; each distinct piece goes to it once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    model, normalizer, letters = tokenizer.model, tokenizer.normalizer, byte_characters()
    special = {t.content.encode(): i for i, t in tokenizer.get_added_tokens_decoder().items()}

    def encode(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids, length, data = [], [], data.tobytes()
        for a, b in zip(start.tolist(), end.tolist()):
            piece = data[a:b]
            if piece in special:
                found = [special[piece]]
            else:
                written = piece.decode() if piece.isascii() and piece.isalnum() else "".join([letters[x] for x in piece])
                found = [token.id for token in model.tokenize(written)]
            ids += found
            length.append(len(found))
        return np.array(ids, np.int32), np.array(length, np.int64)

    return (PieceEncoder(encode, [s.decode() for s in special], blanks=False, normalize=lambda text: _lower(text, normalizer.normalize_str)),
            1 + max(tokenizer.get_vocab().values()))


def write_packed(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode ``docs`` (doc_id, text) and write their ids, ``end_id`` after each, by ascending doc_id.

    The vocabulary of the tokenizer file gives the bits of an id.
    A null text is empty; documents without an id come first; repeated ids follow
    each other, ordered by text.  The tokenizer file must lower-case texts, drop blanks and
    cut out letters, single digits and other runs.
    """
    width = max(word_encoder(tokenizer)[1] - 1, end_id, 1).bit_length()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, block, before = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            lengths = np.array(batch["size"].to_numpy(zero_copy_only=False), np.int64)
            at = 0
            while at < len(batch):
                # About BLOCK_IDS characters, so fewer ids, in whole documents.
                to = at + max(1, int(np.searchsorted(np.cumsum(lengths[at:]), 2 * BLOCK_IDS, side="right")))
                part = batch.slice(at, to - at)
                ids, sizes = word_encoder(tokenizer)[0].encode_texts((t.as_py() or "" for t in part["text"]), len(part))
                ends = np.cumsum(sizes + 1)
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x], t) for x, t in (
                        (file, pa.int32()), (block, pa.int32()), (before, pa.int64()), (width, pa.int32()),
                        (len(ids), pa.int64()), (part["doc_id"].to_pylist(), pa.list_(pa.int64())),
                        (ends, pa.list_(pa.int64())), (pack(ids, width), pa.binary()))],
                    ["file", "block", "before", "width", "n_ids", "doc_ids", "ends", "data"])
                at, block, before = to, block + 1, before + len(ids)

    (docs.select(F.col("doc_id").cast("bigint"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .withColumn("size", F.coalesce(F.length("text"), F.lit(0)) + 1)
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_packed(spark: SparkSession, path: str) -> DataFrame:
    """Each stored document with the ids before it in the whole store, its number of ids and their CRC-32."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["data"], row["width"], row["n_ids"]).astype("<u4")
                ends = np.array(row["ends"], np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["file"]] * len(ends), pa.int32()), pa.array(row["before"] + starts),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(ends - starts),
                     pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())],
                    ["file", "before", "doc_id", "n_tokens", "ids_crc32"])

    stored = spark.read.schema(BLOCKS).parquet(path)
    # One row a file: as many as the writing job had tasks.
    files = (stored.groupBy("file").agg(F.sum("n_ids").alias("ids"))
             .select("file", (F.sum("ids").over(Window.orderBy("file")) - F.col("ids")).alias("files_before")))
    return (stored.mapInArrow(documents, DOCUMENTS).join(F.broadcast(files), "file")
            .select("doc_id", (F.col("files_before") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))


def packed_documents(spark: SparkSession, folder: str, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents of a folder of tables to a new store and read it back."""
    path = work_dir(spark, "packed-ids")
    write_packed(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer, end_id)
    return read_packed(spark, path)
