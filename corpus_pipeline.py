"""Prepare the documents of a folder of tables for language-model training.

Each stage takes the documents that the one before it kept, and its result is stored
before the next begins, so a lost executor costs a stage's tasks, not the run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.llm import bpe, decontamination, near_copies, ordinal, secrets
from billfold.session import limit_batches, work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier, fitted on the folder's labels, rejects."""
    limit_batches(spark)
    ratings = ordinal.ratings_from_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    return ordinal.rate(docs, ordinal.fit(docs, ratings)).where("kept").select(docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies keep one row, with the smallest id.

    Documents without words all stay.
    """
    limit_batches(spark)
    return near_copies.drop_near_copies(docs)


def cut_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of the texts; a document of which no word is left goes."""
    limit_batches(spark)
    found = decontamination.find_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    hit = F.col("found.n_hit") > 0
    return (found.where(~hit | (F.col("found.n_hit") < F.col("found.n_words")))
            .withColumn("text", decontamination.cut(F.col("text"), F.col("found.spans")))
            .withColumn("n_chars", F.when(hit, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
            .select(docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    return (secrets.mask_secrets(docs)
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document, and whether they decode to its text again."""
    limit_batches(spark)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = docs.select("doc_id", "text", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return coded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"),
                        (bpe.decode(F.col("ids"), tokenizer) == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", cut_benchmark),
    ("secret scans", mask_secrets),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; gives the ids of those that are left."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
