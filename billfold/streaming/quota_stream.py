"""The request-quota audit over the access log read as a stream.

Each quota is one streaming aggregation over epoch-aligned event-time windows
with a ten-minute watermark, written in append mode, so every window is emitted
once, after it is complete, to an exactly-once file sink.  State and progress
live in the checkpoint folder, so a restarted query resumes where it stopped.

A window is complete when a row ten minutes past its end has come.  The last windows
of the log stay open, as more of their rows may follow; whoever reads the results gets
them as the stored log has them so far.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators.requests import QUOTAS, quota_of, request_quota_audit
from billfold.sources import Tables
from billfold.sources.schemas import schema

LATENESS = "10 minutes"
# Files of the log, or folders of files as Spark writes them.
LOG_FILES = "request_log*.parquet"
RESULT = ("quota STRING, ip STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
          "requests BIGINT, max_allowed INT")


def quota_query(stream: DataFrame, name: str, seconds: int, limit: int) -> DataFrame:
    """Windows over ``limit`` for one quota, as an append-mode streaming frame."""
    # Counting by condition keeps the rows of other quotas below the watermark: they
    # tell the time as well.
    rows = stream.select("ip", F.col("ts").cast("timestamp").alias("t"),
                         F.coalesce(quota_of(F.col("method"), F.col("path"), F.col("status")) == name, F.lit(False)).alias("counts"))
    counts = (rows.withWatermark("t", LATENESS).groupBy("ip", F.window("t", f"{seconds} seconds").alias("w"))
              .agg(F.count_if("counts").alias("requests")))
    return (counts.filter(F.col("requests") > F.lit(limit))
            .select(F.lit(name).alias("quota"), "ip",
                    F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "requests",
                    F.lit(limit).cast("int").alias("max_allowed")))


def start_quota_streams(spark: SparkSession, log_folder: str, work: str,
                        quotas=QUOTAS, trigger: dict | None = None):
    """Start one append-mode query per quota; results land in ``work/out/<quota>``."""
    stream = spark.readStream.schema(schema("request_log")).parquet(os.path.join(log_folder, LOG_FILES))
    return [quota_query(stream, name, seconds, limit).writeStream.outputMode("append")
            .format("parquet").option("path", os.path.join(work, "out", name))
            .option("checkpointLocation", os.path.join(work, "checkpoints", name))
            .trigger(**(trigger or {"availableNow": True})).start()
            for name, seconds, limit in quotas]


def read_results(spark: SparkSession, log_folder: str, work: str, quotas=QUOTAS) -> DataFrame:
    """Every emitted window, and those still open with the requests that the log holds so far."""
    emitted = spark.createDataFrame([], RESULT)
    for name, _, _ in quotas:
        emitted = emitted.unionByName(spark.read.schema(RESULT).parquet(os.path.join(work, "out", name)))
    log = spark.read.schema(schema("request_log")).parquet(os.path.join(log_folder, LOG_FILES))
    newest = log.agg(F.max("ts")).first()[0]
    if newest is None:
        return emitted
    # Windows that ended before the longest one could still be open were all emitted.
    since = newest - timedelta(minutes=10, seconds=2 * max(seconds for _, seconds, _ in quotas))
    late = request_quota_audit(Tables(spark, None, request_log=log.where(F.col("ts") >= F.lit(since))), quotas)
    still_open = late.where(F.col("window_end") > F.lit(newest - timedelta(minutes=10)))
    return emitted.unionByName(still_open.join(emitted, ["quota", "ip", "window_start"], "left_anti"))


def run_to_end(spark: SparkSession, log_folder: str, work: str, quotas=QUOTAS) -> DataFrame:
    """Process the log as far as it goes and return every window over its quota.

    Running it again on the same ``work`` folder resumes from the checkpoints, counts
    the rows that came since and emits nothing twice.
    """
    for query in start_quota_streams(spark, log_folder, work, quotas):
        query.awaitTermination()
    return read_results(spark, log_folder, work, quotas)
