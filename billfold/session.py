"""Spark session settings used by the jobs and their tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every billfold job relies on: UTC wall clock (timestamps are stored
# as UTC without a zone), ANSI arithmetic and adaptive execution for skewed keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "billfold",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with billfold's settings.

    ``master`` and ``shuffle_partitions`` are left to the cluster unless given.
    On a cluster, size ``spark.sql.shuffle.partitions`` for the largest shuffle
    (about its bytes / 128 MB); adaptive execution merges partitions that turn
    out small and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC, and let the last value of a repeated JSON key count.

    A supplied session may default to local time and to failing on repeated keys.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def limit_batches(spark: SparkSession, rows: int = 2000, size: str = "1m") -> None:
    """Send at most ``rows`` rows, and about ``size`` bytes, at a time to Python code of the session.

    Spark's own limits, 10,000 rows of any size, are made for short rows; of whole texts, each
    task would hold hundreds of megabytes inside and outside the JVM.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", size)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    return value or None


def materialize(df):
    """Compute ``df`` once for several consumers.

    With a checkpoint folder configured, the frame is checkpointed there, which
    also cuts its lineage so a lost executor does not replay the whole plan;
    otherwise it is persisted in memory and on disk, and lost blocks are
    recomputed from lineage.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def store(df, name: str):
    """Compute ``df`` once for consumers that each read some of its columns.

    Like :func:`materialize`, but a configured checkpoint folder gets the rows by column and
    compressed, a fraction of a checkpoint's size.
    """
    spark = df.sparkSession
    if not checkpoint_dir(spark):
        return materialize(df)
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's outputs and stream checkpoints.

    It lives under the shared checkpoint folder the cluster names
    (``spark.checkpoint.dir``).  Without one, a local session gets a temporary folder;
    on a cluster that is an error, as executors would each write to their own disk.
    """
    import tempfile
    import uuid

    base = checkpoint_dir(spark)
    if base:
        return f"{base.rstrip('/')}/billfold/{name}-{uuid.uuid4().hex[:12]}"
    master = spark.conf.get("spark.master")
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix=f"billfold-{name}-")
