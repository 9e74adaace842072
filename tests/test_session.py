from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from billfold.session import limit_batches, work_dir


def session(**conf):
    """The parts of a session that name its folders, with made-up settings."""
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key.replace(".", "_"), default)),
                           sparkContext=SimpleNamespace(getCheckpointDir=lambda: None))


def test_a_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(session(spark_master="spark://host:7077"), "job")
    assert work_dir(session(spark_master="yarn", spark_checkpoint_dir="hdfs://store/work/"), "job").startswith("hdfs://store/work/billfold/job-")


def test_long_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("bigint")
    def sent_together(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    limits = [f"spark.sql.execution.arrow.max{what}PerBatch" for what in ("Records", "Bytes")]
    before = [spark.conf.get(key) for key in limits]
    try:
        limit_batches(spark)
        texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("a"), 50_000).alias("text"))
        assert texts.select(sent_together("text").alias("size")).agg(F.max("size")).first()[0] < 1_500_000
    finally:
        for key, value in zip(limits, before):
            spark.conf.set(key, value)
