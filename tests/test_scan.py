"""The bucketed per-key scans equal a plain window over each key."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from billfold.operators.scan import carry_both_ways, carry_forward, previous_row, split_hot_buckets, split_hot_keys


def _rows(n=600, seed=7):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        # One hot key holds about a third of the rows.
        key = "hot" if rng.random() < 0.34 else f"k{rng.randint(0, 20)}"
        t = rng.randint(0, 5000)
        value = rng.choice([None, None, rng.randint(0, 99)])
        out.append((key, t, i, value))
    return out


def test_carry_forward_equals_window(spark):
    df = spark.createDataFrame(_rows(), "key STRING, t INT, seq INT, v INT") \
        .withColumn("bucket", F.floor(F.col("t") / 97))
    got = carry_forward(df, "key", "bucket", ["t", "seq"], ["v"], both=True)
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select(
        "key", "t", "seq",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("v__last"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        .alias("v__before"))
    cols = ["key", "t", "seq", "v__last", "v__before"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_previous_row_keeps_nulls_of_the_previous_row(spark):
    df = spark.createDataFrame(_rows(300, seed=3), "key STRING, t INT, seq INT, v INT") \
        .withColumn("bucket", F.floor(F.col("t") / 50))
    got = previous_row(df, "key", "bucket", ["t", "seq"], ["v", "seq"])
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select("key", "t", "seq", F.lag("v").over(w).alias("v__prev"),
                     F.lag("seq").over(w).alias("seq__prev"))
    cols = ["key", "t", "seq", "v__prev", "seq__prev"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_carry_both_ways_equals_window(spark):
    df = spark.createDataFrame(_rows(500, seed=11), "key STRING, t INT, seq INT, v INT") \
        .withColumn("bucket", F.floor(F.col("t") / 61))
    got = carry_both_ways(df, "key", "bucket", ["t", "seq"], ["v"])
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select(
        "key", "t", "seq",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("v__last"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
        .alias("v__next"))
    cols = ["key", "t", "seq", "v__last", "v__next"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_split_hot_buckets_keeps_scans_exact(spark):
    # Tiny group limit, so the hot key's buckets are cut into many slices.
    df = spark.createDataFrame(_rows(700, seed=5), "key STRING, t INT, seq INT, v INT") \
        .withColumn("at", F.timestamp_seconds(F.col("t") * 60))
    cut = split_hot_buckets(df, "key", "at", hours=24, max_rows=6)
    sizes = cut.groupBy("key", "bucket").count().agg(F.max("count")).first()[0]
    plain = split_hot_buckets(df, "key", "at", hours=24, max_rows=10**9)
    assert sizes < plain.groupBy("key", "bucket").count().agg(F.max("count")).first()[0]
    assert cut.count() == df.count()
    got = carry_both_ways(cut, "key", "bucket", ["t", "seq"], ["v"])
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select(
        "key", "t", "seq",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("v__last"),
        F.first("v", ignorenulls=True).over(w.rowsBetween(1, Window.unboundedFollowing))
        .alias("v__next"))
    cols = ["key", "t", "seq", "v__last", "v__next"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_split_hot_keys_cuts_only_hot_keys_and_keeps_scans_exact(spark):
    df = spark.createDataFrame(_rows(700, seed=5), "key STRING, t INT, seq INT, v INT") \
        .withColumn("at", F.timestamp_seconds(F.col("t") * 60))
    cut = split_hot_keys(df, "key", "at", hours=24, max_rows=60)
    buckets = {r.key: r.n for r in cut.groupBy("key").agg(F.countDistinct("bucket").alias("n")).collect()}
    assert buckets.pop("hot") > 3 and set(buckets.values()) == {1}
    got = carry_forward(cut, "key", "bucket", ["t", "seq"], ["v"], both=True)
    w = Window.partitionBy("key").orderBy("t", "seq")
    want = df.select(
        "key", "t", "seq",
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .alias("v__last"),
        F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
        .alias("v__before"))
    cols = ["key", "t", "seq", "v__last", "v__before"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())
