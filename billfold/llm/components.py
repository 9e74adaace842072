"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.session import work_dir


def components(edges: DataFrame) -> DataFrame:
    """For each node of ``edges`` (a, b), one node of its component, the same for all, as ``root``.

    Each round joins every node to the neighbour that comes first in an order drawn anew,
    and keeps the edges between the joined groups, until none is left.  So a chain shortens
    by about 40% a round, however its nodes are numbered.  Minima combine before the
    shuffle, so a node with very many edges is no burden.

    Each round's tables are written and read again.  A checkpoint would hand what Spark
    infers of the columns on to the next round, and with it a planning time that doubles.
    """
    spark, path, written = edges.sparkSession, work_dir(edges.sparkSession, "components"), count()

    def store(table: DataFrame) -> DataFrame:
        place = f"{path}/{next(written)}"
        table.write.parquet(place)
        return spark.read.schema(table.schema).parquet(place)

    def tidy(pairs: DataFrame) -> DataFrame:
        return store(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .where("a < b").distinct())

    left, roots, draw = tidy(edges), None, 0
    while not left.isEmpty():
        draw += 1

        def placed(node: str) -> Column:
            return F.struct(F.xxhash64(F.lit(draw), node).alias("place"), F.col(node).alias("node"))

        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = store(both.groupBy(F.col("a").alias("node")).agg(F.min(placed("b")).alias("first"))
                       .select("node", F.least(placed("node"), "first")["node"].alias("root")))
        if roots is None:
            roots = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = store(roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        a, b = (joined.select(F.col("node").alias(c), F.col("root").alias(f"root_{c}")) for c in "ab")
        left = tidy(left.join(a, "a").join(b, "b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if roots is None else roots
