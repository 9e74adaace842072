"""Ordered scans per key that stay parallel when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(t)`` sends every row of a key to one
task.  Here rows are split into (key, bucket) groups, where the bucket is a
coarse time slice, cut finer where one group would hold too many rows.  The
window runs inside each group, and the value carried in from earlier buckets
comes from one summary row per (key, bucket), so only that small summary table
is scanned per key.

Both scans below are exact: the result equals the single-window version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A (key, time bucket) group with more rows than this is cut into equal time slices.
HOT_GROUP_ROWS = 1_000_000
# Slices per bucket never exceed this, so a slice id fits beside its bucket id.
MAX_SLICES = 4096
# The bucket of keys that are not cut at all.
WHOLE_KEY = -(1 << 62)


def split_hot_buckets(df: DataFrame, key: str, at: str, hours: int,
                      max_rows: int = HOT_GROUP_ROWS, name: str = "bucket") -> DataFrame:
    """Add ``name``: a scan bucket of ``at`` per ``key`` that no group outgrows.

    Rows fall in ``hours``-wide time buckets; a (key, bucket) holding more than
    ``max_rows`` rows is cut into ``ceil(rows / max_rows)`` equal time slices (at
    most ``MAX_SLICES``).  The result still never decreases along ``at`` within a
    key, as the scans require.  The list of hot groups is small by construction
    (at most ``total rows / max_rows``) and is joined without a hint, so adaptive
    execution broadcasts it once its real size is known.
    """
    width = 3600 * int(hours) * 1_000_000
    micros = F.unix_micros(F.col(at).cast("timestamp"))
    base = df.withColumn("__coarse", F.floor(micros / F.lit(width)).cast("bigint"))
    hot = (base.groupBy(key, "__coarse").agg(F.count(F.lit(1)).alias("__n"))
           .filter(F.col("__n") > F.lit(max_rows))
           .select(key, "__coarse", F.least(F.ceil(F.col("__n") / F.lit(max_rows)),
                                            F.lit(MAX_SLICES)).cast("bigint").alias("__parts")))
    rows = base.join(hot, [key, "__coarse"], "left")
    offset = micros - F.col("__coarse") * F.lit(width)
    piece = F.coalesce(F.floor(offset * F.col("__parts") / F.lit(width)).cast("bigint"),
                       F.lit(0).cast("bigint"))
    return (rows.withColumn(name, F.col("__coarse") * F.lit(MAX_SLICES) + piece)
            .drop("__coarse", "__parts"))


def split_hot_keys(df: DataFrame, key: str, at: str, hours: int,
                   max_rows: int = HOT_GROUP_ROWS, name: str = "bucket") -> DataFrame:
    """Like :func:`split_hot_buckets`, but a key of at most ``max_rows`` rows is one bucket.

    Such keys need no summary rows, so a scan over many small keys moves little beside its
    rows.  ``df`` is read twice more for counts.  Both lists of what is hot have at most
    ``total rows / max_rows`` rows and are broadcast, so ``df`` itself is not shuffled.
    """
    width = 3600 * int(hours) * 1_000_000
    micros = F.unix_micros(F.col(at).cast("timestamp"))
    base = df.withColumn("__coarse", F.floor(micros / F.lit(width)).cast("bigint"))
    sizes = base.groupBy(key, "__coarse").agg(F.count(F.lit(1)).alias("__n"))
    hot = (sizes.groupBy(key).agg(F.sum("__n").alias("__all")).filter(F.col("__all") > F.lit(max_rows))
           .select(key, F.lit(True).alias("__hot")))
    cut = (sizes.filter(F.col("__n") > F.lit(max_rows))
           .select(key, "__coarse", F.least(F.ceil(F.col("__n") / F.lit(max_rows)),
                                            F.lit(MAX_SLICES)).cast("bigint").alias("__parts")))
    rows = base.join(F.broadcast(hot), key, "left").join(F.broadcast(cut), [key, "__coarse"], "left")
    offset = micros - F.col("__coarse") * F.lit(width)
    piece = F.coalesce(F.floor(offset * F.col("__parts") / F.lit(width)).cast("bigint"),
                       F.lit(0).cast("bigint"))
    return (rows.withColumn(name, F.when(F.col("__hot"), F.col("__coarse") * F.lit(MAX_SLICES) + piece)
                            .otherwise(F.lit(WHOLE_KEY)))
            .drop("__coarse", "__parts", "__hot"))


def _order_struct(order_cols: list[str]) -> Column:
    return F.struct(*[F.col(c) for c in order_cols])


def carry_forward(df: DataFrame, key: str, bucket: str, order_cols: list[str],
                  value_cols: list[str], include_current: bool = True,
                  both: bool = False) -> DataFrame:
    """For each row, the last non-NULL value of each ``value_cols`` column at or before
    it (``<col>__last``), per ``key`` in ``order_cols`` order.  With
    ``include_current`` false the row itself is left out; with ``both`` the
    result also has ``<col>__before``, the value strictly before the row.

    ``bucket`` must not decrease along ``order_cols`` within a key (a time slice
    of the leading order column does this), and ``order_cols`` must order a
    key's rows without ties.
    """
    order = _order_struct(order_cols)
    # Last non-NULL value of each column within each (key, bucket) group; nothing is
    # carried into a key's only bucket.
    summary = df.filter(~F.col(bucket).eqNullSafe(F.lit(WHOLE_KEY))).groupBy(key, bucket).agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"{c}__b")
        for c in value_cols])
    # The value carried into each bucket: the last non-NULL value of earlier buckets.
    earlier = Window.partitionBy(key).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.select(key, bucket, *[
        F.last(F.col(f"{c}__b"), ignorenulls=True).over(earlier).alias(f"{c}__in")
        for c in value_cols])
    inside = Window.partitionBy(key, bucket).orderBy(*order_cols)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    out = df.join(carried, [key, bucket], "left")
    cols = {}
    for c in value_cols:
        carried_in = F.col(f"{c}__in")
        before = F.coalesce(F.last(F.col(c), ignorenulls=True).over(prior), carried_in)
        at = F.coalesce(F.last(F.col(c), ignorenulls=True).over(upto), carried_in)
        cols[f"{c}__last"] = at if include_current else before
        if both:
            cols[f"{c}__before"] = before
    out = out.withColumns(cols)
    return out.drop(*[f"{c}__in" for c in value_cols])


def carry_both_ways(df: DataFrame, key: str, bucket: str, order_cols: list[str],
                    value_cols: list[str]) -> DataFrame:
    """For each row, the last non-NULL value of each ``value_cols`` column at or before
    it (``<col>__last``) and the first non-NULL value strictly after it
    (``<col>__next``), per ``key`` in ``order_cols`` order.

    One pass serves both directions: a single summary row per (key, bucket) holds
    each group's first and last value, and one window over the summaries and one
    inside each group give both carries.  ``bucket`` and ``order_cols`` follow the
    rules of :func:`carry_forward`.
    """
    order = _order_struct(order_cols)
    summary = df.groupBy(key, bucket).agg(*[
        agg(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"{c}__{tag}")
        for c in value_cols for agg, tag in ((F.max_by, "b"), (F.min_by, "f"))])
    by_bucket = Window.partitionBy(key).orderBy(bucket)
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    later = by_bucket.rowsBetween(1, Window.unboundedFollowing)
    carried = summary.select(key, bucket, *[
        col for c in value_cols for col in (
            F.last(F.col(f"{c}__b"), ignorenulls=True).over(earlier).alias(f"{c}__in"),
            F.first(F.col(f"{c}__f"), ignorenulls=True).over(later).alias(f"{c}__out"))])
    inside = Window.partitionBy(key, bucket).orderBy(*order_cols)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = inside.rowsBetween(1, Window.unboundedFollowing)
    out = df.join(carried, [key, bucket], "left")
    cols = {}
    for c in value_cols:
        cols[f"{c}__last"] = F.coalesce(F.last(F.col(c), ignorenulls=True).over(upto),
                                        F.col(f"{c}__in"))
        cols[f"{c}__next"] = F.coalesce(F.first(F.col(c), ignorenulls=True).over(after),
                                        F.col(f"{c}__out"))
    return out.withColumns(cols).drop(*[f"{c}__{tag}" for c in value_cols
                                        for tag in ("in", "out")])


def previous_row(df: DataFrame, key: str, bucket: str, order_cols: list[str],
                 value_cols: list[str]) -> DataFrame:
    """For each row, the ``value_cols`` of the row just before it per ``key`` in
    ``order_cols`` order (NULL for the first).  Adds ``<col>__prev`` columns.

    Values are taken from the previous row as a whole, so a NULL in that row
    stays NULL rather than reaching further back.
    """
    packed = df.withColumn("__row", F.struct(*[F.col(c) for c in value_cols]))
    out = carry_forward(packed, key, bucket, order_cols, ["__row"], include_current=False)
    return out.withColumns({f"{c}__prev": F.col("__row__last")[c] for c in value_cols}) \
        .drop("__row", "__row__last")
