"""Building blocks shared by the reports: device counts, the plan dimension and
each user's first live subscription."""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import is_live, norm

# The plan dimension is a handful of rows; broadcast it only while it stays
# under this many rows, and let the planner choose otherwise.
PLAN_BROADCAST_MAX_ROWS = 10_000


# Verdicts of earlier size checks per checked frame, so a job that joins the same
# loaded dimension several times scans it once; a fresh load is checked again.
_FITS: "weakref.WeakKeyDictionary[DataFrame, dict[int, bool]]" = weakref.WeakKeyDictionary()


def fits(df: DataFrame, max_rows: int) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    verdicts = _FITS.setdefault(df, {})
    if max_rows not in verdicts:
        verdicts[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return verdicts[max_rows]


def broadcast_bounded(df: DataFrame, max_rows: int, bound: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast for ``df`` only after checking it has at most ``max_rows`` rows.

    ``bound`` is a frame with at least as many rows as ``df`` (the table it was
    filtered or grouped from); checking it instead lets derived frames share one
    check.  Beyond the bound the planner picks the join from its own statistics.
    """
    if fits(df if bound is None else bound, max_rows):
        return F.broadcast(df)
    return df


def broadcast_plans(df: DataFrame, plans: DataFrame) -> DataFrame:
    """Broadcast ``df``, a frame derived row for row or fewer from ``plans``,
    while the plans table stays small."""
    return broadcast_bounded(df, PLAN_BROADCAST_MAX_ROWS, bound=plans)


def plan_dim(plans: DataFrame) -> DataFrame:
    """Plans keyed by normalised plan id, ready to join on ``plan_key``."""
    dim = plans.select(
        norm("plan_id").alias("plan_key"),
        F.col("plan_id").alias("plan_plan_id"),
        F.col("name").alias("plan_name"),
        F.col("price").alias("plan_price"),
        F.col("device_limit").alias("plan_device_limit"),
        F.col("stripe_price_id").alias("plan_price_id"),
        F.col("id").alias("plan_row_id"),
    )
    return broadcast_plans(dim, plans)


def owned_counts(ownership: DataFrame, key: str = "userid", name: str = "owned") -> DataFrame:
    """Ownership rows per owner.  A partial aggregate runs before the shuffle, so an
    owner holding a large share of all devices does not land in one task."""
    return ownership.groupBy(F.col("ownerid").alias(key)).agg(F.count(F.lit(1)).alias(name))


def access_counts(access: DataFrame, key: str = "userid", name: str = "accessible") -> DataFrame:
    """Access rows per user, repeated pairs counted."""
    return access.groupBy(F.col("userid").alias(key)).agg(F.count(F.lit(1)).alias(name))


def first_live(subscriptions: DataFrame, cols: list[str]) -> DataFrame:
    """Each user's live subscription with the lowest id: ``userid``, ``sub_id`` and ``cols``.

    ``min_by`` is an ordinary aggregate, so it combines map-side and needs no
    window over a user's rows.
    """
    picked = F.min_by(F.struct(*[F.col(c) for c in ["id", *cols]]), F.col("id")).alias("first")
    return (subscriptions.filter(is_live("status"))
            .groupBy("userid").agg(picked)
            .select("userid", F.col("first.id").alias("sub_id"),
                    *[F.col(f"first.{c}").alias(c) for c in cols]))


def with_zero(df: DataFrame, *cols: str) -> DataFrame:
    """Replace NULL counts left by outer joins with 0."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in cols})
