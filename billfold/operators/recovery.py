"""Runs of failed payments, followed until the subscription is paid, deleted or still open.

The first failed invoice opens an episode and later failures join it; the next paid
invoice or the deletion of the subscription closes it.  So every failure belongs to the
first closing event after it, which one scan per subscription finds in time buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import calendar_days, ts
from billfold.operators import events
from billfold.operators.scan import carry_both_ways, split_hot_buckets
from billfold.sources import Tables

OUTCOMES = {events.PAY_SUCCEEDED: "recovered", events.SUB_DELETED: "lost"}


def payment_recovery(t: Tables, as_of: str = "2025-01-01 00:00:00", bucket_hours: int = 24 * 7) -> DataFrame:
    """One row per episode of failed payments, with its attempts, outcome and the amount at stake.

    Events without a subscription are left out.  The amount adds up the last failure of each invoice.
    """
    kind = F.col("event_type")
    subscription = F.when(kind == events.SUB_DELETED, F.col("object_id")).otherwise(F.col("subscription"))
    outcome = F.when(kind == events.PAY_SUCCEEDED, OUTCOMES[events.PAY_SUCCEEDED]).when(
        kind == events.SUB_DELETED, OUTCOMES[events.SUB_DELETED])
    told = (events.events(t).where(kind.isin(events.PAY_FAILED, *OUTCOMES))
            .select(subscription.alias("subscription"), "created", "event_id", F.col("object_id").alias("invoice"), "amount_due",
                    F.when(outcome.isNotNull(), F.struct("created", "event_id", outcome.alias("outcome"))).alias("close"))
            .where("subscription IS NOT NULL"))
    scanned = carry_both_ways(split_hot_buckets(told, "subscription", "created", bucket_hours),
                              "subscription", "bucket", ["created", "event_id"], ["close"])
    order = F.struct("created", "event_id")
    invoices = (scanned.where("close IS NULL").groupBy("subscription", F.col("close__next").alias("close"), "invoice")
                .agg(F.min(order).alias("first"), F.count("*").alias("attempts"),
                     F.max_by(F.coalesce("amount_due", F.lit(0)), order).alias("due")))
    episodes = invoices.groupBy("subscription", "close").agg(
        F.min("first").alias("first"), F.sum("attempts").alias("failed_attempts"), F.sum("due").alias("amount_due_cents"))
    closed_at = F.col("close.created")
    return episodes.select(
        F.col("first.event_id").alias("first_event_id"), "subscription", F.col("first.created").alias("first_failed_at"),
        "failed_attempts", "amount_due_cents", F.coalesce("close.outcome", F.lit("open")).alias("outcome"),
        closed_at.alias("closed_at"),
        calendar_days(F.col("first.created"), F.coalesce(closed_at, ts(as_of))).alias("days_open"))
