"""Accounts that belong to one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import attr, is_live, norm
from billfold.operators.components import components
from billfold.sources import Tables


def duplicate_accounts(t: Tables) -> DataFrame:
    """Accounts linked by equal emails or provider customer ids, directly or through others.

    Each is linked to the lowest account id with the same value, never to all others, so an
    email that very many accounts share costs one row for each.
    """
    accounts = t.accounts.select(F.col("id").alias("userid"), "email", "attributes")
    emails = accounts.select("userid", F.lit("email").alias("kind"), norm("email").alias("value"))
    stored = accounts.select("userid", F.lit("customer").alias("kind"), attr("stripeCustomerId").alias("value"))
    billed = (t.subscriptions.select("userid", F.lit("customer").alias("kind"), F.col("stripe_customer_id").alias("value"))
              .join(accounts.select("userid"), "userid", "left_semi"))
    held = emails.unionAll(stored).unionAll(billed).where(F.trim("value") != "").distinct()
    lowest = held.groupBy("kind", "value").agg(F.min("userid").alias("lowest"), F.count("*").alias("n")).where("n > 1")
    found = components(held.join(lowest, ["kind", "value"]).select(F.col("userid").alias("a"), F.col("lowest").alias("b")))
    groups = found.groupBy("root").agg(F.min("node").alias("surviving_userid"), F.count("*").alias("group_size"))
    live = t.subscriptions.where(is_live("status")).groupBy("userid").agg(F.count("*").alias("live"))
    return (found.join(groups, "root").select(F.col("node").alias("userid"), "surviving_userid", "group_size")
            .join(live, "userid", "left")
            .select("userid", "surviving_userid", "group_size",
                    F.coalesce("live", F.lit(0).cast("bigint")).alias("live_subscriptions")))
