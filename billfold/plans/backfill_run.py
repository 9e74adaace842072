"""The attribute migration as one job: subscriptions from attributes, then from
device limits, ownership, migrated history, then entitlement sync.

Each step sees the tables as the earlier steps left them, and every insert is
guarded by an anti join, so running the job again on its output adds nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.operators import backfill
from billfold.operators.tablecols import conform
from billfold.session import materialize
from billfold.sources import Tables

STEPS = ["backfill_from_attributes", "backfill_from_limits", "backfill_ownership",
         "backfill_history", "bulk_sync"]


@dataclass
class BackfillResult:
    tables: Tables
    rejected: DataFrame
    report: DataFrame


def run_backfill(t: Tables, as_of: str = AS_OF) -> BackfillResult:
    """Run the five migration steps; ``report`` has one row per step with the rows
    it inserted (steps 1 to 4) or the accounts whose limit or expiry changed (5)."""
    from_attrs, rejected = backfill.backfill_from_attributes_split(t, as_of)
    from_attrs = materialize(from_attrs)
    subs1 = backfill.append_subscriptions(t.subscriptions, from_attrs, as_of, "attributes")
    t1 = t.replace(subscriptions=subs1)
    from_limits = materialize(backfill.backfill_from_limits(t1, as_of))
    subs2 = backfill.append_subscriptions(subs1, from_limits, as_of, "limits")
    t2 = t1.replace(subscriptions=materialize(subs2))
    owners = materialize(backfill.backfill_ownership(t2, as_of))
    t3 = t2.replace(device_ownership=t2.device_ownership.unionByName(
        conform(owners, "device_ownership")))
    migrated = materialize(backfill.backfill_history(t3, as_of))
    t4 = t3.replace(subscription_history=backfill.append_history(
        t3.subscription_history, migrated.drop("has_stripe_data"), "migrated"))
    synced = materialize(backfill.bulk_sync(t4))
    changed = (synced.alias("n").join(t4.accounts.alias("o"), "id")
               .filter(~F.col("n.devicelimit").eqNullSafe(F.col("o.devicelimit"))
                       | ~F.col("n.expirationtime").eqNullSafe(F.col("o.expirationtime"))))
    t5 = t4.replace(accounts=synced)

    def step(i: int, df: DataFrame) -> DataFrame:
        return df.agg(F.lit(i).alias("step"), F.lit(STEPS[i - 1]).alias("name"),
                      F.count(F.lit(1)).alias("rows"))

    report = (step(1, from_attrs).unionByName(step(2, from_limits))
              .unionByName(step(3, owners)).unionByName(step(4, migrated))
              .unionByName(step(5, changed)))
    return BackfillResult(tables=t5, rejected=rejected, report=report)
