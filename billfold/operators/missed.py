"""Changes at the payment provider that no received event told of.

Polls of a subscription and the events about it are scanned together in order of time.
The scan carries the poll and the event before each poll; if the poll shows a change and
that event is no later than the poll before, an event was lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.operators import events
from billfold.operators.scan import carry_forward, split_hot_buckets
from billfold.sources import Tables

SUBSCRIPTION_EVENTS = (events.SUB_CREATED, events.SUB_UPDATED, events.SUB_DELETED)


def missed_events(t: Tables, bucket_hours: int = 24 * 28) -> DataFrame:
    """Polls that differ from the one before although no event lies between the two.

    Of several polls at one time the smallest counts; repeated rows change nothing.
    """
    price = F.try_element_at("items", F.lit(1))["price_id"]
    poll = F.struct("status", "current_period_end", price.alias("price"), F.col("cancel_at_period_end").alias("cancel_flag"),
                    F.col("observed_at").alias("seen_at"))
    polls = (t.subscription_snapshots.groupBy(F.col("id").alias("subscription"), F.col("observed_at").alias("at"))
             .agg(F.min(poll).alias("poll")).withColumns({"kind": F.lit(1), "event_at": F.lit(None).cast("timestamp_ntz")}))
    told = F.col("event_type").isin(*SUBSCRIPTION_EVENTS)
    known = (events.events(t).where(told).select(F.col("object_id").alias("subscription"), F.col("created").alias("at"))
             .unionAll(t.stripe_events.where(told).select("stripe_subscription_id", "created_at"))
             .where("subscription IS NOT NULL AND at IS NOT NULL").distinct()
             .withColumns({"kind": F.lit(0), "event_at": F.col("at"), "poll": F.lit(None).cast(polls.schema["poll"].dataType)}))
    # An event sorts before a poll of the same time, so it explains what that poll shows.
    rows = carry_forward(split_hot_buckets(polls.unionByName(known), "subscription", "at", bucket_hours),
                         "subscription", "bucket", ["at", "kind"], ["poll", "event_at"], both=True)
    new, old = F.col("poll"), F.col("poll__before")
    changes = F.array_compact(F.array(*(F.when(~new[c].eqNullSafe(old[c]), F.lit(c)) for c in ("status", "price", "cancel_flag"))))
    silent = F.coalesce(F.col("event_at__last") <= old["seen_at"], F.lit(True))
    return (rows.where((F.col("kind") == 1) & old.isNotNull() & silent)
            .select("subscription", F.col("at").alias("observed_at"), old["seen_at"].alias("previous_at"), changes.alias("changes"),
                    old["status"].alias("old_status"), new["status"].alias("new_status"))
            .where(F.size("changes") > 0))
