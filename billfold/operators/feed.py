"""Account changes that the billing events demand, for the device-tracking server.

Every applied event writes some fields of its account; for each field the write of the
latest event wins.  Only values that differ from the account's present ones are fed on,
so a feed that was applied demands nothing a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import attr
from billfold.operators.events import field_writes, routed_frame
from billfold.sources import Tables

COLUMNS = ("devicelimit", "disabled")


def account_writes(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """One row for each field that an applied event writes to an existing account, values as text."""
    routed = routed_frame(t) if routed is None else routed
    writes = F.array(*(F.struct(F.lit(field).alias("field"), value.cast("string").alias("value"))
                       for field, value in field_writes().items()))
    return (routed.where((F.col("outcome") == "applied") & F.col("resolved_userid").isNotNull())
            .select(F.col("resolved_userid").alias("userid"), "event_id", "created", "last_received_at",
                    F.explode(writes).alias("write"))
            .select("userid", "event_id", "created", "last_received_at", "write.*").where("value IS NOT NULL"))


def account_change_feed(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """The account fields whose latest written value differs from the present one."""
    last = account_writes(t, routed).groupBy("userid", "field").agg(
        F.max_by(F.struct("value", "event_id", "created"), F.struct("created", "event_id")).alias("last"))
    field, old = F.col("field"), F.lit(None).cast("string")
    for name in field_writes():
        old = F.when(field == name, F.col(name).cast("string") if name in COLUMNS else attr(name)).otherwise(old)
    accounts = t.accounts.select(F.col("id").alias("userid"), *COLUMNS, "attributes")
    return (last.join(accounts, "userid")
            .select("userid", "field", old.alias("old_value"), F.col("last.value").alias("new_value"),
                    F.col("last.event_id").alias("event_id"), F.col("last.created").alias("changed_at"))
            .where(~F.col("old_value").eqNullSafe(F.col("new_value"))))


def arrival_order_drift(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Account fields that end differently if events apply as they arrive instead of as they happened.

    On arrival every redelivery repeats its event's writes, so an event counts at its last one.
    """
    write, happened = F.struct("value", "event_id"), F.struct("created", "event_id")
    ends = account_writes(t, routed).groupBy("userid", "field").agg(
        F.max_by(write, happened).alias("by_event"),
        F.max_by(write, F.struct("last_received_at", "created", "event_id")).alias("by_arrival"))
    return (ends.where(F.col("by_event.value") != F.col("by_arrival.value"))
            .select("userid", "field", F.col("by_event.value").alias("event_order_value"),
                    F.col("by_arrival.value").alias("arrival_order_value"),
                    F.col("by_event.event_id").alias("event_order_event"),
                    F.col("by_arrival.event_id").alias("arrival_order_event")))
