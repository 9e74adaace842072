"""Revenue by the month in which it is earned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.operators import events
from billfold.operators.lifetimes import month_name, month_of
from billfold.sources import Tables


def paid_invoices(t: Tables) -> DataFrame:
    """Each paid invoice once, by its earliest event in deliveries or ledger: invoice, at, cents."""
    landed = (events.events(t).where(F.col("event_type") == events.PAY_SUCCEEDED)
              .select(F.col("object_id").alias("invoice"), F.col("created").alias("at"), "event_id", F.col("amount_paid").alias("cents")))
    payload = F.from_json("payload", "id STRING, amount_paid BIGINT")
    stored = (t.stripe_events.where(F.col("event_type") == events.PAY_SUCCEEDED)
              .select(payload["id"], "created_at", "stripe_event_id", payload["amount_paid"]))
    return (landed.unionAll(stored).where("invoice IS NOT NULL AND at IS NOT NULL AND cents > 0")
            .groupBy("invoice").agg(F.min(F.struct("at", "event_id", "cents")).alias("e")).select("invoice", "e.at", "e.cents"))


def revenue_recognition(t: Tables) -> DataFrame:
    """Revenue billed, earned and still deferred for each calendar month, quiet months included.

    An invoice pays for the dates from its own up to the same day of the next month.  Its first
    calendar month earns the share of its dates, rounded down to cents, the next one the rest.
    """
    day = F.to_date("at")
    served = paid_invoices(t).select("cents", month_of(day).alias("month"), (F.datediff(F.last_day(day), day) + 1).alias("first_days"),
                                     F.datediff(F.add_months(day, 1), day).alias("days"))
    served = served.withColumn("first", F.expr("cents * first_days DIV days"))
    none = F.lit(0).cast("bigint")
    parts = F.array(F.struct("month", F.lit(1).alias("invoices"), F.col("cents").alias("billed"), F.col("first").alias("earned")),
                    F.struct((F.col("month") + 1).alias("month"), F.lit(0).alias("invoices"), none.alias("billed"),
                             (F.col("cents") - F.col("first")).alias("earned")))
    sums = (served.select(F.explode(parts).alias("p")).select("p.*").where("billed > 0 OR earned > 0")
            .groupBy("month").agg(*(F.sum(c).alias(c) for c in ("invoices", "billed", "earned"))))
    # From here on there is one row for each calendar month.
    calendar = (sums.agg(F.min("month").alias("first"), F.max("month").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("month")))
    invoices, billed, earned = (F.coalesce(c, none) for c in ("invoices", "billed", "earned"))
    return calendar.join(sums, "month", "left").select(
        month_name(F.col("month")).alias("month"), invoices.alias("invoices"), billed.alias("billed_cents"), earned.alias("earned_cents"),
        F.sum(billed - earned).over(Window.orderBy("month")).alias("deferred_cents"))
