"""What became of checkout requests: paid, completed, tried again or abandoned."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import norm
from billfold.operators import events
from billfold.operators.requests import validate_checkout_requests_split
from billfold.operators.scan import carry_both_ways, split_hot_buckets
from billfold.session import materialize
from billfold.sources import Tables


def checkout_conversion(t: Tables, bucket_hours: int = 24 * 7) -> DataFrame:
    """Each accepted checkout request with its first completed session and the first payment after it.

    A session belongs to the last request of its email before it.  One scan by email finds that
    request, and for each request whether another follows; one by subscription finds the payment.
    """
    rejected = validate_checkout_requests_split(t)[1].select("request_id")
    requests = (t.checkout_requests.where("kind = 'checkout'").join(rejected, "request_id", "left_anti")
                .select(norm("email").alias("email"), F.col("received_at").alias("at"), F.lit(0).alias("kind"), "request_id", "plan_id",
                        F.col("request_id").alias("request")))
    told = materialize(events.events(t).where(F.col("event_type").isin(events.CHECKOUT, events.PAY_SUCCEEDED))
                       .select("event_type", "event_id", "object_id", "created", "subscription", norm("customer_email").alias("email")))
    sessions = (told.where((F.col("event_type") == events.CHECKOUT) & F.col("email").isNotNull())
                .select("email", F.col("created").alias("at"), F.lit(1).alias("kind"), "event_id", "object_id", "subscription"))
    rows = materialize(carry_both_ways(
        split_hot_buckets(requests.unionByName(sessions, allowMissingColumns=True), "email", "at", bucket_hours),
        "email", "bucket", ["at", "kind", "request_id", "event_id"], ["request"]))
    completed = (rows.where("kind = 1 AND request__last IS NOT NULL").groupBy(F.col("request__last").alias("request_id"))
                 .agg(F.min(F.struct("at", "event_id", "object_id", "subscription")).alias("session")))
    asked = rows.where("kind = 0").select("request_id", "plan_id", F.col("at").alias("received_at"), F.col("request__next").isNotNull().alias("again")
                                          ).join(completed, "request_id", "left")

    # A payment sorts after a request of the same time, so it can be that request's.
    marks = (asked.where("session.subscription IS NOT NULL")
             .select("session.subscription", F.col("received_at").alias("at"), F.lit(0).alias("kind"), "request_id"))
    payments = (told.where((F.col("event_type") == events.PAY_SUCCEEDED) & F.col("subscription").isNotNull())
                .select("subscription", F.col("created").alias("at"), F.lit(1).alias("kind"), F.col("created").alias("paid")).distinct())
    paid = (carry_both_ways(split_hot_buckets(marks.unionByName(payments, allowMissingColumns=True), "subscription", "at", bucket_hours),
                            "subscription", "bucket", ["at", "kind", "request_id"], ["paid"])
            .where("kind = 0").select("request_id", F.col("paid__next").alias("paid_at")))
    outcome = (F.when(F.col("paid_at").isNotNull(), "paid").when(F.col("session").isNotNull(), "completed")
               .when(F.col("again"), "retried").otherwise("abandoned"))
    return asked.join(paid, "request_id", "left").select(
        "request_id", "plan_id", "received_at", outcome.alias("outcome"), F.col("session.object_id").alias("session_id"),
        F.col("session.at").alias("completed_at"), "paid_at")
