"""Revenue, plan and churn analytics over live subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.functions import calendar_days, is_active, is_live, norm, ts
from billfold.operators.common import owned_counts, plan_dim, with_zero
from billfold.sources import Tables

MONEY = "decimal(20,2)"


def subscription_analytics(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Per plan: live subscriptions, revenue, mean age, pending cancellations, mean
    owned devices and subscribers at the plan's limit.

    ``monthly_revenue`` sums the price over the plan left-joined to its
    subscriptions, so an empty plan still shows its price once; the corrected
    figure, price times subscribers, is ``billed_revenue``.
    """
    now = ts(as_of)
    plans = plan_dim(t.plans)
    live = (t.subscriptions.filter(is_live("status"))
            .select(norm("plan_id").alias("plan_key"), "userid", "start_date",
                    "cancel_at_period_end")
            .join(owned_counts(t.device_ownership), "userid", "left"))
    live = with_zero(live, "owned")
    per_plan = (live.join(plans.select("plan_key", "plan_device_limit"), "plan_key", "inner")
                .groupBy("plan_key").agg(
                    F.count(F.lit(1)).alias("active_subscriptions"),
                    F.avg(calendar_days(F.col("start_date"), now)).alias("age"),
                    F.count_if(F.col("cancel_at_period_end")).alias("pending_cancellations"),
                    F.avg("owned").alias("devices"),
                    F.count_if(F.col("owned") >= F.col("plan_device_limit")).alias("users_at_limit")))
    rows = plans.join(per_plan, "plan_key", "left")
    rows = with_zero(rows, "active_subscriptions", "pending_cancellations", "users_at_limit")
    count = F.col("active_subscriptions")
    price = F.col("plan_price")
    billed = (price * count).cast(MONEY)
    return rows.select(
        F.col("plan_plan_id").alias("plan_id"), "plan_name", price.alias("price"),
        "active_subscriptions",
        F.when(count == 0, price).otherwise(price * count).cast(MONEY).alias("monthly_revenue"),
        billed.alias("billed_revenue"),
        F.round(F.col("age"), 4).cast("double").alias("avg_subscription_age_days"),
        "pending_cancellations",
        F.round(F.coalesce(F.col("devices"), F.lit(0.0)), 4).cast("double")
        .alias("avg_devices_per_user"),
        "users_at_limit")


SUBSCRIPTION_ANALYTICS_SQL = """
WITH owned AS (SELECT ownerid, count(*) AS n FROM device_ownership GROUP BY ownerid),
live AS (SELECT s.*, lower(trim(s.plan_id)) AS plan_key, coalesce(o.n, 0) AS owned
         FROM subscriptions s LEFT JOIN owned o ON o.ownerid = s.userid
         WHERE lower(trim(s.status)) IN ('active','trialing'))
SELECT p.plan_id, p.name AS plan_name, p.price, count(l.userid) AS active_subscriptions,
       CAST(CASE WHEN count(l.userid) = 0 THEN p.price ELSE p.price * count(l.userid) END
            AS DECIMAL(20,2)) AS monthly_revenue,
       CAST(p.price * count(l.userid) AS DECIMAL(20,2)) AS billed_revenue,
       round(avg(date_diff('day', CAST(l.start_date AS DATE), DATE '2025-01-01')), 4)
         AS avg_subscription_age_days,
       count(*) FILTER (WHERE l.cancel_at_period_end) AS pending_cancellations,
       round(coalesce(avg(l.owned), 0), 4) AS avg_devices_per_user,
       count(*) FILTER (WHERE l.owned >= p.device_limit) AS users_at_limit
FROM plans p LEFT JOIN live l ON l.plan_key = lower(trim(p.plan_id))
GROUP BY p.plan_id, p.name, p.price, p.device_limit
"""


def revenue_totals(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Grand totals of the plan analytics; the mean price is over plans, unweighted."""
    return subscription_analytics(t, as_of).agg(
        F.sum("monthly_revenue").cast(MONEY).alias("total_monthly_revenue"),
        F.sum("billed_revenue").cast(MONEY).alias("total_billed_revenue"),
        F.sum("active_subscriptions").cast("bigint").alias("total_subscriptions"),
        F.round(F.avg("price"), 6).cast("double").alias("avg_price"))


REVENUE_TOTALS_SQL = f"""
SELECT CAST(sum(monthly_revenue) AS DECIMAL(20,2)) AS total_monthly_revenue,
       CAST(sum(billed_revenue) AS DECIMAL(20,2)) AS total_billed_revenue,
       CAST(sum(active_subscriptions) AS BIGINT) AS total_subscriptions,
       round(avg(price), 6) AS avg_price
FROM ({SUBSCRIPTION_ANALYTICS_SQL}) a
"""


def monthly_trend(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """History rows per calendar month over the six months before ``as_of``."""
    since = ts(as_of) - F.expr("INTERVAL 6 MONTHS")
    kind = F.col("event_type")
    return (t.subscription_history.filter(F.col("created_at") >= since)
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_subscriptions"),
                 F.count_if(kind == "subscription_canceled").alias("cancellations"),
                 F.count_if(kind == "subscription_created").alias("created_count"),
                 F.count_if(kind == "subscription_ended").alias("ended_count"))
            .select("month", "new_subscriptions", "cancellations",
                    (F.col("new_subscriptions") - F.col("cancellations")).alias("net_growth"),
                    "created_count", "ended_count")
            .orderBy(F.col("month").desc()))


MONTHLY_TREND_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS new_subscriptions,
       count(*) FILTER (WHERE event_type = 'subscription_canceled') AS cancellations,
       count(*) - count(*) FILTER (WHERE event_type = 'subscription_canceled') AS net_growth,
       count(*) FILTER (WHERE event_type = 'subscription_created') AS created_count,
       count(*) FILTER (WHERE event_type = 'subscription_ended') AS ended_count
FROM subscription_history
WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 6 MONTH
GROUP BY 1
"""


def churn_rate(t: Tables) -> DataFrame:
    """Pending cancellations (any status) as a percentage of active subscriptions."""
    counts = t.subscriptions.agg(
        F.count_if(F.col("cancel_at_period_end")).alias("pending_cancellations"),
        F.count_if(is_active("status")).alias("active_subscriptions"))
    rate = F.try_divide(F.col("pending_cancellations") * F.lit(100.0),
                        F.col("active_subscriptions"))
    return counts.select("pending_cancellations", "active_subscriptions",
                         F.round(rate, 2).cast("double").alias("churn_rate_percent"))


CHURN_RATE_SQL = """
SELECT count(*) FILTER (WHERE cancel_at_period_end) AS pending_cancellations,
       count(*) FILTER (WHERE lower(trim(status)) = 'active') AS active_subscriptions,
       round(count(*) FILTER (WHERE cancel_at_period_end) * 100.0
             / nullif(count(*) FILTER (WHERE lower(trim(status)) = 'active'), 0), 2)
         AS churn_rate_percent
FROM subscriptions
"""


def plan_summary(t: Tables) -> DataFrame:
    """Live subscribers and revenue per plan, by price."""
    counts = (t.subscriptions.filter(is_live("status"))
              .groupBy(norm("plan_id").alias("plan_key")).agg(F.count(F.lit(1)).alias("subscribers")))
    rows = with_zero(plan_dim(t.plans).join(counts, "plan_key", "left"), "subscribers")
    return (rows.select(F.col("plan_plan_id").alias("plan_id"), F.col("plan_name").alias("name"),
                        F.col("plan_device_limit").alias("device_limit"),
                        F.col("plan_price").alias("price"), "subscribers",
                        (F.col("plan_price") * F.col("subscribers")).cast(MONEY)
                        .alias("monthly_revenue"))
            .orderBy("price", "plan_id"))


PLAN_SUMMARY_SQL = """
SELECT p.plan_id, p.name, p.device_limit, p.price, count(s.id) AS subscribers,
       CAST(p.price * count(s.id) AS DECIMAL(20,2)) AS monthly_revenue
FROM plans p LEFT JOIN subscriptions s
  ON lower(trim(s.plan_id)) = lower(trim(p.plan_id))
 AND lower(trim(s.status)) IN ('active','trialing')
GROUP BY p.plan_id, p.name, p.device_limit, p.price
"""


def plan_catalog(t: Tables) -> DataFrame:
    """The plan dimension as offered: active plans with limits, features and provider
    price ids, listed by price."""
    return (t.plans.filter(F.coalesce(F.col("active"), F.lit(True)))
            .select("plan_id", "name", "description", "price", "currency", "device_limit",
                    "user_limit", "features", "stripe_price_id")
            .orderBy("price", "plan_id"))


PLAN_CATALOG_SQL = """
SELECT plan_id, name, description, price, currency, device_limit, user_limit, features,
       stripe_price_id
FROM plans WHERE coalesce(active, true)
"""


def billed_revenue_by_month(t: Tables) -> DataFrame:
    """Invoices paid and failed per calendar month, from the payment rows of the
    subscription history, in the provider's minor currency units.

    A redelivered payment event logs its invoice more than once, so each invoice
    counts once per outcome, at its earliest row and with that row's readable
    amount; a row without an invoice id counts on its own.  ``unreadable_amounts``
    counts invoices whose amount could not be read (missing or malformed metadata).
    Two partial aggregates, per invoice and then per month, so a hot invoice or
    month is combined map-side.
    """
    meta = F.col("metadata")
    amount = F.get_json_object(meta, "$.amount").try_cast("bigint")
    invoice = F.coalesce(F.get_json_object(meta, "$.invoiceId"),
                         F.concat(F.lit("row:"), F.col("id").cast("string")))
    first = F.struct("created_at", "id")
    per_invoice = (t.subscription_history
                   .filter(F.col("event_type").isin("payment_succeeded", "payment_failed"))
                   .select("event_type", "userid", "created_at", "id",
                           invoice.alias("invoice"), amount.alias("amount"))
                   .groupBy("event_type", "invoice")
                   .agg(F.min("created_at").alias("first_at"),
                        F.min_by("userid", first).alias("userid"),
                        F.min_by("amount", F.when(F.col("amount").isNotNull(), first))
                        .alias("amount")))
    paid = F.col("event_type") == "payment_succeeded"
    return (per_invoice.groupBy(F.date_format("first_at", "yyyy-MM").alias("month"))
            .agg(F.count_if(paid).alias("paid_invoices"),
                 F.coalesce(F.sum(F.when(paid, F.col("amount"))), F.lit(0).cast("bigint"))
                 .alias("collected_amount"),
                 F.count_distinct(F.when(paid, F.col("userid"))).alias("paying_accounts"),
                 F.count_if(~paid).alias("failed_invoices"),
                 F.coalesce(F.sum(F.when(~paid, F.col("amount"))), F.lit(0).cast("bigint"))
                 .alias("failed_amount"),
                 F.count_if(F.col("amount").isNull()).alias("unreadable_amounts"))
            .orderBy("month"))


BILLED_REVENUE_BY_MONTH_SQL = """
WITH rows AS (
  SELECT event_type, userid, created_at, id,
         coalesce(CASE WHEN json_valid(metadata) THEN metadata ->> '$.invoiceId' END,
                  'row:' || CAST(id AS VARCHAR)) AS invoice,
         TRY_CAST(CASE WHEN json_valid(metadata) THEN metadata ->> '$.amount' END AS BIGINT)
           AS amount
  FROM subscription_history
  WHERE event_type IN ('payment_succeeded', 'payment_failed')),
inv AS (
  SELECT event_type, invoice, min(created_at) AS first_at,
         arg_min(userid, (created_at, id)) AS userid,
         arg_min(amount, (created_at, id)) FILTER (WHERE amount IS NOT NULL) AS amount
  FROM rows GROUP BY event_type, invoice)
SELECT strftime(first_at, '%Y-%m') AS month,
       count(*) FILTER (WHERE event_type = 'payment_succeeded') AS paid_invoices,
       coalesce(sum(amount) FILTER (WHERE event_type = 'payment_succeeded'), 0)::BIGINT
         AS collected_amount,
       count(DISTINCT userid) FILTER (WHERE event_type = 'payment_succeeded') AS paying_accounts,
       count(*) FILTER (WHERE event_type = 'payment_failed') AS failed_invoices,
       coalesce(sum(amount) FILTER (WHERE event_type = 'payment_failed'), 0)::BIGINT
         AS failed_amount,
       count(*) FILTER (WHERE amount IS NULL) AS unreadable_amounts
FROM inv GROUP BY 1
"""
