"""The account subscription status view and the reports that filter it.

``user_subscription_status`` is one row per account and visible subscription
(live or past due), with device counts, remaining devices, an effective status
and days to renewal.  An account with no visible subscription keeps one row
with NULL subscription columns.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.functions import calendar_days, is_visible, norm, ts
from billfold.operators.common import access_counts, owned_counts, plan_dim, with_zero
from billfold.sources import Tables

STATUS_COLUMNS = [
    "userid", "name", "email", "account_device_limit", "subscription_id", "plan_id", "plan_name",
    "subscription_status", "subscription_device_limit", "current_period_end",
    "cancel_at_period_end", "owned_devices", "accessible_devices", "remaining_devices",
    "effective_status", "days_until_renewal", "stripe_customer_id", "stripe_subscription_id",
]


def user_subscription_status(t: Tables, as_of: str = AS_OF) -> DataFrame:
    now = ts(as_of)
    accounts = t.accounts.select(
        F.col("id").alias("userid"), "name", "email",
        F.col("devicelimit").alias("account_device_limit"))
    # The status test sits on the subscription side before the outer join, so
    # accounts without a visible row still appear.
    subs = t.subscriptions.filter(is_visible("status")).select(
        "userid", F.col("id").alias("subscription_id"), "plan_id",
        F.col("status").alias("subscription_status"),
        F.col("device_limit").alias("subscription_device_limit"),
        "current_period_end", "cancel_at_period_end", "trial_end",
        "stripe_customer_id", "stripe_subscription_id")
    plans = plan_dim(t.plans).select("plan_key", "plan_name")
    rows = (accounts.join(subs, "userid", "left")
            .join(owned_counts(t.device_ownership, name="owned_devices"), "userid", "left")
            .join(access_counts(t.device_access, name="accessible_devices"), "userid", "left")
            .join(plans, norm("plan_id") == F.col("plan_key"), "left"))
    rows = with_zero(rows, "owned_devices", "accessible_devices")
    status = norm("subscription_status")
    effective = (
        F.when((status == "active") & (F.col("current_period_end") < now), F.lit("expired"))
        .when(status == "past_due", F.lit("payment_required"))
        .when((status == "trialing") & (F.col("trial_end") < now), F.lit("trial_expired"))
        .when(F.col("owned_devices") >= F.col("subscription_device_limit"), F.lit("limit_reached"))
        .otherwise(status))
    return rows.select(
        "userid", "name", "email", "account_device_limit", "subscription_id", "plan_id",
        "plan_name", "subscription_status", "subscription_device_limit", "current_period_end",
        "cancel_at_period_end", "owned_devices", "accessible_devices",
        (F.col("subscription_device_limit").cast("bigint") - F.col("owned_devices"))
        .alias("remaining_devices"),
        effective.alias("effective_status"),
        calendar_days(now, F.col("current_period_end")).alias("days_until_renewal"),
        "stripe_customer_id", "stripe_subscription_id")


USER_SUBSCRIPTION_STATUS_SQL = """
WITH owned AS (SELECT ownerid AS userid, count(*) AS n FROM device_ownership GROUP BY ownerid),
acc AS (SELECT userid, count(*) AS n FROM device_access GROUP BY userid),
subs AS (SELECT * FROM subscriptions WHERE lower(trim(status)) IN ('active','trialing','past_due')),
base AS (
  SELECT a.id AS userid, a.name, a.email, a.devicelimit AS account_device_limit,
         s.id AS subscription_id, s.plan_id, p.name AS plan_name, s.status AS subscription_status,
         s.device_limit AS subscription_device_limit, s.current_period_end, s.cancel_at_period_end,
         coalesce(o.n, 0) AS owned_devices, coalesce(c.n, 0) AS accessible_devices,
         s.trial_end, s.stripe_customer_id, s.stripe_subscription_id
  FROM accounts a
  LEFT JOIN subs s ON s.userid = a.id
  LEFT JOIN plans p ON lower(trim(p.plan_id)) = lower(trim(s.plan_id))
  LEFT JOIN owned o ON o.userid = a.id
  LEFT JOIN acc c ON c.userid = a.id)
SELECT userid, name, email, account_device_limit, subscription_id, plan_id, plan_name,
       subscription_status, subscription_device_limit, current_period_end, cancel_at_period_end,
       owned_devices, accessible_devices,
       subscription_device_limit - owned_devices AS remaining_devices,
       CASE WHEN lower(trim(subscription_status)) = 'active'
                 AND current_period_end < TIMESTAMP '2025-01-01 00:00:00' THEN 'expired'
            WHEN lower(trim(subscription_status)) = 'past_due' THEN 'payment_required'
            WHEN lower(trim(subscription_status)) = 'trialing'
                 AND trial_end < TIMESTAMP '2025-01-01 00:00:00' THEN 'trial_expired'
            WHEN owned_devices >= subscription_device_limit THEN 'limit_reached'
            ELSE lower(trim(subscription_status)) END AS effective_status,
       CAST(date_diff('day', DATE '2025-01-01', CAST(current_period_end AS DATE)) AS INTEGER)
         AS days_until_renewal,
       stripe_customer_id, stripe_subscription_id
FROM base
"""


def needs_attention(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Rows whose effective status is expired, payment_required or limit_reached."""
    return (user_subscription_status(t, as_of)
            .filter(F.col("effective_status").isin("expired", "payment_required", "limit_reached"))
            .select("userid", "subscription_id", "email", "plan_id", "effective_status",
                    "owned_devices", "subscription_device_limit"))


NEEDS_ATTENTION_SQL = f"""
SELECT userid, subscription_id, email, plan_id, effective_status, owned_devices,
       subscription_device_limit
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v
WHERE effective_status IN ('expired', 'payment_required', 'limit_reached')
"""


def user_status_lookup(t: Tables, ids: Iterable[int] = (3,), as_of: str = AS_OF) -> DataFrame:
    """Status rows of a list of account ids.  The ids become a small frame joined
    with a left semi join, so a long id list never becomes a giant IN predicate."""
    spark = t.spark
    wanted = spark.createDataFrame([(int(i),) for i in ids], "userid BIGINT").distinct()
    return (user_subscription_status(t, as_of)
            .join(wanted, "userid", "left_semi")
            .select("userid", "subscription_id", "email", "plan_id", "effective_status",
                    "remaining_devices"))


USER_STATUS_LOOKUP_SQL = f"""
SELECT userid, subscription_id, email, plan_id, effective_status, remaining_devices
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v WHERE userid IN (3)
"""


def search_by_email(t: Tables, pattern: str = "example.net", as_of: str = AS_OF) -> DataFrame:
    """Status rows whose email contains ``pattern``, ignoring case."""
    return (user_subscription_status(t, as_of)
            .filter(F.lower(F.col("email")).contains(pattern.lower()))
            .select("userid", "subscription_id", "email", "effective_status"))


SEARCH_BY_EMAIL_SQL = f"""
SELECT userid, subscription_id, email, effective_status
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v WHERE contains(lower(email), 'example.net')
"""


def active_subscribers(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Accounts with a subscription whose status is exactly active, by name."""
    return (user_subscription_status(t, as_of)
            .filter(norm("subscription_status") == "active")
            .select("userid", "subscription_id", "name", "email", "plan_name", "owned_devices",
                    "subscription_device_limit", F.col("remaining_devices").alias("remaining"))
            .orderBy(F.lower("name").asc_nulls_first(), "userid", "subscription_id"))


ACTIVE_SUBSCRIBERS_SQL = f"""
SELECT userid, subscription_id, name, email, plan_name, owned_devices,
       subscription_device_limit, remaining_devices AS remaining
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v WHERE lower(trim(subscription_status)) = 'active'
"""


def users_at_limit(t: Tables, strict: bool = False, as_of: str = AS_OF) -> DataFrame:
    """Rows whose owned devices reach (or, when strict, exceed) the subscription's limit."""
    status = user_subscription_status(t, as_of)
    owned, limit = F.col("owned_devices"), F.col("subscription_device_limit")
    cond = owned > limit if strict else owned >= limit
    return (status.filter(F.col("subscription_id").isNotNull() & cond)
            .select("userid", "subscription_id", "email", "plan_name", "owned_devices",
                    "subscription_device_limit")
            .orderBy(F.col("owned_devices").desc(), "userid", "subscription_id"))


USERS_AT_LIMIT_SQL = f"""
SELECT userid, subscription_id, email, plan_name, owned_devices, subscription_device_limit
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v
WHERE subscription_id IS NOT NULL AND owned_devices >= subscription_device_limit
"""


def expiring_soon(t: Tables, days: int = 7, as_of: str = AS_OF) -> DataFrame:
    """Active subscriptions renewing within ``days`` calendar days, soonest first."""
    return (user_subscription_status(t, as_of)
            .filter((norm("subscription_status") == "active")
                    & F.col("days_until_renewal").between(0, days))
            .select("userid", "subscription_id", "email", "plan_name", "current_period_end",
                    "days_until_renewal")
            .orderBy("days_until_renewal", "userid", "subscription_id"))


EXPIRING_SOON_SQL = f"""
SELECT userid, subscription_id, email, plan_name, current_period_end, days_until_renewal
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v
WHERE lower(trim(subscription_status)) = 'active' AND days_until_renewal BETWEEN 0 AND 7
"""


def expired_subscriptions(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Active subscriptions whose paid period already ended, latest end first."""
    return (user_subscription_status(t, as_of)
            .filter(F.col("effective_status") == "expired")
            .select("userid", "subscription_id", "email", "plan_name", "current_period_end",
                    "days_until_renewal")
            .orderBy(F.col("current_period_end").desc(), "userid", "subscription_id"))


EXPIRED_SUBSCRIPTIONS_SQL = f"""
SELECT userid, subscription_id, email, plan_name, current_period_end, days_until_renewal
FROM ({USER_SUBSCRIPTION_STATUS_SQL}) v WHERE effective_status = 'expired'
"""
