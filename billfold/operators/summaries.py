"""Whole-system counts reported as metric rows.

Each table is read once with one aggregate of conditional counts; the single
result row is then stacked into metric rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.functions import attr, is_active, is_live, norm, not_admin, ts
from billfold.sources import Tables


def _stack(rows: list[tuple[DataFrame, list[tuple[str, str]]]], key: str,
           value: str) -> DataFrame:
    """Turn one-row aggregates of named counts into (key, value) rows, in order.

    Each aggregate is stacked on its own and the pieces are unioned, so no
    join is needed between the single-row results.
    """
    pieces = []
    for row, names in rows:
        pairs = F.array(*[F.struct(F.lit(label).alias(key), F.col(col).cast("bigint").alias(value))
                          for label, col in names])
        pieces.append(row.select(F.inline(pairs)))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def system_health(t: Tables) -> DataFrame:
    subs = t.subscriptions.agg(
        F.count_if(is_active("status")).alias("active"),
        F.count_if(F.col("cancel_at_period_end")).alias("pending"),
        F.count_if(norm("status") == "past_due").alias("past_due"))
    return _stack([(_count(t.accounts, "users"), [("Total Users", "users")]),
                   (subs, [("Active Subscriptions", "active")]),
                   (_count(t.devices, "devices"), [("Total Devices", "devices")]),
                   (_count(t.device_ownership, "owned"), [("Devices with Ownership", "owned")]),
                   (subs, [("Pending Cancellations", "pending"),
                           ("Past Due Subscriptions", "past_due")])], "metric", "count")


SYSTEM_HEALTH_SQL = """
SELECT 'Total Users' AS metric, count(*) AS count FROM accounts
UNION ALL SELECT 'Active Subscriptions', count(*) FROM subscriptions WHERE lower(trim(status)) = 'active'
UNION ALL SELECT 'Total Devices', count(*) FROM devices
UNION ALL SELECT 'Devices with Ownership', count(*) FROM device_ownership
UNION ALL SELECT 'Pending Cancellations', count(*) FROM subscriptions WHERE cancel_at_period_end
UNION ALL SELECT 'Past Due Subscriptions', count(*) FROM subscriptions WHERE lower(trim(status)) = 'past_due'
"""


def subscription_health(t: Tables, as_of: str = AS_OF) -> DataFrame:
    now = ts(as_of)
    end = F.col("current_period_end")
    row = t.subscriptions.agg(
        F.count_if(is_active("status")).alias("active"),
        F.count_if(end.between(now - F.expr("INTERVAL 7 DAYS"), now)).alias("ended"),
        F.count_if(is_active("status") & F.col("cancel_at_period_end")).alias("pending"))
    return _stack([(row, [("active", "active"), ("ended_last_7_days", "ended"),
                          ("pending_cancellations", "pending")])], "metric", "value")


SUBSCRIPTION_HEALTH_SQL = """
SELECT 'active' AS metric, count(*) AS value FROM subscriptions WHERE lower(trim(status)) = 'active'
UNION ALL SELECT 'ended_last_7_days', count(*) FROM subscriptions
  WHERE current_period_end BETWEEN TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 7 DAY
                               AND TIMESTAMP '2025-01-01 00:00:00'
UNION ALL SELECT 'pending_cancellations', count(*) FROM subscriptions
  WHERE lower(trim(status)) = 'active' AND cancel_at_period_end
"""


def migration_summary(t: Tables, include_admins: bool = False) -> DataFrame:
    users = t.accounts if include_admins else t.accounts.filter(not_admin())
    subs = t.subscriptions.agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(is_live("status")).alias("live"),
        F.count_if(F.col("stripe_subscription_id").isNotNull()).alias("with_provider"),
        F.count_if(F.col("stripe_subscription_id").isNull()).alias("without_provider"))
    sub_names = ["subscriptions", "live", "with_provider", "without_provider"]
    return _stack([(_count(users, "users"), [("users", "users")]),
                   (subs, [(n, n) for n in sub_names]),
                   (_count(t.device_ownership, "owned_devices"),
                    [("owned_devices", "owned_devices")]),
                   (_count(t.subscription_history, "history_rows"),
                    [("history_rows", "history_rows")])], "metric", "count")


MIGRATION_SUMMARY_SQL = """
SELECT 'users' AS metric, count(*) AS count FROM accounts WHERE administrator IS NOT TRUE
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'live', count(*) FROM subscriptions WHERE lower(trim(status)) IN ('active','trialing')
UNION ALL SELECT 'with_provider', count(*) FROM subscriptions WHERE stripe_subscription_id IS NOT NULL
UNION ALL SELECT 'without_provider', count(*) FROM subscriptions WHERE stripe_subscription_id IS NULL
UNION ALL SELECT 'owned_devices', count(*) FROM device_ownership
UNION ALL SELECT 'history_rows', count(*) FROM subscription_history
"""


def state_summary(t: Tables) -> DataFrame:
    sub_id = attr("stripeSubscriptionId")
    users = t.accounts.filter(not_admin()).agg(
        F.count(F.lit(1)).alias("non_admin_users"),
        F.count_if(F.col("devicelimit") > 0).alias("with_positive_limit"),
        F.count_if(sub_id.isNotNull() & (sub_id != "")).alias("with_provider_id"))
    user_names = ["non_admin_users", "with_positive_limit", "with_provider_id"]
    return _stack([(users, [(n, n) for n in user_names]),
                   (_count(t.devices, "devices"), [("devices", "devices")]),
                   (_count(t.device_ownership, "owned_devices"),
                    [("owned_devices", "owned_devices")]),
                   (_count(t.subscriptions, "total_subscriptions"),
                    [("total_subscriptions", "total_subscriptions")])], "item", "value")


STATE_SUMMARY_SQL = """
SELECT 'non_admin_users' AS item, count(*) AS value FROM accounts WHERE administrator IS NOT TRUE
UNION ALL SELECT 'with_positive_limit', count(*) FROM accounts
  WHERE administrator IS NOT TRUE AND devicelimit > 0
UNION ALL SELECT 'with_provider_id', count(*) FROM accounts
  WHERE administrator IS NOT TRUE AND json_valid(attributes)
    AND coalesce(attributes ->> '$.stripeSubscriptionId', '') <> ''
UNION ALL SELECT 'devices', count(*) FROM devices
UNION ALL SELECT 'owned_devices', count(*) FROM device_ownership
UNION ALL SELECT 'total_subscriptions', count(*) FROM subscriptions
"""
