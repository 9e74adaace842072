"""Consistency audits between accounts, subscriptions, devices and the schema's rules."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import attr, is_live, norm, not_admin
from billfold.operators.common import owned_counts, with_zero
from billfold.sources import Tables


def sync_audit(t: Tables) -> DataFrame:
    """For live subscriptions: does the account's device limit and expiry match?

    ``sync_status`` treats a NULL on either side as synced; ``in_sync`` is the
    null-safe comparison of both pairs.
    """
    subs = t.subscriptions.filter(is_live("status")).select(
        F.col("id").alias("subscription_id"), "userid",
        F.col("device_limit").alias("subscription_limit"),
        F.col("current_period_end").alias("subscription_expiry"))
    users = t.accounts.select(F.col("id").alias("userid"), F.col("devicelimit").alias("user_limit"),
                              F.col("expirationtime").alias("user_expiry"))
    rows = subs.join(users, "userid", "inner")
    ul, sl, ue, se = (F.col(c) for c in ("user_limit", "subscription_limit", "user_expiry",
                                         "subscription_expiry"))
    status = (F.when(ul.isNotNull() & sl.isNotNull() & (ul != sl), F.lit("LIMIT_MISMATCH"))
              .when(ue.isNotNull() & se.isNotNull() & (ue != se), F.lit("EXPIRY_MISMATCH"))
              .otherwise(F.lit("SYNCED")))
    return rows.select("subscription_id", "userid", "user_limit", "subscription_limit",
                       "user_expiry", "subscription_expiry", status.alias("sync_status"),
                       (ul.eqNullSafe(sl) & ue.eqNullSafe(se)).alias("in_sync"))


SYNC_AUDIT_SQL = """
SELECT s.id AS subscription_id, s.userid, a.devicelimit AS user_limit,
       s.device_limit AS subscription_limit, a.expirationtime AS user_expiry,
       s.current_period_end AS subscription_expiry,
       CASE WHEN a.devicelimit <> s.device_limit THEN 'LIMIT_MISMATCH'
            WHEN a.expirationtime <> s.current_period_end THEN 'EXPIRY_MISMATCH'
            ELSE 'SYNCED' END AS sync_status,
       (a.devicelimit IS NOT DISTINCT FROM s.device_limit)
         AND (a.expirationtime IS NOT DISTINCT FROM s.current_period_end) AS in_sync
FROM subscriptions s JOIN accounts a ON a.id = s.userid
WHERE lower(trim(s.status)) IN ('active','trialing')
"""


def limit_audit(t: Tables) -> DataFrame:
    """For live subscriptions: OVER LIMIT when the user owns more devices than allowed."""
    rows = (t.subscriptions.filter(is_live("status"))
            .select(F.col("id").alias("subscription_id"), "userid", "device_limit", "status")
            .join(t.accounts.select(F.col("id").alias("userid"), "email"), "userid", "inner")
            .join(owned_counts(t.device_ownership), "userid", "left"))
    rows = with_zero(rows, "owned")
    return rows.select("subscription_id", "userid", "email", "owned", "device_limit", "status",
                       F.when(F.col("owned") > F.col("device_limit"), F.lit("OVER LIMIT"))
                       .otherwise(F.lit("OK")).alias("limit_status"))


LIMIT_AUDIT_SQL = """
WITH owned AS (SELECT ownerid, count(*) AS n FROM device_ownership GROUP BY ownerid)
SELECT s.id AS subscription_id, s.userid, a.email, coalesce(o.n, 0) AS owned, s.device_limit,
       s.status, CASE WHEN coalesce(o.n, 0) > s.device_limit THEN 'OVER LIMIT' ELSE 'OK' END
         AS limit_status
FROM subscriptions s JOIN accounts a ON a.id = s.userid LEFT JOIN owned o ON o.ownerid = s.userid
WHERE lower(trim(s.status)) IN ('active','trialing')
"""


def migration_issues(t: Tables) -> DataFrame:
    """Accounts (admins too) with no live subscription, or owning more than it allows."""
    live = t.subscriptions.filter(is_live("status")).select(
        "userid", F.col("id").alias("subscription_id"),
        F.col("device_limit").alias("subscription_limit"))
    rows = (t.accounts.select(F.col("id").alias("userid"), "email", "devicelimit")
            .join(live, "userid", "left")
            .join(owned_counts(t.device_ownership), "userid", "left"))
    rows = with_zero(rows, "owned")
    issue = (F.when(F.col("subscription_id").isNull(), F.lit("No subscription"))
             .when(F.col("owned") > F.col("subscription_limit"), F.lit("Over limit")))
    return (rows.select("userid", "subscription_id", "email", "devicelimit", "subscription_limit",
                        "owned", issue.alias("issue"))
            .filter(F.col("issue").isNotNull()))


MIGRATION_ISSUES_SQL = """
WITH owned AS (SELECT ownerid, count(*) AS n FROM device_ownership GROUP BY ownerid),
live AS (SELECT * FROM subscriptions WHERE lower(trim(status)) IN ('active','trialing')),
r AS (SELECT a.id AS userid, s.id AS subscription_id, a.email, a.devicelimit,
             s.device_limit AS subscription_limit, coalesce(o.n, 0) AS owned,
             CASE WHEN s.id IS NULL THEN 'No subscription'
                  WHEN coalesce(o.n, 0) > s.device_limit THEN 'Over limit' END AS issue
      FROM accounts a LEFT JOIN live s ON s.userid = a.id LEFT JOIN owned o ON o.ownerid = a.id)
SELECT * FROM r WHERE issue IS NOT NULL
"""


def subscription_roster(t: Tables) -> DataFrame:
    """Non-admin accounts with every subscription row, a provider flag and a label."""
    subs = t.subscriptions.select("userid", F.col("id").alias("subscription_id"), "plan_id",
                                  "status", "device_limit", "stripe_subscription_id")
    rows = (t.accounts.filter(not_admin())
            .select(F.col("id").alias("userid"), "email", "devicelimit")
            .join(subs, "userid", "left")
            .join(owned_counts(t.device_ownership), "userid", "left"))
    rows = with_zero(rows, "owned")
    label = (F.when(F.col("subscription_id").isNull(), F.lit("No subscription"))
             .when(F.col("owned") >= F.col("device_limit"), F.lit("At limit"))
             .otherwise(F.lit("OK")))
    return rows.select("userid", "subscription_id", "email", "plan_id", "status", "devicelimit",
                       "device_limit", "owned",
                       F.col("stripe_subscription_id").isNotNull().alias("has_provider"),
                       label.alias("label"))


SUBSCRIPTION_ROSTER_SQL = """
WITH owned AS (SELECT ownerid, count(*) AS n FROM device_ownership GROUP BY ownerid)
SELECT a.id AS userid, s.id AS subscription_id, a.email, s.plan_id, s.status, a.devicelimit,
       s.device_limit, coalesce(o.n, 0) AS owned, s.stripe_subscription_id IS NOT NULL AS has_provider,
       CASE WHEN s.id IS NULL THEN 'No subscription'
            WHEN coalesce(o.n, 0) >= s.device_limit THEN 'At limit' ELSE 'OK' END AS label
FROM accounts a LEFT JOIN subscriptions s ON s.userid = a.id LEFT JOIN owned o ON o.ownerid = a.id
WHERE a.administrator IS NOT TRUE
"""


def users_without_subscription(t: Tables) -> DataFrame:
    """Non-admin accounts with no subscription row of any status."""
    rows = (t.accounts.filter(not_admin())
            .join(t.subscriptions.select(F.col("userid").alias("id")), "id", "left_anti")
            .join(owned_counts(t.device_ownership, key="id", name="owned_devices"), "id", "left"))
    return with_zero(rows, "owned_devices").select("id", "email", "devicelimit", "owned_devices")


USERS_WITHOUT_SUBSCRIPTION_SQL = """
SELECT a.id, a.email, a.devicelimit,
       (SELECT count(*) FROM device_ownership o WHERE o.ownerid = a.id) AS owned_devices
FROM accounts a
WHERE a.administrator IS NOT TRUE
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.userid = a.id)
"""


def unmigrated_users(t: Tables) -> DataFrame:
    """Accounts whose attributes name a provider subscription but that have no row."""
    return (t.accounts.filter(attr("stripeSubscriptionId").isNotNull())
            .join(t.subscriptions.select(F.col("userid").alias("id")), "id", "left_anti")
            .select("id", "email", "name"))


UNMIGRATED_USERS_SQL = """
SELECT a.id, a.email, a.name FROM accounts a
WHERE json_valid(a.attributes) AND (a.attributes ->> '$.stripeSubscriptionId') IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.userid = a.id)
"""

# Primary keys, NOT NULL columns and foreign keys of the billing schema.
PRIMARY_KEYS = {
    "plans": "id", "accounts": "id", "devices": "id", "subscriptions": "id",
    "subscription_history": "id", "stripe_events": "id", "device_ownership": "deviceid",
}
NOT_NULL = {
    "plans": ["id", "plan_id", "name", "price", "device_limit"],
    "accounts": ["id"],
    "devices": ["id"],
    "subscriptions": ["id", "userid", "plan_id", "status", "device_limit"],
    "subscription_history": ["id", "userid", "event_type"],
    "stripe_events": ["id", "stripe_event_id", "event_type"],
    "device_ownership": ["deviceid", "ownerid"],
}
KEY_DUPLICATES = [
    ("subscriptions", "id"), ("subscription_history", "id"), ("stripe_events", "id"),
    ("device_ownership", "deviceid"), ("plans", "plan_id"),
]
UNIQUE_DUPLICATES = [("subscriptions", "stripe_subscription_id"),
                     ("stripe_events", "stripe_event_id")]
FOREIGN_KEYS = [
    ("subscriptions", "userid", "accounts", "id"),
    ("subscription_history", "userid", "accounts", "id"),
    ("device_ownership", "ownerid", "accounts", "id"),
    ("device_ownership", "deviceid", "devices", "id"),
    ("subscription_history", "subscription_id", "subscriptions", "id"),
]


def _violations(df: DataFrame, table: str, rule: str, column: str, value: F.Column) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"),
                     F.col(PRIMARY_KEYS[table]).cast("string").alias("row_key"),
                     value.cast("string").alias("key_value"))


def _repeated(df: DataFrame, column: str) -> DataFrame:
    """Rows whose non-NULL ``column`` value occurs more than once."""
    dups = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
            .filter(F.col("count") > 1).select(column))
    return df.join(dups, column, "left_semi")


def constraint_audit(t: Tables) -> DataFrame:
    """Rows that break the schema's key, uniqueness, NOT NULL and reference rules.

    Each rule is an aggregate or an anti join, and the results are stacked, so
    the audit is a handful of scans however many rows break a rule.
    """
    parts = []
    for table, column in KEY_DUPLICATES:
        df = getattr(t, table)
        parts.append(_violations(_repeated(df, column), table, "pk_duplicate", column, F.col(column)))
    for table, column in UNIQUE_DUPLICATES:
        df = getattr(t, table)
        parts.append(_violations(_repeated(df, column), table, "unique_duplicate", column,
                                 F.col(column)))
    for table, column, ref_table, ref_column in FOREIGN_KEYS:
        df = getattr(t, table)
        ref = getattr(t, ref_table).select(F.col(ref_column).alias("__ref"))
        missing = (df.filter(F.col(column).isNotNull())
                   .join(ref, F.col(column) == F.col("__ref"), "left_anti"))
        parts.append(_violations(missing, table, "fk_missing", column, F.col(column)))
    subs = t.subscriptions
    plan_keys = t.plans.select(norm("plan_id").alias("__ref"))
    missing_plan = (subs.filter(F.col("plan_id").isNotNull())
                    .join(plan_keys, norm("plan_id") == F.col("__ref"), "left_anti"))
    parts.append(_violations(missing_plan, "subscriptions", "fk_missing", "plan_id",
                             F.col("plan_id")))
    for table, columns in NOT_NULL.items():
        df = getattr(t, table)
        for column in columns:
            parts.append(_violations(df.filter(F.col(column).isNull()), table, "not_null", column,
                                     F.lit(None)))
    return reduce(DataFrame.unionByName, parts)
