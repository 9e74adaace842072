"""Migration of billing data held in account attributes into typed tables.

Every insert is guarded by an anti join against the rows already present, so a
step run again on its own output inserts nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.functions import (attr, clean_start_date, hashed_id, is_live, not_admin,
                                parse_start_date, ts)
from billfold.operators.common import broadcast_plans, first_live
from billfold.operators.tablecols import conform
from billfold.sources import Tables

BACKFILL_COLUMNS = [
    "userid", "plan_id", "status", "device_limit", "stripe_customer_id",
    "stripe_subscription_id", "stripe_payment_method_id", "start_date", "current_period_end",
    "cancel_at_period_end",
]

# Billing keys the migration reads from account attributes and may later remove.
BILLING_KEYS = ["subscriptionPlan", "subscriptionStatus", "subscriptionStartDate",
                "stripeCustomerId", "stripeSubscriptionId", "stripePaymentMethodId",
                "cancelAtPeriodEnd"]


def attribute_profile(t: Tables) -> DataFrame:
    """The billing attributes of every account that has attributes, flattened."""
    start = attr("subscriptionStartDate")
    return t.accounts.filter(F.col("attributes").isNotNull()).select(
        "id", "email",
        attr("stripeCustomerId").alias("stripe_customer_id"),
        attr("stripeSubscriptionId").alias("stripe_subscription_id"),
        attr("subscriptionPlan").alias("subscription_plan"),
        attr("subscriptionStatus").alias("subscription_status"),
        start.alias("subscription_start_date"),
        attr("cancelAtPeriodEnd").alias("cancel_at_period_end"),
        F.octet_length(start).alias("start_date_bytes"))


ATTRIBUTE_PROFILE_SQL = """
SELECT id, email,
       CASE WHEN json_valid(attributes) THEN attributes ->> '$.stripeCustomerId' END,
       CASE WHEN json_valid(attributes) THEN attributes ->> '$.stripeSubscriptionId' END,
       CASE WHEN json_valid(attributes) THEN attributes ->> '$.subscriptionPlan' END,
       CASE WHEN json_valid(attributes) THEN attributes ->> '$.subscriptionStatus' END,
       CASE WHEN json_valid(attributes) THEN attributes ->> '$.subscriptionStartDate' END,
       CASE WHEN json_valid(attributes) THEN attributes ->> '$.cancelAtPeriodEnd' END,
       CAST(octet_length(encode(CASE WHEN json_valid(attributes)
            THEN attributes ->> '$.subscriptionStartDate' END)) AS INTEGER)
FROM accounts WHERE attributes IS NOT NULL
"""


def start_date_preview(t: Tables) -> DataFrame:
    """Dry run of start-date cleaning and parsing for accounts that carry a start date."""
    raw = attr("subscriptionStartDate")
    cleaned = clean_start_date(raw)
    return (t.accounts.filter(raw.isNotNull())
            .select("id", raw.alias("raw"), cleaned.alias("cleaned"),
                    parse_start_date(cleaned).alias("parsed")))


def _candidates_from_attributes(t: Tables, as_of: str) -> DataFrame:
    sub_id = attr("stripeSubscriptionId")
    plan = F.coalesce(attr("subscriptionPlan"), F.lit("basic"))
    raw_start = attr("subscriptionStartDate")
    flag = attr("cancelAtPeriodEnd") == "true"
    plans = t.plans.select(F.col("plan_id").alias("known_plan"),
                           F.col("device_limit").alias("known_limit"))
    rows = (t.accounts.filter(sub_id.isNotNull() & (sub_id != ""))
            .join(t.subscriptions.select(F.col("userid").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("userid"), plan.alias("plan_id"),
                    F.coalesce(attr("subscriptionStatus"), F.lit("active")).alias("status"),
                    "devicelimit",
                    attr("stripeCustomerId").alias("stripe_customer_id"),
                    sub_id.alias("stripe_subscription_id"),
                    attr("stripePaymentMethodId").alias("stripe_payment_method_id"),
                    F.when(raw_start.isNull(), ts(as_of))
                    .otherwise(parse_start_date(clean_start_date(raw_start))).alias("start_date"),
                    F.col("expirationtime").alias("current_period_end"),
                    F.coalesce(flag, F.lit(False)).alias("cancel_at_period_end"))
            .join(broadcast_plans(plans, t.plans), F.col("plan_id") == F.col("known_plan"), "left"))
    return rows.withColumn(
        "device_limit",
        F.when(F.col("known_plan").isNotNull(), F.col("known_limit"))
        .when(F.col("devicelimit") > 0, F.col("devicelimit"))
        .otherwise(F.lit(30)).cast("int"))


def backfill_from_attributes_split(t: Tables, as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Subscription rows from the billing attributes of accounts that name a provider
    subscription but have no row: ``(inserted, rejected)``.

    A row is rejected when its plan is not a known plan id (case matters) or its
    provider subscription id is already taken or appears more than once among
    the candidates; rejects carry their ``reasons`` instead of aborting the batch.
    """
    rows = _candidates_from_attributes(t, as_of)
    taken = t.subscriptions.filter(F.col("stripe_subscription_id").isNotNull()).select(
        "stripe_subscription_id").distinct().withColumn("taken", F.lit(True))
    repeated = (rows.groupBy("stripe_subscription_id").count()
                .filter(F.col("count") > 1).select("stripe_subscription_id")
                .withColumn("repeated", F.lit(True)))
    rows = (rows.join(taken, "stripe_subscription_id", "left")
            .join(repeated, "stripe_subscription_id", "left"))
    reasons = F.array_compact(F.array(
        F.when(F.col("known_plan").isNull(), F.lit("unknown_plan")),
        F.when(F.col("taken").isNotNull() | F.col("repeated").isNotNull(), F.lit("repeated_subscription"))))
    rows = rows.withColumn("reasons", reasons)
    inserted = rows.filter(F.size("reasons") == 0).select(*BACKFILL_COLUMNS)
    rejected = rows.filter(F.size("reasons") > 0).select(*BACKFILL_COLUMNS, "reasons")
    return inserted, rejected


def backfill_from_attributes(t: Tables, as_of: str = AS_OF) -> DataFrame:
    return backfill_from_attributes_split(t, as_of)[0]


def backfill_from_limits(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Subscription rows banded by device limit for non-admin accounts with a positive
    limit, no provider subscription id and no subscription row."""
    now = ts(as_of)
    sub_id = attr("stripeSubscriptionId")
    limit = F.col("devicelimit")
    band = (F.when(limit <= 5, F.lit("test")).when(limit <= 30, F.lit("basic"))
            .when(limit <= 80, F.lit("moderate")).otherwise(F.lit("advance")))
    none = F.lit(None).cast("string")
    return (t.accounts.filter(not_admin() & (limit > 0) & (sub_id.isNull() | (sub_id == "")))
            .join(t.subscriptions.select(F.col("userid").alias("id")), "id", "left_anti")
            .select(F.col("id").alias("userid"), band.alias("plan_id"),
                    F.lit("active").alias("status"), limit.alias("device_limit"),
                    none.alias("stripe_customer_id"), none.alias("stripe_subscription_id"),
                    none.alias("stripe_payment_method_id"), now.alias("start_date"),
                    F.coalesce(F.col("expirationtime"), now + F.expr("INTERVAL 1 YEAR"))
                    .alias("current_period_end"),
                    F.lit(False).alias("cancel_at_period_end")))


BACKFILL_FROM_LIMITS_SQL = """
SELECT a.id AS userid,
       CASE WHEN a.devicelimit <= 5 THEN 'test' WHEN a.devicelimit <= 30 THEN 'basic'
            WHEN a.devicelimit <= 80 THEN 'moderate' ELSE 'advance' END AS plan_id,
       'active' AS status, a.devicelimit AS device_limit,
       NULL::VARCHAR AS stripe_customer_id, NULL::VARCHAR AS stripe_subscription_id,
       NULL::VARCHAR AS stripe_payment_method_id, TIMESTAMP '2025-01-01 00:00:00' AS start_date,
       coalesce(a.expirationtime, TIMESTAMP '2025-01-01 00:00:00' + INTERVAL 1 YEAR)
         AS current_period_end,
       false AS cancel_at_period_end
FROM accounts a
WHERE a.administrator IS NOT TRUE AND a.devicelimit > 0
  AND coalesce(CASE WHEN json_valid(a.attributes) THEN a.attributes ->> '$.stripeSubscriptionId'
               END, '') = ''
  AND NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.userid = a.id)
"""


def backfill_ownership(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Each device with access rows but no owner goes to the lowest account id with access."""
    return (t.device_access.join(t.device_ownership.select("deviceid"), "deviceid", "left_anti")
            .groupBy("deviceid").agg(F.min("userid").alias("ownerid"))
            .select("deviceid", "ownerid", ts(as_of).alias("created_at"),
                    F.lit(None).cast("bigint").alias("transferred_from"),
                    F.lit(None).cast("timestamp_ntz").alias("transferred_at")))


BACKFILL_OWNERSHIP_SQL = """
SELECT deviceid, min(userid) AS ownerid, TIMESTAMP '2025-01-01 00:00:00' AS created_at,
       NULL::BIGINT AS transferred_from, NULL::TIMESTAMP AS transferred_at
FROM device_access da
WHERE NOT EXISTS (SELECT 1 FROM device_ownership o WHERE o.deviceid = da.deviceid)
GROUP BY deviceid
"""


def backfill_history(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """One ``migrated`` history row for every subscription that has none."""
    migrated = (t.subscription_history.filter(F.col("event_type") == "migrated")
                .select(F.col("subscription_id").alias("id")))
    has_provider = F.col("stripe_subscription_id").isNotNull()
    description = F.when(has_provider, F.lit("Subscription migrated with provider data")) \
        .otherwise(F.lit("Subscription migrated from device limit"))
    source = F.when(has_provider, F.lit("provider_attributes")).otherwise(F.lit("device_limit"))
    return (t.subscriptions.join(migrated, "id", "left_anti")
            .select("userid", F.col("id").alias("subscription_id"), "plan_id", "status",
                    F.lit("migrated").alias("event_type"), has_provider.alias("has_stripe_data"),
                    description.alias("description"),
                    F.to_json(F.struct(has_provider.alias("has_stripe_data"),
                                       source.alias("source"))).alias("metadata"),
                    ts(as_of).alias("created_at")))


BACKFILL_HISTORY_SQL = """
SELECT s.userid, s.id AS subscription_id, s.plan_id, s.status, 'migrated' AS event_type,
       s.stripe_subscription_id IS NOT NULL AS has_stripe_data
FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM subscription_history h
                  WHERE h.event_type = 'migrated' AND h.subscription_id = s.id)
"""


def _attribute_map(col: str = "attributes") -> F.Column:
    """Attributes as ``map<string, variant>``; NULL when not a JSON object."""
    return F.from_json(F.col(col), "map<string,variant>")


def strip_attributes(t: Tables) -> DataFrame:
    """Remove the billing keys from attributes that record a subscription or customer id.

    Other keys keep their values and JSON types; other accounts, malformed
    attributes included, are unchanged.
    """
    m = _attribute_map()
    has_ids = attr("stripeSubscriptionId").isNotNull() | attr("stripeCustomerId").isNotNull()
    stripped = F.to_json(F.map_filter(m, lambda k, v: ~k.isin(*BILLING_KEYS)))
    return t.accounts.withColumn(
        "attributes", F.when(m.isNotNull() & has_ids, stripped).otherwise(F.col("attributes")))


def bulk_sync(t: Tables) -> DataFrame:
    """Copy device limit and expiry from each user's first live subscription; users with
    none keep their values."""
    first = first_live(t.subscriptions, ["device_limit", "current_period_end"])
    rows = t.accounts.join(first.withColumnRenamed("userid", "uid"),
                           F.col("id") == F.col("uid"), "left")
    matched = F.col("uid").isNotNull()
    return conform(rows.withColumns({
        "devicelimit": F.when(matched, F.col("device_limit")).otherwise(F.col("devicelimit")),
        "expirationtime": F.when(matched, F.col("current_period_end"))
        .otherwise(F.col("expirationtime"))}), "accounts")


BULK_SYNC_SQL = """
WITH f AS (SELECT userid, arg_min(device_limit, id) AS dl, arg_min(current_period_end, id) AS pe
           FROM subscriptions WHERE lower(trim(status)) IN ('active','trialing') GROUP BY userid)
SELECT a.id, CASE WHEN f.userid IS NOT NULL THEN f.dl ELSE a.devicelimit END AS devicelimit,
       CASE WHEN f.userid IS NOT NULL THEN f.pe ELSE a.expirationtime END AS expirationtime,
       a.email, a.attributes
FROM accounts a LEFT JOIN f ON f.userid = a.id
"""


def sync_entitlements(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Copy limit and expiry from each affected user's first live subscription to the
    account, or reset them to -1 and NULL when none is live.

    Affected users default to every account with a subscription row; pass a
    one-column ``userid`` frame to sync only those.
    """
    if users is None:
        users = t.subscriptions.select("userid").distinct()
    affected = users.select(F.col("userid").alias("uid")).distinct().withColumn("hit", F.lit(True))
    first = first_live(t.subscriptions, ["device_limit", "current_period_end"]) \
        .withColumnRenamed("userid", "fid")
    rows = (t.accounts.join(affected, F.col("id") == F.col("uid"), "left")
            .join(first, F.col("id") == F.col("fid"), "left"))
    hit = F.col("hit").isNotNull()
    live = F.col("fid").isNotNull()
    return conform(rows.withColumns({
        "devicelimit": F.when(hit & live, F.col("device_limit")).when(hit, F.lit(-1))
        .otherwise(F.col("devicelimit")),
        "expirationtime": F.when(hit, F.col("current_period_end"))
        .otherwise(F.col("expirationtime"))}), "accounts")


SYNC_ENTITLEMENTS_SQL = """
WITH f AS (SELECT userid, arg_min(device_limit, id) AS dl, arg_min(current_period_end, id) AS pe
           FROM subscriptions WHERE lower(trim(status)) IN ('active','trialing') GROUP BY userid),
hit AS (SELECT DISTINCT userid FROM subscriptions)
SELECT a.id,
       CASE WHEN h.userid IS NOT NULL AND f.userid IS NOT NULL THEN f.dl
            WHEN h.userid IS NOT NULL THEN -1 ELSE a.devicelimit END AS devicelimit,
       CASE WHEN h.userid IS NOT NULL THEN f.pe ELSE a.expirationtime END AS expirationtime,
       a.email, a.attributes
FROM accounts a LEFT JOIN hit h ON h.userid = a.id LEFT JOIN f ON f.userid = a.id
"""


def append_subscriptions(subscriptions: DataFrame, new_rows: DataFrame, as_of: str,
                         tag: str) -> DataFrame:
    """The subscriptions table plus ``new_rows``, with ids derived from user and ``tag``
    and creation times at ``as_of``."""
    now = ts(as_of)
    rows = new_rows.withColumns({
        "id": hashed_id(F.col("userid"), F.lit(tag), F.col("stripe_subscription_id")),
        "user_limit": F.lit(0), "created_at": now, "updated_at": now})
    return subscriptions.unionByName(conform(rows, "subscriptions"))


def append_history(history: DataFrame, new_rows: DataFrame, tag: str) -> DataFrame:
    """The history table plus ``new_rows``, with ids derived from their content."""
    rows = new_rows.withColumn("id", hashed_id(F.col("userid"), F.col("subscription_id"),
                                               F.col("event_type"), F.lit(tag),
                                               F.col("created_at")))
    return history.unionByName(conform(rows, "subscription_history"))


def migration_readiness(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """How many rows each attribute backfill would insert on the current tables."""
    a = backfill_from_attributes(t, as_of).agg(F.count(F.lit(1)).alias("from_attributes"))
    b = backfill_from_limits(t, as_of).agg(F.count(F.lit(1)).alias("from_limits"))
    stacked = (a.select(F.col("from_attributes"), F.lit(None).cast("bigint").alias("from_limits"))
               .unionByName(b.select(F.lit(None).cast("bigint").alias("from_attributes"),
                                     "from_limits")))
    return stacked.agg(F.max("from_attributes").alias("from_attributes"),
                       F.max("from_limits").alias("from_limits"))


def live_users(t: Tables) -> DataFrame:
    return t.subscriptions.filter(is_live("status")).select("userid").distinct()
