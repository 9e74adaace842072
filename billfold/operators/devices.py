"""Device ownership and access reports, and the add-device check."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from billfold.operators.common import access_counts, first_live, owned_counts, with_zero
from billfold.sources import Tables


def _access_summary(t: Tables) -> DataFrame:
    """Per device: access rows whose account exists, and their names sorted by name then id."""
    named = t.device_access.join(
        t.accounts.select(F.col("id").alias("userid"), "name"), "userid", "inner")
    return named.groupBy("deviceid").agg(
        F.count(F.lit(1)).alias("users_with_access"),
        F.array_sort(F.collect_list(F.when(F.col("name").isNotNull(),
                                           F.struct("name", "userid")))).alias("names"))


def device_ownership_details(t: Tables) -> DataFrame:
    """Each owned device with its owner, how many accounts can see it, and their names."""
    devices = t.devices.select(F.col("id").alias("deviceid"), F.col("name").alias("device_name"),
                               "uniqueid", F.col("status").alias("device_status"), "disabled")
    owners = t.accounts.select(F.col("id").alias("ownerid"), F.col("name").alias("owner_name"),
                               F.col("email").alias("owner_email"))
    rows = (t.device_ownership.join(devices, "deviceid", "inner")
            .join(owners, "ownerid", "inner")
            .join(_access_summary(t), "deviceid", "left"))
    names = F.transform("names", lambda s: s["name"])
    return with_zero(rows, "users_with_access").select(
        "deviceid", "device_name", "uniqueid", "device_status", "disabled", "ownerid",
        "owner_name", "owner_email", "users_with_access",
        F.when(F.size("names") > 0, F.array_join(names, ", ")).alias("shared_with"),
        F.col("created_at").alias("owned_since"), "transferred_from")


DEVICE_OWNERSHIP_DETAILS_SQL = """
WITH acc AS (
  SELECT da.deviceid, count(*) AS n,
         string_agg(a.name, ', ' ORDER BY a.name, a.id) AS shared_with
  FROM device_access da JOIN accounts a ON a.id = da.userid GROUP BY da.deviceid)
SELECT o.deviceid, d.name AS device_name, d.uniqueid, d.status AS device_status, d.disabled,
       o.ownerid, u.name AS owner_name, u.email AS owner_email,
       coalesce(acc.n, 0) AS users_with_access, acc.shared_with,
       o.created_at AS owned_since, o.transferred_from
FROM device_ownership o
JOIN devices d ON d.id = o.deviceid
JOIN accounts u ON u.id = o.ownerid
LEFT JOIN acc ON acc.deviceid = o.deviceid
"""


def devices_by_owner(t: Tables, ownerid: int | None = None) -> DataFrame:
    """Owned devices by owner and device name; one owner's when ``ownerid`` is given."""
    rows = device_ownership_details(t)
    if ownerid is not None:
        rows = rows.filter(F.col("ownerid") == F.lit(ownerid).cast("bigint"))
    return (rows.select("ownerid", "deviceid", "device_name", "owner_email", "users_with_access")
            .orderBy("ownerid", F.lower("device_name").asc_nulls_first(), "deviceid"))


DEVICES_BY_OWNER_SQL = f"""
SELECT ownerid, deviceid, device_name, owner_email, users_with_access
FROM ({DEVICE_OWNERSHIP_DETAILS_SQL}) v
"""


def shared_devices(t: Tables) -> DataFrame:
    """Owned devices that more than one account can access, most shared first."""
    return (device_ownership_details(t).filter(F.col("users_with_access") > 1)
            .select("deviceid", "device_name", "owner_name", "users_with_access", "shared_with")
            .orderBy(F.col("users_with_access").desc(), "deviceid"))


SHARED_DEVICES_SQL = f"""
SELECT deviceid, device_name, owner_name, users_with_access, shared_with
FROM ({DEVICE_OWNERSHIP_DETAILS_SQL}) v WHERE users_with_access > 1
"""


def orphaned_devices(t: Tables) -> DataFrame:
    """Devices with no ownership row."""
    return (t.devices.join(t.device_ownership.select(F.col("deviceid").alias("id")), "id",
                           "left_anti")
            .select("id", "name", "uniqueid", "status"))


ORPHANED_DEVICES_SQL = """
SELECT id, name, uniqueid, status FROM devices d
WHERE NOT EXISTS (SELECT 1 FROM device_ownership o WHERE o.deviceid = d.id)
"""


def owned_vs_accessible(t: Tables) -> DataFrame:
    """Devices each account owns and devices it can access."""
    rows = (t.accounts.select(F.col("id").alias("userid"))
            .join(owned_counts(t.device_ownership), "userid", "left")
            .join(access_counts(t.device_access), "userid", "left"))
    return with_zero(rows, "owned", "accessible").select("userid", "owned", "accessible")


OWNED_VS_ACCESSIBLE_SQL = """
SELECT a.id AS userid,
       (SELECT count(*) FROM device_ownership o WHERE o.ownerid = a.id) AS owned,
       (SELECT count(*) FROM device_access d WHERE d.userid = a.id) AS accessible
FROM accounts a
"""


def devices_per_owner(t: Tables) -> DataFrame:
    """Owners ranked by the number of devices they own."""
    owners = t.accounts.select(F.col("id").alias("ownerid"), "email", "name")
    return (owned_counts(t.device_ownership, key="ownerid", name="device_count")
            .join(owners, "ownerid", "inner")
            .select("ownerid", "email", "name", "device_count")
            .orderBy(F.col("device_count").desc(), "ownerid"))


DEVICES_PER_OWNER_SQL = """
SELECT o.ownerid, a.email, a.name, count(*) AS device_count
FROM device_ownership o JOIN accounts a ON a.id = o.ownerid
GROUP BY o.ownerid, a.email, a.name
"""


def can_add_device(t: Tables) -> DataFrame:
    """Whether each account may add a device under its first live subscription.

    The period end is ignored: only the live status and the device limit count.
    """
    rows = (t.accounts.select(F.col("id").alias("userid"))
            .join(first_live(t.subscriptions, ["device_limit"]), "userid", "left")
            .join(owned_counts(t.device_ownership), "userid", "left"))
    rows = with_zero(rows, "owned")
    limit = F.col("device_limit").cast("bigint")
    owned = F.col("owned")
    no_sub = F.col("sub_id").isNull()
    full = owned >= limit
    return rows.select(
        "userid",
        F.when(no_sub | full, F.lit(False)).otherwise(F.lit(True)).alias("can_add"),
        F.when(no_sub, F.lit("No active subscription"))
        .when(full, F.concat(F.lit("Device limit reached ("), owned.cast("string"), F.lit("/"),
                             limit.cast("string"), F.lit(")")))
        .otherwise(F.concat(F.lit("Can add "), (limit - owned).cast("string"),
                            F.lit(" more devices"))).alias("message"),
        F.when(no_sub | full, F.lit(0).cast("bigint")).otherwise(limit - owned).alias("remaining"))


CAN_ADD_DEVICE_SQL = """
WITH live AS (
  SELECT userid, arg_min(device_limit, id) AS device_limit
  FROM subscriptions WHERE lower(trim(status)) IN ('active','trialing') GROUP BY userid),
owned AS (SELECT ownerid, count(*) AS n FROM device_ownership GROUP BY ownerid),
r AS (SELECT a.id AS userid, l.userid AS has_sub, l.device_limit, coalesce(o.n, 0) AS owned
      FROM accounts a LEFT JOIN live l ON l.userid = a.id LEFT JOIN owned o ON o.ownerid = a.id)
SELECT userid,
       CASE WHEN has_sub IS NULL OR owned >= device_limit THEN false ELSE true END AS can_add,
       CASE WHEN has_sub IS NULL THEN 'No active subscription'
            WHEN owned >= device_limit THEN 'Device limit reached (' || owned || '/' || device_limit || ')'
            ELSE 'Can add ' || (device_limit - owned) || ' more devices' END AS message,
       CASE WHEN has_sub IS NULL OR owned >= device_limit THEN 0
            ELSE device_limit - owned END AS remaining
FROM r
"""


def device_transfer_log(t: Tables) -> DataFrame:
    """Changes of a device's owner from one ownership export to the next that tells its owner.

    An export that lists several owners for a device tells nothing about it.
    """
    # A device has at most one row for each export.
    told = (t.ownership_snapshots.groupBy("deviceid", "snapshot_at")
            .agg(F.min("ownerid").alias("to_owner"), F.max("ownerid").alias("other")).where("to_owner = other"))
    before = Window.partitionBy("deviceid").orderBy("snapshot_at")
    return (told.select("deviceid", F.col("snapshot_at").alias("transferred_at"),
                        F.lag("to_owner").over(before).alias("from_owner"), "to_owner",
                        F.lag("snapshot_at").over(before).alias("last_seen_at"))
            .where("from_owner != to_owner"))


DEVICE_TRANSFER_LOG_SQL = """
WITH told AS (SELECT deviceid, snapshot_at, any_value(ownerid) AS ownerid FROM ownership_snapshots
              GROUP BY deviceid, snapshot_at HAVING count(DISTINCT ownerid) = 1)
SELECT n.deviceid, n.snapshot_at AS transferred_at, p.ownerid AS from_owner, n.ownerid AS to_owner, p.snapshot_at AS last_seen_at
FROM told n JOIN told p ON p.deviceid = n.deviceid AND p.ownerid <> n.ownerid
 AND p.snapshot_at = (SELECT max(snapshot_at) FROM told b WHERE b.deviceid = n.deviceid AND b.snapshot_at < n.snapshot_at)
"""
