"""When accounts that keep adding devices will reach their limit."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import is_live
from billfold.sources import Tables


def limit_forecast(t: Tables, days_back: int = 84) -> DataFrame:
    """Days until each growing account reaches its device limit, if it grows on evenly.

    Growth is what the latest ownership export lists more than the last one at least
    ``days_back`` days before it; without such an export there are no rows.  An export that
    lists several owners for a device counts it for none.
    """
    exports = t.ownership_snapshots
    latest = exports.agg(F.max("snapshot_at")).first()[0]
    base = latest and exports.where(F.col("snapshot_at") <= F.lit(latest - timedelta(days=days_back))).agg(F.max("snapshot_at")).first()[0]
    is_latest, is_base = (F.col("snapshot_at") == F.lit(at).cast("timestamp_ntz") for at in (latest, base))
    told = (exports.where(is_latest | is_base).groupBy("deviceid", "snapshot_at")
            .agg(F.min("ownerid").alias("userid"), F.max("ownerid").alias("other")).where("userid = other"))
    owned = told.groupBy("userid").agg(F.count_if(is_base).alias("owned_before"), F.count_if(is_latest).alias("owned"))
    limits = t.subscriptions.where(is_live()).groupBy("userid").agg(F.min_by("device_limit", "id").alias("device_limit"))
    days = (latest.date() - base.date()).days if base else None
    return (owned.join(limits, "userid").where(F.lit(base is not None) & (F.col("owned") > F.col("owned_before")) & (F.col("owned") < F.col("device_limit")))
            .withColumns({"room": (F.col("device_limit") - F.col("owned")) * F.lit(days), "grown": F.col("owned") - F.col("owned_before")})
            .select("userid", "owned_before", "owned", "device_limit", F.expr("(room + grown - 1) DIV grown").alias("days_left")))


LIMIT_FORECAST_SQL = """
WITH latest AS (SELECT max(snapshot_at) AS seen FROM ownership_snapshots),
base AS (SELECT max(snapshot_at) AS seen FROM ownership_snapshots WHERE snapshot_at <= (SELECT seen FROM latest) - INTERVAL 84 DAY),
told AS (SELECT deviceid, snapshot_at, any_value(ownerid) AS userid FROM ownership_snapshots
         GROUP BY deviceid, snapshot_at HAVING count(DISTINCT ownerid) = 1),
owned AS (SELECT userid, count_if(snapshot_at = base.seen) AS owned_before, count_if(snapshot_at = latest.seen) AS owned,
                 datediff('day', any_value(base.seen)::DATE, any_value(latest.seen)::DATE) AS days
          FROM told, latest, base GROUP BY userid),
limits AS (SELECT userid, arg_min(device_limit, id) AS device_limit FROM subscriptions
           WHERE lower(trim(status)) IN ('active', 'trialing') GROUP BY userid)
SELECT userid, owned_before, owned, device_limit,
       ceil((device_limit - owned) * days / (owned - owned_before))::BIGINT AS days_left
FROM owned JOIN limits USING (userid) WHERE owned > owned_before AND owned < device_limit AND days IS NOT NULL
"""
