"""Merge the accounts of one customer into one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billfold.functions import is_live
from billfold.operators.customers import duplicate_accounts
from billfold.session import materialize
from billfold.sources import Tables

# Columns that hold account ids.
OWNERS = {"subscriptions": ("userid",), "device_ownership": ("ownerid", "transferred_from"), "subscription_history": ("userid",),
          "stripe_events": ("userid",)}


def merge_accounts(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """The six tables after each group of duplicate accounts became its lowest account, and one row for each group.

    A merged account has access to each device once.  Rows of other accounts stay as they are.
    """
    groups = materialize(duplicate_accounts(t).select("userid", "surviving_userid"))

    def moved(rows: DataFrame, column: str) -> DataFrame:
        survivors = groups.select(F.col("userid").alias("_old"), F.col("surviving_userid").alias("_new"))
        return rows.join(survivors, F.col(column) == F.col("_old"), "left")

    tables = {}
    for name, columns in OWNERS.items():
        rows = getattr(t, name)
        for column in columns:
            rows = moved(rows, column).withColumn(column, F.coalesce("_new", column)).drop("_old", "_new")
        tables[name] = rows
    access = moved(t.device_access, "userid")
    tables["device_access"] = (access.where("_new IS NULL").select("userid", "deviceid").unionAll(
        access.where("_new IS NOT NULL").select("_new", "deviceid").distinct()))
    gone = groups.where("userid != surviving_userid")
    tables["accounts"] = t.accounts.join(gone.select(F.col("userid").alias("id")), "id", "left_anti").select(*t.accounts.columns)

    report = gone.groupBy("surviving_userid").agg(F.sort_array(F.collect_list("userid")).alias("merged_userids"))

    def held(table: str, owner: str, **counts: Column) -> DataFrame:
        return tables[table].groupBy(F.col(owner).alias("surviving_userid")).agg(*(c.alias(n) for n, c in counts.items()))

    every = F.count("*")
    for part in (held("subscriptions", "userid", subscriptions=every, live_subscriptions=F.count_if(is_live())),
                 held("device_ownership", "ownerid", owned_devices=every), held("device_access", "userid", accessible_devices=every),
                 held("subscription_history", "userid", history_rows=every)):
        report = report.join(part, "surviving_userid", "left")
    return tables, report.fillna(0)
