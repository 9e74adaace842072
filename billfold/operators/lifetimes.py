"""How long accounts stay subscribed, and how recurring revenue moves from month to month.

Subscribed time is a union of spans: overlapping rows of an account are merged by one
sweep over their start dates, without a row for each day.  Revenue and retention keep
only the months in which an account changes, and sum the changes over a calendar of
months, without a row for each account and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billfold.functions import is_live, norm, ts
from billfold.operators.common import broadcast_plans
from billfold.sources import Tables

AS_OF = "2025-01-01 00:00:00"


def merge_spans(spans: DataFrame, key: str) -> DataFrame:
    """The union of each key's spans ``[start, end)`` of whole numbers: disjoint spans with gaps between them.

    Spans with one start are reduced to the longest before the sweep, so a key has at
    most one row for each different start in it.
    """
    longest = spans.where("start < end").groupBy(key, "start").agg(F.max("end").alias("end"))
    before = Window.partitionBy(key).orderBy("start")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reach, F.lit(True)).cast("int")
    return (longest.withColumn("opens", opens).withColumn("number", F.sum("opens").over(before))
            .groupBy(key, "number").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("number"))


def subscribed_days(subscriptions: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Spans of dates, as days since 1970, on which at least one subscription of a ``userid`` runs.

    A row runs from its start date up to the date of its end: ``ended_at``, else ``canceled_at``
    if it is canceled, else the reporting day.  Nothing counts from the reporting day on.
    """
    end = F.coalesce("ended_at", F.when(norm("status") == "canceled", F.col("canceled_at")), ts(as_of))
    day = lambda at: F.unix_date(F.to_date(at))
    return merge_spans(subscriptions.select(
        "userid", day(F.col("start_date")).alias("start"), F.least(day(end), day(ts(as_of))).alias("end")), "userid")


def account_tenure(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Per account: first subscription start, days subscribed, plan changes and current status."""
    days = subscribed_days(t.subscriptions, as_of).groupBy("userid").agg(
        F.sum(F.col("end") - F.col("start")).cast("bigint").alias("days_subscribed"))
    rows = t.subscriptions.groupBy("userid").agg(
        F.min("start_date").alias("first_start"),
        F.min_by(norm("status"), F.struct(~F.coalesce(is_live("status"), F.lit(False)), F.col("id"))).alias("current_status"))
    changes = (t.subscription_history.where(F.col("event_type") == "plan_changed")
               .groupBy("userid").agg(F.count("*").alias("plan_changes")))
    accounts = t.accounts.select(F.col("id").alias("userid"))
    return (accounts.join(rows, "userid", "left").join(days, "userid", "left").join(changes, "userid", "left")
            .select("userid", "first_start", F.coalesce("days_subscribed", F.lit(0).cast("bigint")).alias("days_subscribed"),
                    F.coalesce("plan_changes", F.lit(0).cast("bigint")).alias("plan_changes"), "current_status"))


# The same with a row for each day.
ACCOUNT_TENURE_SQL = """
WITH s AS (SELECT *, lower(trim(status)) AS st, lower(trim(status)) IN ('active', 'trialing') AS live FROM subscriptions),
runs AS (SELECT userid, start_date::DATE AS a, least(coalesce(
             ended_at, CASE WHEN st = 'canceled' THEN canceled_at END, TIMESTAMP '2025-01-01')::DATE, DATE '2025-01-01') AS b
         FROM s WHERE start_date IS NOT NULL),
days AS (SELECT userid, count(DISTINCT d) AS n
         FROM (SELECT userid, unnest(range(a, b, INTERVAL 1 DAY)) AS d FROM runs WHERE a < b) GROUP BY userid),
rows AS (SELECT userid, min(start_date) AS first_start, first(st ORDER BY live DESC, id) AS current_status FROM s GROUP BY userid),
changes AS (SELECT userid, count(*) AS n FROM subscription_history WHERE event_type = 'plan_changed' GROUP BY userid)
SELECT a.id AS userid, first_start, coalesce(days.n, 0) AS days_subscribed, coalesce(changes.n, 0) AS plan_changes, current_status
FROM accounts a LEFT JOIN rows ON rows.userid = a.id LEFT JOIN days ON days.userid = a.id LEFT JOIN changes ON changes.userid = a.id
"""


def month_of(day: Column) -> Column:
    """The month of a date as months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def month_name(month: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"))


def retention_cohorts(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """How many accounts of each starting month are subscribed on at least one date of each later month."""
    last = month_of(F.date_sub(F.to_date(ts(as_of)), 1))
    month = lambda day: month_of(F.date_from_unix_date(day))
    days = subscribed_days(t.subscriptions, as_of).join(t.accounts.select(F.col("id").alias("userid")), "userid", "left_semi")
    stays = merge_spans(days.select("userid", month(F.col("start")).alias("start"),
                                    (month(F.col("end") - 1) + 1).alias("end")), "userid")
    cohorts = stays.groupBy("userid").agg(F.min("start").alias("cohort"))
    # An account counts from the month it comes, and no longer from the month after it leaves.
    moves = (stays.join(cohorts, "userid")
             .select("cohort", F.explode(F.array(F.struct(F.col("start").alias("month"), F.lit(1).alias("by")),
                                                 F.struct(F.col("end").alias("month"), F.lit(-1).alias("by")))).alias("move"))
             .groupBy("cohort", "move.month").agg(F.sum("move.by").alias("by")))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_accounts"))
    calendar = sizes.select("cohort", "cohort_accounts", F.explode(F.sequence("cohort", last)).alias("month"))
    so_far = Window.partitionBy("cohort").orderBy("month")
    return (calendar.join(moves, ["cohort", "month"], "left")
            .withColumn("retained", F.sum(F.coalesce("by", F.lit(0))).over(so_far))
            .select(month_name(F.col("cohort")).alias("cohort"), month_name(F.col("month")).alias("month"),
                    (F.col("month") - F.col("cohort")).cast("int").alias("months_since"), "cohort_accounts", "retained",
                    (100 * F.col("retained") / F.col("cohort_accounts")).cast("double").alias("retained_percent")))


# The same with a row for each account and day.
RETENTION_COHORTS_SQL = """
WITH runs AS (SELECT userid, start_date::DATE AS a, least(coalesce(
                  ended_at, CASE WHEN lower(trim(status)) = 'canceled' THEN canceled_at END, TIMESTAMP '2025-01-01')::DATE,
                  DATE '2025-01-01') AS b
              FROM subscriptions WHERE start_date IS NOT NULL AND userid IN (SELECT id FROM accounts)),
months AS (SELECT DISTINCT userid, date_trunc('month', d)::DATE AS m
           FROM (SELECT userid, unnest(range(a, b, INTERVAL 1 DAY)) AS d FROM runs WHERE a < b)),
cohorts AS (SELECT userid, min(m) AS c FROM months GROUP BY userid),
sizes AS (SELECT c, count(*) AS n FROM cohorts GROUP BY c),
calendar AS (SELECT c, n, unnest(range(c, DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS m FROM sizes),
kept AS (SELECT c, m, count(*) AS n FROM months JOIN cohorts USING (userid) GROUP BY c, m)
SELECT strftime(c, '%Y-%m') AS cohort, strftime(m, '%Y-%m') AS month, datediff('month', c, m)::INT AS months_since,
       calendar.n AS cohort_accounts, coalesce(kept.n, 0) AS retained, 100.0::DOUBLE * coalesce(kept.n, 0) / calendar.n AS retained_percent
FROM calendar LEFT JOIN kept USING (c, m)
"""


def revenue_movements(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Monthly recurring revenue, and how much of it was new, came back, grew, shrank or left.

    An account's revenue at a month's end is the price of the plan in its latest history row,
    if that row is active or trialing.  History rows without plan, status or time don't count.
    """
    prices = t.plans.groupBy(norm("plan_id").alias("plan")).agg(F.min_by("price", "id").alias("price"))
    last = month_of(F.to_date(ts(as_of))) - 1
    latest = F.max_by(F.struct(norm("plan_id").alias("plan"), is_live("status").alias("live")), F.struct("created_at", "id"))
    ends = (t.subscription_history.where("plan_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL")
            .groupBy("userid", month_of(F.to_date("created_at")).alias("month")).agg(latest.alias("latest")))
    first = ends.agg(F.min("month").alias("first"))
    revenue = F.when(F.col("latest.live"), F.coalesce("price", F.lit(0))).otherwise(0).cast("decimal(20,2)")
    known = (ends.where(F.col("month") <= last)
             .join(broadcast_plans(prices, t.plans), F.col("latest.plan") == F.col("plan"), "left")
             .select("userid", "month", revenue.alias("revenue")))
    # At most one row for each month of an account, however many history rows it has.
    before = Window.partitionBy("userid").orderBy("month")
    zero = F.lit(0).cast("decimal(20,2)")
    steps = known.select("month", "revenue", F.coalesce(F.lag("revenue").over(before), zero).alias("was"),
                         F.coalesce(F.max("revenue").over(before.rowsBetween(Window.unboundedPreceding, -1)) > 0,
                                    F.lit(False)).alias("paid_before"))
    now, was = F.col("revenue"), F.col("was")
    kinds = {"new_revenue": (was == 0) & ~F.col("paid_before"), "reactivated": (was == 0) & F.col("paid_before"),
             "expansion": (was > 0) & (now > was), "contraction": (now > 0) & (now < was), "churned": (now == 0) & (was > 0)}
    moved = steps.where(now != was).groupBy("month").agg(
        *(F.sum(F.when(holds, F.abs(now - was)).otherwise(zero)).alias(name) for name, holds in kinds.items()),
        F.sum(F.when(was == 0, 1).when(now == 0, -1).otherwise(0)).alias("joined"))
    # One row for each month of the calendar.
    months = first.where(F.col("first") <= last).select(F.explode(F.sequence("first", last)).alias("month"))
    so_far = Window.orderBy("month")
    rows = months.join(moved, "month", "left").select(
        "month", *(F.coalesce(name, zero).alias(name) for name in kinds), F.coalesce("joined", F.lit(0)).alias("joined"))
    change = sum((F.col(k) for k in ("reactivated", "expansion")), F.col("new_revenue")) - F.col("contraction") - F.col("churned")
    rows = rows.withColumn("change", change).withColumn("closing", F.sum("change").over(so_far))
    money = {"opening": F.col("closing") - F.col("change"), **{k: F.col(k) for k in kinds}, "closing": F.col("closing")}
    return rows.select(month_name(F.col("month")).alias("month"), *(v.cast("decimal(20,2)").alias(k) for k, v in money.items()),
                       F.sum("joined").over(so_far).cast("bigint").alias("subscribers"))


# The same with a row for each account and month.
REVENUE_MOVEMENTS_SQL = """
WITH h AS (SELECT *, date_trunc('month', created_at)::DATE AS m FROM subscription_history
           WHERE plan_id IS NOT NULL AND status IS NOT NULL AND created_at IS NOT NULL),
months AS (SELECT unnest(range((SELECT min(m) FROM h), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS m),
prices AS (SELECT lower(trim(plan_id)) AS plan, arg_min(price, id) AS price FROM plans GROUP BY 1),
latest AS (SELECT u.userid, months.m, lower(trim(arg_max(h.plan_id, (h.created_at, h.id)))) AS plan,
                  lower(trim(arg_max(h.status, (h.created_at, h.id)))) AS status
           FROM (SELECT DISTINCT userid FROM h) u, months JOIN h ON h.userid = u.userid AND h.m <= months.m
           GROUP BY u.userid, months.m),
ends AS (SELECT userid, m, CASE WHEN status IN ('active', 'trialing') THEN coalesce(price, 0) ELSE 0 END AS now
         FROM latest LEFT JOIN prices USING (plan)),
steps AS (SELECT m, now, coalesce(lag(now) OVER w, 0) AS was,
                 coalesce(max(now) OVER (PARTITION BY userid ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS top
          FROM ends WINDOW w AS (PARTITION BY userid ORDER BY m)),
sums AS (SELECT m, sum(was) AS opening, sum(CASE WHEN was = 0 AND top = 0 THEN now ELSE 0 END) AS new_revenue,
                sum(CASE WHEN was = 0 AND top > 0 THEN now ELSE 0 END) AS reactivated,
                sum(CASE WHEN was > 0 AND now > was THEN now - was ELSE 0 END) AS expansion,
                sum(CASE WHEN now > 0 AND now < was THEN was - now ELSE 0 END) AS contraction,
                sum(CASE WHEN now = 0 THEN was ELSE 0 END) AS churned, sum(now) AS closing, count_if(now > 0) AS subscribers
         FROM steps GROUP BY m)
SELECT strftime(m, '%Y-%m') AS month, opening, new_revenue, reactivated, expansion, contraction, churned, closing, subscribers
FROM sums
"""
