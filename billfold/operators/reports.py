"""Subscription, history and ledger reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.functions import calendar_days, norm, ts
from billfold.sources import Tables


def _emails(t: Tables) -> DataFrame:
    return t.accounts.select(F.col("id").alias("userid"), "email")


def payment_issues(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Past-due or unpaid subscriptions, most overdue first."""
    return (t.subscriptions.filter(norm("status").isin("past_due", "unpaid"))
            .join(_emails(t), "userid", "inner")
            .select("id", "userid", "email", "plan_id", "status", "current_period_end",
                    calendar_days(F.col("current_period_end"), ts(as_of)).alias("days_overdue"))
            .orderBy(F.col("days_overdue").desc_nulls_last(), "id"))


PAYMENT_ISSUES_SQL = """
SELECT s.id, s.userid, a.email, s.plan_id, s.status, s.current_period_end,
       CAST(date_diff('day', CAST(s.current_period_end AS DATE), DATE '2025-01-01') AS INTEGER)
         AS days_overdue
FROM subscriptions s JOIN accounts a ON a.id = s.userid
WHERE lower(trim(s.status)) IN ('past_due', 'unpaid')
"""


def trial_subscriptions(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Trialing subscriptions with days left (negative once the trial is over)."""
    return (t.subscriptions.filter(norm("status") == "trialing")
            .join(_emails(t), "userid", "inner")
            .select("id", "userid", "email", "plan_id", "trial_end",
                    calendar_days(ts(as_of), F.col("trial_end")).alias("days_remaining"))
            .orderBy(F.col("trial_end").asc_nulls_first(), "id"))


TRIAL_SUBSCRIPTIONS_SQL = """
SELECT s.id, s.userid, a.email, s.plan_id, s.trial_end,
       CAST(date_diff('day', DATE '2025-01-01', CAST(s.trial_end AS DATE)) AS INTEGER)
         AS days_remaining
FROM subscriptions s JOIN accounts a ON a.id = s.userid
WHERE lower(trim(s.status)) = 'trialing'
"""


def recent_changes(t: Tables, as_of: str = AS_OF, hours: int = 24) -> DataFrame:
    """History rows from ``hours`` before ``as_of`` on, newest first."""
    since = ts(as_of) - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (t.subscription_history.filter(F.col("created_at") >= since)
            .join(_emails(t), "userid", "inner")
            .select("id", "email", "event_type", "plan_id", "status", "description", "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


RECENT_CHANGES_SQL = """
SELECT h.id, a.email, h.event_type, h.plan_id, h.status, h.description, h.created_at
FROM subscription_history h JOIN accounts a ON a.id = h.userid
WHERE h.created_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 24 HOUR
"""


def plan_changes(t: Tables) -> DataFrame:
    """Plan-change history rows with the old and new plan from their metadata."""
    return (t.subscription_history.filter(F.col("event_type") == "plan_changed")
            .join(_emails(t), "userid", "inner")
            .select("id", "email",
                    F.get_json_object("metadata", "$.old_plan").alias("from_plan"),
                    F.get_json_object("metadata", "$.new_plan").alias("to_plan"),
                    "created_at")
            .orderBy(F.col("created_at").desc(), "id"))


PLAN_CHANGES_SQL = """
SELECT h.id, a.email,
       CASE WHEN json_valid(h.metadata) THEN h.metadata ->> '$.old_plan' END AS from_plan,
       CASE WHEN json_valid(h.metadata) THEN h.metadata ->> '$.new_plan' END AS to_plan,
       h.created_at
FROM subscription_history h JOIN accounts a ON a.id = h.userid
WHERE h.event_type = 'plan_changed'
"""


def recent_signups(t: Tables, as_of: str = AS_OF, days: int = 30) -> DataFrame:
    """Subscriptions created in the ``days`` before ``as_of``, newest first."""
    since = ts(as_of) - F.expr(f"INTERVAL {int(days)} DAYS")
    return (t.subscriptions.filter(F.col("created_at") >= since)
            .join(_emails(t), "userid", "inner")
            .select("id", "userid", "email", "plan_id", "status", "created_at")
            .orderBy(F.col("created_at").desc(), "id"))


RECENT_SIGNUPS_SQL = """
SELECT s.id, s.userid, a.email, s.plan_id, s.status, s.created_at
FROM subscriptions s JOIN accounts a ON a.id = s.userid
WHERE s.created_at >= TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
"""


def user_history(t: Tables, userid: int = 3) -> DataFrame:
    """One account's history trail, newest first.  The user filter reaches the scan."""
    return (t.subscription_history.filter(F.col("userid") == F.lit(userid).cast("bigint"))
            .select("id", "created_at", "event_type", "plan_id", "status", "description")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


USER_HISTORY_SQL = """
SELECT id, created_at, event_type, plan_id, status, description
FROM subscription_history WHERE userid = 3
"""


def failed_events(t: Tables) -> DataFrame:
    """Ledger events not processed, or carrying an error, newest first."""
    ev = t.stripe_events
    return (ev.filter(~F.coalesce(F.col("processed"), F.lit(False))
                      | F.col("error_message").isNotNull())
            .select("id", "stripe_event_id", "event_type", "error_message", "created_at", "payload")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


FAILED_EVENTS_SQL = """
SELECT id, stripe_event_id, event_type, error_message, created_at, payload
FROM stripe_events WHERE processed IS NOT TRUE OR error_message IS NOT NULL
"""


def customer_events(t: Tables, customer: str | None = None, default_userid: int = 3) -> DataFrame:
    """All ledger events of one provider customer, newest first.

    Without ``customer`` the customer is that of the lowest-id subscription of
    account ``default_userid``; it is looked up with a one-row join, not on the
    driver.
    """
    if customer is not None:
        wanted = t.spark.createDataFrame([(customer,)], "stripe_customer_id STRING")
    else:
        wanted = (t.subscriptions.filter(F.col("userid") == F.lit(default_userid).cast("bigint"))
                  .agg(F.min_by("stripe_customer_id", "id").alias("stripe_customer_id")))
    # ``wanted`` is one row by construction (a literal or a global aggregate).
    return (t.stripe_events.join(F.broadcast(wanted), "stripe_customer_id", "left_semi")
            .select("id", "stripe_event_id", "event_type", "processed", "error_message",
                    "created_at")
            .orderBy(F.col("created_at").desc(), F.col("id").desc()))


CUSTOMER_EVENTS_SQL = """
SELECT id, stripe_event_id, event_type, processed, error_message, created_at
FROM stripe_events
WHERE stripe_customer_id = (SELECT arg_min(stripe_customer_id, id) FROM subscriptions
                            WHERE userid = 3)
"""


def latest_events(t: Tables, k: int = 50) -> DataFrame:
    """The ``k`` newest ledger events (a top-k report)."""
    return (t.stripe_events
            .select("id", "stripe_event_id", "event_type", "userid", "processed", "created_at",
                    "processed_at")
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
            .limit(k))


LATEST_EVENTS_SQL = """
SELECT id, stripe_event_id, event_type, userid, processed, created_at, processed_at
FROM stripe_events ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 50
"""


def latest_history(t: Tables, k: int = 10) -> DataFrame:
    """The ``k`` newest history rows (a top-k report)."""
    return (t.subscription_history
            .select("id", "userid", "subscription_id", "plan_id", "status", "event_type",
                    "description", "metadata", "created_at")
            .orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
            .limit(k))


LATEST_HISTORY_SQL = """
SELECT id, userid, subscription_id, plan_id, status, event_type, description, metadata, created_at
FROM subscription_history ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 10
"""
