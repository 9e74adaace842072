"""Runnable jobs: each function takes a SparkSession and a folder of billing tables
(Parquet files named after the tables) and returns the job's result DataFrame
with default parameters.  Call the operator modules directly to pass others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billfold.operators import (analytics, audits, backfill, changes, conversion, customers, devices, events, feed, growth, lifetimes, merging,
                                missed, recognition, reconciliation, recovery, rejects, reports, requests, service, status, summaries)
from billfold.session import work_dir
from billfold.sources import Tables, load_tables
from billfold.sources.sinks import latest_batch, publish, read_published


def _t(spark: SparkSession, folder: str):
    return load_tables(spark, folder)


def _job(operator: Callable[[Tables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """An operator over a set of tables as a job over a folder that holds them."""
    @wraps(operator)
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return operator(load_tables(spark, folder))

    return run


# Account status view and its filters.
user_subscription_status = _job(status.user_subscription_status)
needs_attention = _job(status.needs_attention)
user_status_lookup = _job(status.user_status_lookup)
search_by_email = _job(status.search_by_email)
active_subscribers = _job(status.active_subscribers)
users_at_limit = _job(status.users_at_limit)
expiring_soon = _job(status.expiring_soon)
expired_subscriptions = _job(status.expired_subscriptions)

# Devices.
device_ownership_details = _job(devices.device_ownership_details)
devices_by_owner = _job(devices.devices_by_owner)
shared_devices = _job(devices.shared_devices)
orphaned_devices = _job(devices.orphaned_devices)
owned_vs_accessible = _job(devices.owned_vs_accessible)
devices_per_owner = _job(devices.devices_per_owner)
can_add_device = _job(devices.can_add_device)
device_transfer_log = _job(devices.device_transfer_log)

# Analytics.
subscription_analytics = _job(analytics.subscription_analytics)
revenue_totals = _job(analytics.revenue_totals)
monthly_trend = _job(analytics.monthly_trend)
churn_rate = _job(analytics.churn_rate)
plan_summary = _job(analytics.plan_summary)
plan_catalog = _job(analytics.plan_catalog)
billed_revenue_by_month = _job(analytics.billed_revenue_by_month)
revenue_movements = _job(lifetimes.revenue_movements)
account_tenure = _job(lifetimes.account_tenure)
retention_cohorts = _job(lifetimes.retention_cohorts)
payment_recovery = _job(recovery.payment_recovery)
revenue_recognition = _job(recognition.revenue_recognition)
checkout_conversion = _job(conversion.checkout_conversion)
limit_forecast = _job(growth.limit_forecast)

# Reports.
payment_issues = _job(reports.payment_issues)
trial_subscriptions = _job(reports.trial_subscriptions)
recent_changes = _job(reports.recent_changes)
plan_changes = _job(reports.plan_changes)
recent_signups = _job(reports.recent_signups)
user_history = _job(reports.user_history)
failed_events = _job(reports.failed_events)
customer_events = _job(reports.customer_events)
latest_events = _job(reports.latest_events)
latest_history = _job(reports.latest_history)

# Audits.
sync_audit = _job(audits.sync_audit)
limit_audit = _job(audits.limit_audit)
migration_issues = _job(audits.migration_issues)
subscription_roster = _job(audits.subscription_roster)
users_without_subscription = _job(audits.users_without_subscription)
unmigrated_users = _job(audits.unmigrated_users)
constraint_audit = _job(audits.constraint_audit)
duplicate_accounts = _job(customers.duplicate_accounts)
provider_reconciliation = _job(reconciliation.provider_reconciliation)
arrival_order_drift = _job(feed.arrival_order_drift)
missed_events = _job(missed.missed_events)

# Summaries.
system_health = _job(summaries.system_health)
subscription_health = _job(summaries.subscription_health)
migration_summary = _job(summaries.migration_summary)
state_summary = _job(summaries.state_summary)

# Backfills.
backfill_from_attributes = _job(backfill.backfill_from_attributes)
backfill_from_limits = _job(backfill.backfill_from_limits)
backfill_ownership = _job(backfill.backfill_ownership)
backfill_history = _job(backfill.backfill_history)


def strip_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.strip_attributes(_t(spark, folder)).select("id", "attributes")


attribute_profile = _job(backfill.attribute_profile)
start_date_preview = _job(backfill.start_date_preview)
migration_readiness = _job(backfill.migration_readiness)

ACCOUNT_SYNC_COLUMNS = ["id", "devicelimit", "expirationtime", "email", "attributes"]


def sync_entitlements(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.sync_entitlements(_t(spark, folder)).select(*ACCOUNT_SYNC_COLUMNS)


def bulk_sync(spark: SparkSession, folder: str) -> DataFrame:
    return backfill.bulk_sync(_t(spark, folder)).select(*ACCOUNT_SYNC_COLUMNS)


# Table changes.
def upsert_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    nxt, _, _ = changes.upsert_subscriptions(t, changes.snapshot_upserts(t))
    return nxt.select(*changes.CHANGE_COLUMNS)


def create_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return changes.create_subscriptions(_t(spark, folder)).select(*changes.CHANGE_COLUMNS)


def change_plan(spark: SparkSession, folder: str) -> DataFrame:
    return changes.change_plan(_t(spark, folder))[0].select(*changes.CHANGE_COLUMNS)


def set_cancellation(spark: SparkSession, folder: str) -> DataFrame:
    return changes.set_cancellation(_t(spark, folder))[0].select(*changes.CHANGE_COLUMNS)


def reactivate(spark: SparkSession, folder: str) -> DataFrame:
    return changes.reactivate(_t(spark, folder)).select(*changes.CHANGE_COLUMNS)


def end_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    return changes.end_subscriptions(_t(spark, folder))[0].select(*changes.CHANGE_COLUMNS)


def expire_past_due(spark: SparkSession, folder: str) -> DataFrame:
    return changes.expire_past_due(_t(spark, folder)).select(*changes.CHANGE_COLUMNS)


def derive_history(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return changes.derive_history(t.subscriptions, changes.expire_past_due(t))


append_history = _job(events.payment_history)
set_device_owner = _job(changes.set_device_owner)
remove_ownership = _job(changes.remove_ownership)


def purge_events(spark: SparkSession, folder: str) -> DataFrame:
    return changes.purge_events(_t(spark, folder)).select(
        "id", "stripe_event_id", "processed", "error_message", "created_at")


def cascade_delete(spark: SparkSession, folder: str) -> DataFrame:
    return changes.cascade_delete(_t(spark, folder))[1]


def patch_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return changes.patch_accounts(_t(spark, folder))[0].select(
        "id", "devicelimit", "disabled", "attributes")


provision_accounts = _job(events.provision_accounts)

# Billing events.
ingest_webhook_events = _job(events.ingested)
route_events = _job(events.route_events)


def event_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return events.event_ledger(_t(spark, folder)).select(*events.LEDGER_COLUMNS)


provider_objects = _job(events.provider_objects)
on_checkout_completed = _job(events.on_checkout_completed)
on_subscription_created = _job(events.on_subscription_created)
on_subscription_updated = _job(events.on_subscription_updated)
on_subscription_deleted = _job(events.on_subscription_deleted)
on_payment_failed = _job(events.on_payment_failed)
on_payment_succeeded = _job(events.on_payment_succeeded)
resolve_price = _job(events.resolve_price)
resolve_user = _job(events.resolve_user)
subscription_as_of = _job(events.subscription_as_of)

# Requests.
validate_checkout_requests = _job(requests.validate_checkout_requests)
resolve_plan = _job(requests.resolve_plan)
request_quota_audit = _job(requests.request_quota_audit)
service_levels = _job(service.service_levels)


# Multi-step jobs and streams.
def _published(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Publish one table as a batch of its own and read it back."""
    root = work_dir(spark, name)
    publish(spark, root, 1, {name: rows})
    return read_published(spark, root, name)


def rejected_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Store every rejected input with its reasons, and return what was stored."""
    return _published(spark, "rejected_inputs", rejects.rejected_inputs(_t(spark, folder)))


def account_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Store the account changes that the landed events demand, and return what was stored."""
    return _published(spark, "account_change_feed", feed.account_change_feed(_t(spark, folder)))


def merge_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six tables with duplicate accounts merged; returns what each surviving account holds."""
    tables, report = merging.merge_accounts(_t(spark, folder))
    root = work_dir(spark, "merged-accounts")
    publish(spark, root, 1, tables | {"merged": report})
    return read_published(spark, root, "merged")


def replay_billing_events(spark: SparkSession, folder: str) -> DataFrame:
    from billfold.plans import replay
    return replay.replay_billing_events(_t(spark, folder))


def run_backfill(spark: SparkSession, folder: str) -> DataFrame:
    from billfold.plans.backfill_run import run_backfill as run
    return run(_t(spark, folder)).report


def publish_billing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the migrated tables and the merged ledger as one committed batch and
    return the rows of each table in the newest committed batch."""
    from billfold.plans.backfill_run import run_backfill as run
    t = _t(spark, folder)
    migrated = run(t).tables
    tables = {"subscriptions": migrated.subscriptions, "accounts": migrated.accounts,
              "subscription_history": migrated.subscription_history,
              "device_ownership": migrated.device_ownership,
              "stripe_events": events.event_ledger(t)}
    root = work_dir(spark, "published")
    publish(spark, root, 1, tables)
    batch = latest_batch(spark, root)
    out = None
    for name in tables:
        part = read_published(spark, root, name, batch).agg(
            F.lit(batch).cast("bigint").alias("batch_id"), F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"))
        out = part if out is None else out.unionByName(part)
    return out


def stream_billing_events(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the landed webhook deliveries as a stream; returns the newest published
    subscriptions table."""
    from billfold.streaming import billing_stream

    out = billing_stream.run_to_end(_t(spark, folder), folder, work_dir(spark, "billing-stream"))
    return out["subscriptions"]


def stream_request_quota(spark: SparkSession, folder: str) -> DataFrame:
    """The request-quota audit over the access log read as a stream."""
    from billfold.streaming import quota_stream

    return quota_stream.run_to_end(spark, folder, work_dir(spark, "quota-stream"))
