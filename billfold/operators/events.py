"""Billing events: resolution of plans, users and subscription snapshots, routing
to handlers with an outcome, handler commands and the provider-event ledger.

Each event type maps to a handler; an event is applied, unhandled, skipped with a
reason, or failed.  Lookups are joins against one-row-per-key frames, so an
account or email that owns many events does not multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold.functions import epoch_ts, hashed_id, iso_millis
from billfold.operators.common import broadcast_plans, plan_dim
from billfold.operators.scan import carry_both_ways, split_hot_buckets
from billfold.operators.tablecols import conform
from billfold.session import materialize
from billfold.sources import Tables
from billfold.sources.webhooks import EVENT_COLUMNS, ingest_webhook_events

CHECKOUT = "checkout.session.completed"
SUB_CREATED = "customer.subscription.created"
SUB_UPDATED = "customer.subscription.updated"
SUB_DELETED = "customer.subscription.deleted"
PAY_FAILED = "invoice.payment_failed"
PAY_SUCCEEDED = "invoice.payment_succeeded"
HANDLED = (CHECKOUT, SUB_CREATED, SUB_UPDATED, SUB_DELETED, PAY_FAILED, PAY_SUCCEEDED)


# What an event keeps of the subscription snapshot current at its time.
SNAPSHOT = ("struct<observed_at: timestamp_ntz, status: string, price_id: string, current_period_end: bigint, "
            "cancel_at_period_end: boolean, current_period_start: bigint, trial_start: bigint, trial_end: bigint, "
            "canceled_at: bigint, customer: string>")


def events(t: Tables) -> DataFrame:
    """Parsed billing events of the landed webhook deliveries."""
    return ingest_webhook_events(t.webhook_events)


def price_plans(plans: DataFrame) -> DataFrame:
    """One plan per provider price id; the lowest plan row id wins a shared price."""
    return (plans.filter(F.col("stripe_price_id").isNotNull())
            .groupBy(F.col("stripe_price_id").alias("price_key"))
            .agg(F.min_by(F.struct(F.col("plan_id"), F.col("device_limit")), F.col("id"))
                 .alias("p"))
            .select("price_key", F.col("p.plan_id").alias("resolved_plan_id"),
                    F.col("p.device_limit").alias("plan_device_limit")))


def resolve_price_frame(snapshots: DataFrame, plans: DataFrame) -> DataFrame:
    """Snapshots with ``price_id`` (first item) and the plan it names."""
    price = F.try_element_at(F.col("items"), F.lit(1))["price_id"]
    return (snapshots.withColumn("price_id", price)
            .join(broadcast_plans(price_plans(plans), plans), F.col("price_id") == F.col("price_key"), "left")
            .drop("price_key"))


def resolve_price(t: Tables) -> DataFrame:
    """The plan of each subscription snapshot, by the price id of its first item."""
    return resolve_price_frame(t.subscription_snapshots, t.plans).select(
        "id", "observed_at", "price_id", "resolved_plan_id")


RESOLVE_PRICE_SQL = """
WITH pp AS (SELECT stripe_price_id, arg_min(plan_id, id) AS plan_id FROM plans
            WHERE stripe_price_id IS NOT NULL GROUP BY stripe_price_id)
SELECT s.id, s.observed_at, s.items[1].price_id AS price_id, pp.plan_id AS resolved_plan_id
FROM subscription_snapshots s LEFT JOIN pp ON pp.stripe_price_id = s.items[1].price_id
"""


def accounts_by_email(accounts: DataFrame) -> DataFrame:
    """One row per exact email: the lowest account id and how many accounts share it."""
    return (accounts.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("email_key"))
            .agg(F.min("id").alias("userid"), F.count(F.lit(1)).alias("matches")))


def resolve_user_frame(ev: DataFrame, accounts: DataFrame) -> DataFrame:
    return ev.join(accounts_by_email(accounts), F.col("customer_email") == F.col("email_key"),
                   "left").drop("email_key")


def resolve_user(t: Tables) -> DataFrame:
    """The account of each parsed event by exact, case-sensitive email."""
    rows = resolve_user_frame(events(t), t.accounts)
    return rows.select("event_id", "customer_email", "userid",
                       F.coalesce(F.col("matches"), F.lit(0)).cast("bigint").alias("matches"))


def subscription_as_of_frame(ev: DataFrame, snapshots: DataFrame,
                             bucket_hours: int = 24 * 7) -> DataFrame:
    """For each checkout event with a subscription, the snapshot of that subscription
    current at the event: the latest at or before ``created``, else the earliest after.

    An as-of join: event markers and snapshots are stacked per subscription id
    and ordered by time; one scan carries the snapshot before and the snapshot
    after each marker, so no event is paired with every snapshot.
    """
    snap_struct = F.struct("observed_at", "status", "price_id", "current_period_end",
                           "cancel_at_period_end", "current_period_start", "trial_start",
                           "trial_end", "canceled_at", "customer")
    price = F.try_element_at(F.col("items"), F.lit(1))["price_id"]
    # One snapshot per (id, time): ties go to the smallest status, then period end.
    snaps = (snapshots.withColumn("price_id", price)
             .groupBy(F.col("id").alias("sub"), F.col("observed_at").alias("at"))
             .agg(F.min_by(snap_struct, F.struct("status", "current_period_end")).alias("snap"))
             .select("sub", "at", F.lit(0).alias("kind"), F.lit(None).cast("string")
                     .alias("event_id"), "snap"))
    marks = (ev.filter((F.col("event_type") == CHECKOUT) & F.col("subscription").isNotNull())
             .select(F.col("subscription").alias("sub"), F.col("created").alias("at"),
                     F.lit(1).alias("kind"), "event_id",
                     F.lit(None).cast(snaps.schema["snap"].dataType).alias("snap")))
    stacked = split_hot_buckets(snaps.unionByName(marks), "sub", "at", bucket_hours) \
        .withColumn("micros", F.unix_micros(F.col("at").cast("timestamp")))
    # Snapshots sort before markers at the same time, so ``snap__last`` is the
    # latest snapshot at or before the event and ``snap__next`` the earliest after.
    scanned = carry_both_ways(stacked, "sub", "bucket", ["micros", "kind", "event_id"], ["snap"])
    return scanned.filter(F.col("kind") == 1).select(
        "event_id", F.col("sub").alias("subscription"),
        F.coalesce("snap__last", "snap__next").alias("snap"))


def subscription_as_of(t: Tables) -> DataFrame:
    rows = subscription_as_of_frame(events(t), t.subscription_snapshots)
    return rows.select("event_id", "subscription", F.col("snap").isNotNull().alias("found"),
                       F.col("snap.observed_at").alias("observed_at"),
                       F.col("snap.status").alias("status"),
                       F.col("snap.price_id").alias("price_id"),
                       F.col("snap.current_period_end").alias("current_period_end"),
                       F.col("snap.cancel_at_period_end").alias("cancel_at_period_end"))


def routed_frame(t: Tables, ev: DataFrame | None = None, only: str | None = None) -> DataFrame:
    """Every parsed event with its handler, outcome, reason, account and plan, plus the
    fields the handlers read.

    With ``only``, just the events of that type; other than checkouts need no snapshots.
    """
    ev = events(t) if ev is None else ev
    kind = F.col("event_type")
    if only:
        ev = ev.filter(kind == only)
    if only in (None, CHECKOUT):
        # Read twice, by the as-of join and beside it; the bodies are parsed once.
        ev = materialize(ev)
        as_of = subscription_as_of_frame(ev, t.subscription_snapshots).select(
            "event_id", F.col("snap").alias("asof"))
        rows = resolve_user_frame(ev, t.accounts).join(as_of, "event_id", "left")
    else:
        rows = resolve_user_frame(ev, t.accounts).withColumn("asof", F.lit(None).cast(SNAPSHOT))
    prices = broadcast_plans(price_plans(t.plans), t.plans)
    plan_price = F.when(kind == CHECKOUT, F.col("asof.price_id")).otherwise(F.col("price_id"))
    rows = rows.withColumn("plan_price", plan_price) \
        .join(prices, F.col("plan_price") == F.col("price_key"), "left").drop("price_key")
    is_sub = kind.isin(SUB_CREATED, SUB_UPDATED, SUB_DELETED)
    is_invoice = kind.isin(PAY_FAILED, PAY_SUCCEEDED)
    no_plan = F.col("resolved_plan_id").isNull()
    meta_email = F.col("metadata")["userEmail"]
    outcome = (F.when(~kind.isin(*HANDLED), F.lit("unhandled"))
               .when((kind == CHECKOUT) & F.col("subscription").isNull(), F.lit("skipped"))
               .when((kind == CHECKOUT) & F.col("asof").isNull(), F.lit("failed"))
               .when((kind == CHECKOUT) & no_plan, F.lit("skipped"))
               .when(is_sub & (kind != SUB_DELETED) & no_plan, F.lit("skipped"))
               .when(is_sub & (meta_email.isNull() | (meta_email == "")), F.lit("skipped"))
               .when((is_sub | is_invoice) & F.col("userid").isNull(), F.lit("skipped"))
               .otherwise(F.lit("applied")))
    reason = (F.when(~kind.isin(*HANDLED), F.lit(None))
              .when((kind == CHECKOUT) & F.col("subscription").isNull(), F.lit("no_subscription"))
              .when((kind == CHECKOUT) & F.col("asof").isNull(), F.lit("snapshot_missing"))
              .when((kind == CHECKOUT) & no_plan, F.lit("unknown_price"))
              .when(is_sub & (kind != SUB_DELETED) & no_plan, F.lit("unknown_price"))
              .when(is_sub & (meta_email.isNull() | (meta_email == "")), F.lit("no_email"))
              .when((is_sub | is_invoice) & F.col("userid").isNull(), F.lit("unknown_user")))
    return rows.withColumns({
        "handler": F.when(kind.isin(*HANDLED), kind),
        "outcome": outcome, "reason": reason,
        "resolved_userid": F.col("userid"),
        "plan_id": F.col("resolved_plan_id")})


ROUTE_COLUMNS = ["event_id", "event_type", "handler", "outcome", "reason", "resolved_userid",
                 "plan_id"]


def route_events(t: Tables) -> DataFrame:
    return routed_frame(t).select(*ROUTE_COLUMNS)


def _applied(t: Tables, kind: str, routed: DataFrame | None = None) -> DataFrame:
    routed = routed_frame(t, only=kind) if routed is None else routed
    return routed.filter((F.col("event_type") == kind) & (F.col("outcome") == "applied"))


def _command(rows: DataFrame, **cols) -> DataFrame:
    base = {"event_id": F.col("event_id"), "userid": F.col("resolved_userid"),
            "created": F.col("created")}
    base.update(cols)
    return rows.select(*[c.alias(k) for k, c in base.items()])


def _null(kind: str) -> F.Column:
    return F.lit(None).cast(kind)


def field_writes() -> dict[str, F.Column]:
    """What an applied event writes to its account, by field; NULL writes nothing.

    ``devicelimit`` and ``disabled`` are columns of the account, the others billing attributes.
    """
    kind, created = F.col("event_type"), iso_millis(F.col("created"))
    checkout, updated, deleted = kind == CHECKOUT, kind == SUB_UPDATED, kind == SUB_DELETED
    return {
        "devicelimit": F.when(kind.isin(SUB_CREATED, SUB_UPDATED), F.col("plan_device_limit")).when(deleted, F.lit(0)),
        "disabled": F.when(kind.isin(SUB_CREATED, PAY_SUCCEEDED) | (updated & (F.col("status") == "active")), F.lit(False))
        .when(deleted, F.lit(True)),
        "stripeCustomerId": F.when(checkout, F.col("customer")),
        "stripeSubscriptionId": F.when(checkout, F.col("subscription")),
        "subscriptionPlan": F.when(kind.isin(CHECKOUT, SUB_CREATED, SUB_UPDATED), F.col("resolved_plan_id")),
        "subscriptionStatus": F.when(kind.isin(CHECKOUT, PAY_SUCCEEDED), F.lit("active")).when(updated, F.col("status"))
        .when(deleted, F.lit("canceled")).when(kind == PAY_FAILED, F.lit("payment_failed")),
        "subscriptionStartDate": F.when(checkout, created),
        "lastPaymentAttempt": F.when(kind == PAY_FAILED, created),
        "lastPaymentDate": F.when(kind == PAY_SUCCEEDED, created),
    }


def on_subscription_created(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Applied subscription-created events as commands: upsert, plan limit on the
    account, plan attribute, account enabled whatever the status."""
    return _command(_applied(t, SUB_CREATED, routed), plan_id=F.col("plan_id"),
                    status=F.col("status"), set_devicelimit=F.col("plan_device_limit"),
                    set_disabled=F.lit(False), attr_status=_null("string"), history_type=_null("string"))


def on_subscription_updated(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Applied subscription-updated events: upsert with cancellation, the plan's limit
    even when unpaid, plan and status attributes, enabled only when exactly active."""
    return _command(_applied(t, SUB_UPDATED, routed), plan_id=F.col("plan_id"),
                    status=F.col("status"), set_devicelimit=F.col("plan_device_limit"),
                    set_disabled=F.when(F.col("status") == "active", F.lit(False)),
                    attr_status=F.col("status"), history_type=_null("string"),
                    cancel_at_period_end=F.coalesce(F.col("cancel_at_period_end"), F.lit(False)),
                    canceled_at=epoch_ts(F.col("canceled_at")))


def on_subscription_deleted(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Applied subscription-deleted events: end all the user's subscriptions, disable
    the account and zero its limit."""
    return _command(_applied(t, SUB_DELETED, routed), plan_id=_null("string"),
                    status=F.lit("canceled"), set_devicelimit=F.lit(0),
                    set_disabled=F.lit(True), attr_status=F.lit("canceled"),
                    history_type=F.lit("subscription_ended"))


def on_payment_failed(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Applied failed-payment invoices: status attribute, last attempt, history row."""
    return _command(_applied(t, PAY_FAILED, routed), plan_id=_null("string"), status=_null("string"),
                    set_devicelimit=_null("int"), set_disabled=_null("boolean"),
                    attr_status=F.lit("payment_failed"), history_type=F.lit("payment_failed"),
                    amount_cents=F.col("amount_due"), invoice_id=F.col("object_id"),
                    last_payment_attempt=iso_millis(F.col("created")))


def on_payment_succeeded(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Applied paid invoices: status attribute active, last payment date, account
    enabled (even after a deletion), history row."""
    return _command(_applied(t, PAY_SUCCEEDED, routed), plan_id=_null("string"), status=_null("string"),
                    set_devicelimit=_null("int"), set_disabled=F.lit(False),
                    attr_status=F.lit("active"), history_type=F.lit("payment_succeeded"),
                    amount_cents=F.col("amount_paid"), invoice_id=F.col("object_id"),
                    last_payment_date=iso_millis(F.col("created")))


def on_checkout_completed(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """Applied checkouts as commands: provision the account when the email is new,
    upsert the subscription from the as-of snapshot, and write five attributes
    (customer and subscription ids, plan, status ``active``, start time).  A
    disabled account is not re-enabled."""
    rows = _applied(t, CHECKOUT, routed)
    new_id = provisioned_id(F.col("customer_email"))
    return _command(
        rows, userid=F.coalesce(F.col("resolved_userid"), new_id),
        provision=F.col("resolved_userid").isNull(),
        email=F.col("customer_email"),
        plan_id=F.col("plan_id"), status=F.col("asof.status"),
        device_limit=F.col("plan_device_limit"),
        stripe_customer_id=F.col("customer"), stripe_subscription_id=F.col("subscription"),
        current_period_start=epoch_ts(F.col("asof.current_period_start")),
        current_period_end=epoch_ts(F.col("asof.current_period_end")),
        trial_start=epoch_ts(F.col("asof.trial_start")),
        trial_end=epoch_ts(F.col("asof.trial_end")),
        set_devicelimit=_null("int"), set_disabled=_null("boolean"), attr_status=F.lit("active"),
        attr_patch=F.to_json(F.struct(
            F.col("customer").alias("stripeCustomerId"),
            F.col("subscription").alias("stripeSubscriptionId"),
            F.col("plan_id").alias("subscriptionPlan"),
            F.lit("active").alias("subscriptionStatus"),
            iso_millis(F.col("created")).alias("subscriptionStartDate"))),
        history_type=_null("string"))


def provisioned_id(email: F.Column) -> F.Column:
    """The id given to an account created for a new checkout email."""
    return hashed_id(F.lit("account"), email)


def provision_accounts(t: Tables, ev: DataFrame | None = None) -> DataFrame:
    """One new enabled, non-admin account per checkout email that matches no account.

    The earliest checkout for the email names the account (``userName``, else
    the part before '@') and sets its limit (``deviceLimit``; -1 when missing,
    unparseable or 0).  No password is stored.
    """
    ev = events(t) if ev is None else ev
    checkouts = ev.filter((F.col("event_type") == CHECKOUT) & F.col("customer_email").isNotNull())
    fresh = checkouts.join(t.accounts.select(F.col("email").alias("customer_email")),
                           "customer_email", "left_anti")
    first = fresh.groupBy("customer_email").agg(
        F.min_by(F.col("metadata"), F.struct("created", "event_id")).alias("meta"))
    limit = F.col("meta")["deviceLimit"].try_cast("int")
    return first.select(
        provisioned_id(F.col("customer_email")).alias("id"),
        F.col("customer_email").alias("email"),
        F.coalesce(F.col("meta")["userName"],
                   F.substring_index(F.col("customer_email"), "@", 1)).alias("name"),
        F.when(limit.isNull() | (limit == 0), F.lit(-1)).otherwise(limit).alias("devicelimit"),
        F.lit(False).alias("administrator"), F.lit(False).alias("disabled"))


def provider_objects(t: Tables, ev: DataFrame | None = None) -> DataFrame:
    """Latest view of each checkout session and provider subscription from the events."""
    ev = events(t) if ev is None else ev
    kinds = ev.filter(F.col("object_kind").isin("checkout.session", "subscription"))
    is_session = F.col("object_kind") == "checkout.session"
    meta = F.get_json_object("object_json", "$.metadata")  # values keep their JSON types
    view = F.struct(
        F.col("status"),
        F.col("customer"),
        F.when(is_session, F.get_json_object("object_json", "$.customer_email"))
        .alias("customer_email"),
        F.when(is_session, F.col("subscription")).alias("subscription"),
        F.when(~is_session, epoch_ts(F.col("current_period_end"))).alias("current_period_end"),
        F.when(~is_session, F.col("cancel_at_period_end")).alias("cancel_at_period_end"),
        F.when(F.col("metadata").isNotNull(), meta).alias("metadata"),
        F.col("event_id"))
    latest = kinds.groupBy(F.col("object_kind").alias("kind"), "object_id").agg(
        F.max_by(view, F.struct("created", "event_id")).alias("v"))
    return latest.select("kind", "object_id", "v.status", "v.customer", "v.customer_email",
                         "v.subscription", "v.current_period_end", "v.cancel_at_period_end",
                         "v.metadata", "v.event_id")


def event_ledger(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """The provider-event ledger with newly landed events merged in, one row per id.

    Earlier ledger rows stay unchanged; unseen ids are appended with the first
    arrival as their creation time, the last as their processing time, and the
    routing outcome.
    """
    routed = routed_frame(t) if routed is None else routed
    fresh = routed.join(t.stripe_events.select(F.col("stripe_event_id").alias("event_id")),
                        "event_id", "left_anti")
    ref = F.when(F.col("object_kind") == "subscription", F.col("object_id")) \
        .otherwise(F.col("subscription"))
    new_rows = fresh.select(
        hashed_id(F.lit("ledger"), F.col("event_id")).alias("id"),
        F.col("event_id").alias("stripe_event_id"), "event_type",
        F.col("customer").alias("stripe_customer_id"),
        F.col("object_id").alias("stripe_subscription_id"),
        F.lit(None).cast("bigint").alias("userid"), F.col("object_json").alias("payload"),
        (F.col("outcome") != "failed").alias("processed"),
        F.when(F.col("outcome") == "failed", F.col("reason")).alias("error_message"),
        F.col("first_received_at").alias("created_at"),
        F.col("last_received_at").alias("processed_at"),
        ref.alias("subscription_ref"), "resolved_userid", "outcome")
    extra = ("subscription_ref", "resolved_userid", "outcome")
    old = t.stripe_events.select("*", *[F.lit(None).cast(new_rows.schema[c].dataType).alias(c)
                                        for c in extra])
    return old.unionByName(conform(new_rows, "stripe_events", extra))


LEDGER_COLUMNS = ["stripe_event_id", "event_type", "stripe_customer_id", "stripe_subscription_id",
                  "userid", "processed", "error_message", "created_at", "processed_at",
                  "subscription_ref", "resolved_userid", "outcome", "id"]


def payment_history(t: Tables, routed: DataFrame | None = None) -> DataFrame:
    """One payment history row per applied invoice event, stamped with the plan and
    status of the user's lowest-id subscription (any status)."""
    routed = routed_frame(t) if routed is None else routed
    inv = routed.filter(F.col("event_type").isin(PAY_FAILED, PAY_SUCCEEDED)
                        & (F.col("outcome") == "applied"))
    first = (t.subscriptions.groupBy(F.col("userid").alias("sub_user"))
             .agg(F.min_by(F.struct("id", "plan_id", "status"), F.col("id")).alias("s")))
    failed = F.col("event_type") == PAY_FAILED
    amount = F.when(failed, F.col("amount_due")).otherwise(F.col("amount_paid"))
    kind = F.when(failed, F.lit("payment_failed")).otherwise(F.lit("payment_succeeded"))
    return (inv.join(first, F.col("resolved_userid") == F.col("sub_user"), "inner")
            .select(F.col("sub_user").alias("userid"), F.col("s.id").alias("subscription_id"),
                    F.col("s.plan_id").alias("plan_id"), F.col("s.status").alias("status"),
                    kind.alias("event_type"),
                    F.concat(F.when(failed, F.lit("Payment failed for invoice "))
                             .otherwise(F.lit("Payment succeeded for invoice ")),
                             F.col("object_id")).alias("description"),
                    F.to_json(F.struct(F.col("object_id").alias("invoiceId"),
                                       amount.alias("amount")), {"ignoreNullFields": "false"}).alias("metadata"),
                    F.col("created").alias("created_at"), "event_id"))


def ingested(t: Tables) -> DataFrame:
    return events(t).select(*EVENT_COLUMNS)
