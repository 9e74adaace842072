"""Changes to the subscription, account, history, ownership and ledger tables.

Parquet tables are immutable, so each change takes the current table and a
table of commands and returns the next table: updates are joins with ``when``
per column, inserts are unions, deletes are anti joins.  Subscription changes
also produce the history rows the schema's change log would write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billfold import AS_OF
from billfold.functions import attr, hashed_id, is_active, is_live, norm, ts
from billfold.operators import backfill
from billfold.operators.common import broadcast_plans, first_live
from billfold.operators.scan import previous_row, split_hot_buckets
from billfold.operators.tablecols import conform
from billfold.sources import Tables

CHANGE_COLUMNS = ["id", "userid", "plan_id", "status", "device_limit", "current_period_end",
                  "canceled_at", "ended_at", "cancel_at_period_end", "updated_at"]
HISTORY_COLUMNS = ["userid", "subscription_id", "plan_id", "status", "event_type", "description",
                   "metadata", "created_at"]


def create_subscriptions(t: Tables, commands: DataFrame | None = None,
                         as_of: str = AS_OF) -> DataFrame:
    """Insert an active subscription per command (``userid``, ``plan_id``,
    ``device_limit``) without checking for an existing row.

    Without commands, every account with no subscription row gets basic with 30
    devices.
    """
    now = ts(as_of)
    if commands is None:
        commands = (t.accounts.select(F.col("id").alias("userid"))
                    .join(t.subscriptions.select("userid"), "userid", "left_anti")
                    .select("userid", F.lit("basic").alias("plan_id"),
                            F.lit(30).alias("device_limit")))
    rows = commands.select(
        hashed_id(F.col("userid"), F.lit("create"), F.col("plan_id"), F.lit(as_of)).alias("id"),
        "userid", "plan_id", F.lit("active").alias("status"), "device_limit",
        F.lit(0).alias("user_limit"), now.alias("start_date"), now.alias("created_at"),
        now.alias("updated_at"), F.lit(False).alias("cancel_at_period_end"))
    return t.subscriptions.unionByName(conform(rows, "subscriptions"))


def derive_history(old: DataFrame, new: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """History rows implied by the change from ``old`` to ``new`` subscriptions.

    A new id logs ``subscription_created``; a matched id logs ``status_changed``
    when its normalised status differs and ``plan_changed`` when its plan
    differs.  Rows carry the new plan, status and user.
    """
    o = old.select(F.col("id"), F.col("status").alias("old_status"),
                   F.col("plan_id").alias("old_plan"), F.lit(True).alias("existed"))
    n = new.select("id", "userid", "plan_id", "status", "device_limit")
    rows = n.join(o, "id", "left")
    created = F.when(F.col("existed").isNull(), F.struct(
        F.lit("subscription_created").alias("event_type"),
        F.concat(F.lit("Subscription created: "), F.col("plan_id")).alias("description"),
        F.to_json(F.struct("plan_id", "status", "device_limit")).alias("metadata")))
    status_changed = F.when(F.col("existed") & ~norm("old_status").eqNullSafe(norm("status")),
                            F.struct(
        F.lit("status_changed").alias("event_type"),
        F.concat_ws(" ", F.lit("Status changed from"), F.col("old_status"), F.lit("to"),
                    F.col("status")).alias("description"),
        F.to_json(F.struct(F.col("old_status"), F.col("status").alias("new_status")))
        .alias("metadata")))
    plan_changed = F.when(F.col("existed") & ~F.col("old_plan").eqNullSafe(F.col("plan_id")),
                          F.struct(
        F.lit("plan_changed").alias("event_type"),
        F.concat_ws(" ", F.lit("Plan changed from"), F.col("old_plan"), F.lit("to"),
                    F.col("plan_id")).alias("description"),
        F.to_json(F.struct(F.col("old_plan"), F.col("plan_id").alias("new_plan")))
        .alias("metadata")))
    events = F.array_compact(F.array(created, status_changed, plan_changed))
    return (rows.select("userid", F.col("id").alias("subscription_id"), "plan_id", "status",
                        F.explode(events).alias("e"))
            .select("userid", "subscription_id", "plan_id", "status", "e.event_type",
                    "e.description", "e.metadata", ts(as_of).alias("created_at")))


def change_plan(t: Tables, commands: DataFrame | None = None,
                as_of: str = AS_OF) -> tuple[DataFrame, DataFrame]:
    """Set plan and device limit on each command user's active subscriptions.

    Commands are ``userid``, ``plan_id``, ``device_limit``; by default they come
    from accounts whose ``subscriptionPlan`` attribute names a known plan.
    Returns the next subscriptions table and the history rows it implies.
    """
    if commands is None:
        plans = t.plans.select(F.col("plan_id").alias("cmd_plan"), norm("plan_id").alias("key"),
                               F.col("device_limit").alias("cmd_limit"))
        commands = (t.accounts.select(F.col("id").alias("userid"),
                                      norm(attr("subscriptionPlan")).alias("key"))
                    .join(broadcast_plans(plans, t.plans), "key", "inner")
                    .select("userid", F.col("cmd_plan").alias("plan_id"),
                            F.col("cmd_limit").alias("device_limit")))
    cmd = commands.select("userid", F.col("plan_id").alias("cmd_plan"),
                          F.col("device_limit").alias("cmd_limit"))
    rows = t.subscriptions.join(cmd, "userid", "left")
    hit = F.col("cmd_plan").isNotNull() & is_active("status")
    nxt = conform(rows.withColumns({
        "plan_id": F.when(hit, F.col("cmd_plan")).otherwise(F.col("plan_id")),
        "device_limit": F.when(hit, F.col("cmd_limit")).otherwise(F.col("device_limit")),
        "updated_at": F.when(hit, ts(as_of)).otherwise(F.col("updated_at"))}), "subscriptions")
    return nxt, derive_history(t.subscriptions, nxt, as_of)


def _latest_flags(snapshots: DataFrame, true_wins: bool) -> DataFrame:
    """Per provider subscription id, the cancel flag and time of its latest snapshot."""
    flag = F.col("cancel_at_period_end")
    tie = flag if true_wins else ~flag
    latest = F.max_by(F.struct(flag.alias("flag"), F.col("observed_at").alias("at")),
                      F.struct(F.col("observed_at"), tie))
    return (snapshots.groupBy(F.col("id").alias("stripe_subscription_id")).agg(latest.alias("s"))
            .select("stripe_subscription_id", F.col("s.flag").alias("cmd_flag"),
                    F.col("s.at").alias("cmd_at")))


def set_cancellation(t: Tables, commands: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Set or clear the cancel-at-period-end flag on live subscriptions.

    Commands are ``stripe_subscription_id``, ``cmd_flag``, ``cmd_at``; by default
    the latest provider snapshot of each subscription.  Setting the flag stamps
    ``canceled_at``; clearing it keeps the old time.  Returns the next table and
    one ``subscription_canceled`` history row per changed row.
    """
    if commands is None:
        commands = _latest_flags(t.subscription_snapshots, true_wins=True)
    rows = t.subscriptions.join(commands, "stripe_subscription_id", "left")
    hit = F.col("cmd_at").isNotNull() & is_live("status")
    rows = rows.withColumn("hit", hit)
    nxt = conform(rows.withColumns({
        "cancel_at_period_end": F.when(hit, F.col("cmd_flag"))
        .otherwise(F.col("cancel_at_period_end")),
        "canceled_at": F.when(hit & F.col("cmd_flag"), F.col("cmd_at"))
        .otherwise(F.col("canceled_at")),
        "updated_at": F.when(hit, F.col("cmd_at")).otherwise(F.col("updated_at"))}),
        "subscriptions")
    history = rows.filter("hit").select(
        "userid", F.col("id").alias("subscription_id"), "plan_id", "status",
        F.lit("subscription_canceled").alias("event_type"),
        F.when(F.col("cmd_flag"), F.lit("Subscription set to cancel at period end"))
        .otherwise(F.lit("Pending cancellation cleared")).alias("description"),
        F.to_json(F.struct(F.col("cmd_flag").alias("cancel_at_period_end"))).alias("metadata"),
        F.col("cmd_at").alias("created_at"))
    return nxt, history


def reactivate(t: Tables, commands: DataFrame | None = None, as_of: str = AS_OF) -> DataFrame:
    """Clear a pending cancellation, and its time, on flagged active subscriptions.

    Commands are provider subscription ids; by default those whose latest
    snapshot has the flag cleared.
    """
    if commands is None:
        commands = (_latest_flags(t.subscription_snapshots, true_wins=False)
                    .filter(~F.col("cmd_flag")).select("stripe_subscription_id"))
    cmd = commands.select("stripe_subscription_id").distinct().withColumn("cmd", F.lit(True))
    rows = t.subscriptions.join(cmd, "stripe_subscription_id", "left")
    hit = F.col("cmd").isNotNull() & is_active("status") & F.coalesce(
        F.col("cancel_at_period_end"), F.lit(False))
    return conform(rows.withColumns({
        "cancel_at_period_end": F.when(hit, F.lit(False)).otherwise(F.col("cancel_at_period_end")),
        "canceled_at": F.when(hit, F.lit(None)).otherwise(F.col("canceled_at")),
        "updated_at": F.when(hit, ts(as_of)).otherwise(F.col("updated_at"))}), "subscriptions")


def end_subscriptions(t: Tables, users: DataFrame | None = None,
                      as_of: str = AS_OF) -> tuple[DataFrame, DataFrame, DataFrame]:
    """End every not-yet-canceled subscription of the given users.

    ``users`` is a ``userid`` frame, by default the disabled accounts.  Returns
    the next subscriptions and accounts tables (entitlements of those users
    synced) and one ``subscription_ended`` history row per given user, whether or
    not a row changed or the user has any.
    """
    now = ts(as_of)
    if users is None:
        users = t.accounts.filter(F.coalesce(F.col("disabled"), F.lit(False))) \
            .select(F.col("id").alias("userid"))
    cmd = users.select("userid").distinct().withColumn("cmd", F.lit(True))
    rows = t.subscriptions.join(cmd, "userid", "left")
    hit = F.col("cmd").isNotNull() & ~norm("status").eqNullSafe(F.lit("canceled"))
    nxt = conform(rows.withColumns({
        "status": F.when(hit, F.lit("canceled")).otherwise(F.col("status")),
        "ended_at": F.when(hit, now).otherwise(F.col("ended_at")),
        "updated_at": F.when(hit, now).otherwise(F.col("updated_at"))}), "subscriptions")
    accounts = backfill.sync_entitlements(t.replace(subscriptions=nxt), users=cmd)
    first = nxt.groupBy("userid").agg(F.min_by(F.struct("id", "plan_id", "status"), F.col("id")).alias("s"))
    history = cmd.join(first, "userid", "left").select("userid", F.col("s.id").alias("subscription_id"), "s.plan_id",
                           "s.status", F.lit("subscription_ended").alias("event_type"),
                           F.lit("Subscription ended").alias("description"),
                           F.lit(None).cast("string").alias("metadata"), now.alias("created_at"))
    return nxt, accounts, history


def expire_past_due(t: Tables, as_of: str = AS_OF, grace_days: int = 30) -> DataFrame:
    """Cancel past-due subscriptions whose period ended more than ``grace_days`` ago."""
    cutoff = ts(as_of) - F.make_dt_interval(days=F.lit(int(grace_days)))
    hit = (norm("status") == "past_due") & (F.col("current_period_end") < cutoff)
    hit = F.coalesce(hit, F.lit(False))
    return t.subscriptions.withColumns({
        "status": F.when(hit, F.lit("canceled")).otherwise(F.col("status")),
        "updated_at": F.when(hit, ts(as_of)).otherwise(F.col("updated_at"))})


EXPIRE_PAST_DUE_SQL = """
SELECT id, userid, plan_id,
       CASE WHEN lower(trim(status)) = 'past_due'
             AND current_period_end < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
            THEN 'canceled' ELSE status END AS status,
       device_limit, current_period_end, canceled_at, ended_at, cancel_at_period_end,
       CASE WHEN lower(trim(status)) = 'past_due'
             AND current_period_end < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 30 DAY
            THEN TIMESTAMP '2025-01-01 00:00:00' ELSE updated_at END AS updated_at
FROM subscriptions
"""

UPSERT_FIELDS = ["plan_id", "stripe_customer_id", "stripe_subscription_id",
                 "stripe_payment_method_id", "status", "device_limit", "current_period_start",
                 "current_period_end", "trial_start", "trial_end", "canceled_at",
                 "cancel_at_period_end"]


def upsert_subscriptions(t: Tables, commands: DataFrame,
                         bucket_hours: int = 24) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply ordered upsert commands: each overwrites the user's first subscription row
    (lowest id, any status) or inserts one, then the user's entitlements sync.

    ``commands`` has ``userid``, ``at`` (command time), ``seq`` (order within a
    user) and the fields in ``UPSERT_FIELDS``.  Every field is overwritten,
    omitted ones with NULL (the cancel flag with false); an insert does not set
    ``canceled_at``.  Returns the next subscriptions and accounts tables and
    the history rows of each step (created, status and plan changes).
    """
    cmds = commands.withColumns({
        "cancel_at_period_end": F.coalesce(F.col("cancel_at_period_end"), F.lit(False)),
        "step": F.lit(True)})
    cmds = split_hot_buckets(cmds, "userid", "at", bucket_hours)
    target = (t.subscriptions.groupBy("userid")
              .agg(F.min_by(F.struct("id", "status", "plan_id", "start_date", "created_at",
                                     "ended_at", "user_limit"), F.col("id")).alias("row")))
    # The row before each command: the previous command's result, or the target row.
    steps = previous_row(cmds, "userid", "bucket", ["at", "seq"], ["status", "plan_id", "step"])
    steps = steps.join(target, "userid", "left")
    steps = steps.withColumns({
        "first_step": F.col("step__prev").isNull(),
        "sub_id": F.coalesce(F.col("row.id"), hashed_id(F.col("userid"), F.lit("upsert")))})
    before_status = F.when(F.col("first_step"), F.col("row.status")).otherwise(F.col("status__prev"))
    before_plan = F.when(F.col("first_step"), F.col("row.plan_id")).otherwise(F.col("plan_id__prev"))
    inserted = F.col("first_step") & F.col("row.id").isNull()
    step_history = steps.select(
        "userid", F.col("sub_id").alias("subscription_id"), "plan_id", "status", "device_limit",
        "at", inserted.alias("inserted"), before_status.alias("old_status"),
        before_plan.alias("old_plan"))
    created = F.when(F.col("inserted"), F.struct(
        F.lit("subscription_created").alias("event_type"),
        F.concat(F.lit("Subscription created: "), F.col("plan_id")).alias("description"),
        F.to_json(F.struct("plan_id", "status", "device_limit")).alias("metadata")))
    status_changed = F.when(~F.col("inserted") & ~norm("old_status").eqNullSafe(norm("status")),
                            F.struct(
        F.lit("status_changed").alias("event_type"),
        F.concat_ws(" ", F.lit("Status changed from"), F.col("old_status"), F.lit("to"),
                    F.col("status")).alias("description"),
        F.to_json(F.struct("old_status", F.col("status").alias("new_status"))).alias("metadata")))
    plan_changed = F.when(~F.col("inserted") & ~F.col("old_plan").eqNullSafe(F.col("plan_id")),
                          F.struct(
        F.lit("plan_changed").alias("event_type"),
        F.concat_ws(" ", F.lit("Plan changed from"), F.col("old_plan"), F.lit("to"),
                    F.col("plan_id")).alias("description"),
        F.to_json(F.struct("old_plan", F.col("plan_id").alias("new_plan"))).alias("metadata")))
    history = (step_history.select("userid", "subscription_id", "plan_id", "status", "at",
                                   F.explode(F.array_compact(F.array(created, status_changed,
                                                                     plan_changed))).alias("e"))
               .select("userid", "subscription_id", "plan_id", "status", "e.event_type",
                       "e.description", "e.metadata", F.col("at").alias("created_at")))
    # The final row per user: the last command's fields on the target row.
    order = F.struct("at", "seq")
    final = cmds.drop("step").groupBy("userid").agg(
        F.max_by(F.struct(*UPSERT_FIELDS, "at"), order).alias("last"),
        F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
    final = final.join(target, "userid", "left")
    new_rows = final.select(
        F.coalesce(F.col("row.id"), hashed_id(F.col("userid"), F.lit("upsert"))).alias("id"),
        "userid", *[F.col(f"last.{c}").alias(c) for c in UPSERT_FIELDS],
        F.when(F.col("row.id").isNull() & (F.col("n") == 1), F.lit(None))
        .otherwise(F.col("last.canceled_at")).alias("canceled_at_final"),
        F.coalesce(F.col("row.user_limit"), F.lit(0)).alias("user_limit"),
        F.when(F.col("row.id").isNull(), F.col("first_at")).otherwise(F.col("row.start_date"))
        .alias("start_date"),
        F.col("row.ended_at").alias("ended_at"),
        F.coalesce(F.col("row.created_at"), F.col("first_at")).alias("created_at"),
        F.col("last.at").alias("updated_at"))
    new_rows = new_rows.drop("canceled_at").withColumnRenamed("canceled_at_final", "canceled_at")
    replaced = new_rows.select("id")
    nxt = (t.subscriptions.join(replaced, "id", "left_anti")
           .unionByName(conform(new_rows, "subscriptions")))
    accounts = backfill.sync_entitlements(t.replace(subscriptions=nxt),
                                          users=cmds.select("userid"))
    return nxt, accounts, history


def snapshot_upserts(t: Tables) -> DataFrame:
    """Upsert commands from provider snapshots: each snapshot whose metadata email names
    exactly one account and whose first price id names a plan."""
    from billfold.operators.events import resolve_price_frame
    snaps = resolve_price_frame(t.subscription_snapshots, t.plans)
    owners = (t.accounts.filter(F.col("email").isNotNull()).groupBy("email")
              .agg(F.min("id").alias("userid")))
    return (snaps.filter(F.col("resolved_plan_id").isNotNull())
            .join(owners, F.col("metadata.userEmail") == F.col("email"), "inner")
            .select("userid", F.col("observed_at").alias("at"),
                    hashed_id(F.col("id"), F.col("observed_at"), F.col("status"),
                              F.col("current_period_end")).alias("seq"),
                    F.col("resolved_plan_id").alias("plan_id"),
                    F.col("customer").alias("stripe_customer_id"),
                    F.col("id").alias("stripe_subscription_id"),
                    F.lit(None).cast("string").alias("stripe_payment_method_id"),
                    "status", F.col("plan_device_limit").alias("device_limit"),
                    *[F.when(F.col(c).isNotNull() & (F.col(c) != 0),
                             F.timestamp_seconds(c).cast("timestamp_ntz")).alias(c)
                      for c in ["current_period_start", "current_period_end", "trial_start",
                                "trial_end", "canceled_at"]],
                    "cancel_at_period_end"))


def set_device_owner(t: Tables, commands: DataFrame | None = None) -> DataFrame:
    """Apply ordered owner-change commands per device.

    ``commands`` has ``deviceid``, ``ownerid``, ``at`` and ``seq``.  A device
    without a row gets one; otherwise every command is a transfer, even to the
    same owner, and the final row records the owner before the last command
    and that command's time.  Only the last two commands per device matter, so
    two aggregates replace a per-device window.
    """
    if commands is None:
        commands = ownership_repairs(t)
    order = F.struct("at", "seq")
    last = commands.groupBy("deviceid").agg(
        F.max_by(F.struct("ownerid", "at", "seq"), order).alias("last"),
        F.min_by(F.col("at"), order).alias("first_at"), F.count(F.lit(1)).alias("n"))
    prev = (commands.join(last.select("deviceid", F.col("last.at").alias("lat"),
                                      F.col("last.seq").alias("lseq")), "deviceid")
            .filter(F.struct("at", "seq") < F.struct("lat", "lseq"))
            .groupBy("deviceid").agg(F.max_by("ownerid", order).alias("prev_owner")))
    current = t.device_ownership.select("deviceid", F.col("ownerid").alias("cur_owner"),
                                        F.col("created_at").alias("cur_created"),
                                        F.lit(True).alias("had_row"))
    rows = last.join(prev, "deviceid", "left").join(current, "deviceid", "left")
    before = F.coalesce(F.col("prev_owner"), F.col("cur_owner"))
    transfer = F.col("had_row").isNotNull() | (F.col("n") > 1)
    changed = rows.select(
        "deviceid", F.col("last.ownerid").alias("ownerid"),
        F.coalesce(F.col("cur_created"), F.col("first_at")).alias("created_at"),
        F.when(transfer, before).alias("transferred_from"),
        F.when(transfer, F.col("last.at")).alias("transferred_at"))
    return (t.device_ownership.join(changed.select("deviceid"), "deviceid", "left_anti")
            .unionByName(conform(changed, "device_ownership")))


def ownership_repairs(t: Tables, as_of: str = AS_OF) -> DataFrame:
    """Owner-change commands that repair ownership: a device whose owner no longer
    exists goes to the lowest existing account with access to it."""
    existing = t.accounts.select(F.col("id").alias("ownerid"))
    lost = t.device_ownership.join(existing, "ownerid", "left_anti").select("deviceid")
    heirs = (t.device_access.join(existing.withColumnRenamed("ownerid", "userid"), "userid",
                                  "left_semi")
             .join(lost, "deviceid", "left_semi")
             .groupBy("deviceid").agg(F.min("userid").alias("ownerid")))
    return heirs.select("deviceid", "ownerid", ts(as_of).alias("at"), F.lit(1).alias("seq"))


def remove_ownership(t: Tables, deviceids: DataFrame | None = None) -> DataFrame:
    """Ownership rows of devices not in ``deviceids`` (default: the disabled devices)."""
    if deviceids is None:
        deviceids = t.devices.filter(F.coalesce(F.col("disabled"), F.lit(False))) \
            .select(F.col("id").alias("deviceid"))
    return t.device_ownership.join(deviceids.select("deviceid"), "deviceid", "left_anti")


REMOVE_OWNERSHIP_SQL = """
SELECT * FROM device_ownership o
WHERE NOT EXISTS (SELECT 1 FROM devices d WHERE d.disabled AND d.id = o.deviceid)
"""


def purge_events(t: Tables, as_of: str = AS_OF, keep_days: int = 90,
                 ignore_errors: bool = False) -> DataFrame:
    """Ledger rows kept after deleting old events processed without error."""
    cutoff = ts(as_of) - F.make_dt_interval(days=F.lit(int(keep_days)))
    ok = F.lit(True) if ignore_errors else F.col("error_message").isNull()
    delete = (F.col("created_at") < cutoff) & F.col("processed") & ok
    return t.stripe_events.filter(~F.coalesce(delete, F.lit(False)))


PURGE_EVENTS_SQL = """
SELECT id, stripe_event_id, processed, error_message, created_at FROM stripe_events
WHERE NOT coalesce(created_at < TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 90 DAY
                   AND processed AND error_message IS NULL, false)
"""


def cascade_delete(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Remove or unlink rows that refer to deleted accounts, devices or subscriptions.

    Deleted ids are those referenced but absent.  Returns the next tables and
    one row per table with ``rows_removed`` and ``rows_nulled``.
    """
    users = t.accounts.select(F.col("id").alias("ref"))
    refs = (t.subscriptions.select(F.col("userid").alias("ref"))
            .unionByName(t.subscription_history.select(F.col("userid").alias("ref")))
            .unionByName(t.device_ownership.select(F.col("ownerid").alias("ref"))))
    gone_users = refs.filter(F.col("ref").isNotNull()).distinct().join(users, "ref", "left_anti") \
        .withColumn("gone_user", F.lit(True))
    gone_devices = (t.device_ownership.select(F.col("deviceid").alias("ref")).distinct()
                    .join(t.devices.select(F.col("id").alias("ref")), "ref", "left_anti")
                    .withColumn("gone_device", F.lit(True)))
    gone_subs = (t.subscription_history.filter(F.col("subscription_id").isNotNull())
                 .select(F.col("subscription_id").alias("ref")).distinct()
                 .join(t.subscriptions.select(F.col("id").alias("ref")), "ref", "left_anti")
                 .withColumn("gone_sub", F.lit(True)))

    def flag(df, col, gone, name):
        return df.join(gone.withColumnRenamed("ref", col).withColumnRenamed(name, f"{col}__{name}"),
                       col, "left")

    subs = flag(t.subscriptions, "userid", gone_users, "gone_user")
    subs_removed = F.col("userid__gone_user").isNotNull()
    hist = flag(flag(t.subscription_history, "userid", gone_users, "gone_user"),
                "subscription_id", gone_subs, "gone_sub")
    hist_removed = F.col("userid__gone_user").isNotNull()
    hist_nulled = ~hist_removed & F.col("subscription_id__gone_sub").isNotNull()
    own = flag(flag(flag(t.device_ownership, "ownerid", gone_users, "gone_user"),
                    "deviceid", gone_devices, "gone_device"),
               "transferred_from", gone_users, "gone_user")
    own_removed = F.col("ownerid__gone_user").isNotNull() | F.col("deviceid__gone_device").isNotNull()
    own_nulled = ~own_removed & F.col("transferred_from__gone_user").isNotNull()
    ledger = flag(t.stripe_events, "userid", gone_users, "gone_user")
    ledger_nulled = F.col("userid__gone_user").isNotNull()

    tables = {
        "subscriptions": conform(subs.filter(~subs_removed), "subscriptions"),
        "subscription_history": conform(
            hist.filter(~hist_removed).withColumn(
                "subscription_id", F.when(hist_nulled, F.lit(None))
                .otherwise(F.col("subscription_id"))), "subscription_history"),
        "device_ownership": conform(
            own.filter(~own_removed).withColumn(
                "transferred_from", F.when(own_nulled, F.lit(None))
                .otherwise(F.col("transferred_from"))), "device_ownership"),
        "stripe_events": conform(ledger.withColumn(
            "userid", F.when(ledger_nulled, F.lit(None)).otherwise(F.col("userid"))),
            "stripe_events"),
    }

    def counts(name, df, removed, nulled):
        return df.agg(F.lit(name).alias("table_name"),
                      F.count_if(removed).alias("rows_removed"),
                      F.count_if(nulled).alias("rows_nulled"))

    report = (counts("subscriptions", subs, subs_removed, F.lit(False))
              .unionByName(counts("subscription_history", hist, hist_removed, hist_nulled))
              .unionByName(counts("device_ownership", own, own_removed, own_nulled))
              .unionByName(counts("stripe_events", ledger, F.lit(False), ledger_nulled)))
    return tables, report


def patch_accounts(t: Tables, patches: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Set device limits and shallow-merge attributes into accounts.

    ``patches`` has ``userid``, ``devicelimit`` and ``patch`` (a JSON object as
    text); by default each account's first live subscription gives its limit,
    ``subscriptionPlan`` and ``subscriptionStatus``.  Patch keys replace old
    keys, other keys keep their values and JSON types; NULL or empty attributes
    become the patch; malformed attributes stay as they are.  Returns the next
    accounts table and the change feed of patched ids.
    """
    if patches is None:
        first = first_live(t.subscriptions, ["device_limit", "plan_id", "status"])
        patches = first.select(
            "userid", F.col("device_limit").alias("devicelimit"),
            F.to_json(F.struct(F.col("plan_id").alias("subscriptionPlan"),
                               F.col("status").alias("subscriptionStatus"))).alias("patch"))
    p = patches.select(F.col("userid").alias("pid"), F.col("devicelimit").alias("new_limit"),
                       F.from_json("patch", "map<string,variant>").alias("pmap"))
    rows = t.accounts.join(p, F.col("id") == F.col("pid"), "left")
    old = F.from_json(F.col("attributes"), "map<string,variant>")
    merged = F.to_json(F.map_concat(
        F.map_filter(old, lambda k, v: ~F.array_contains(F.map_keys(F.col("pmap")), k)),
        F.col("pmap")))
    hit = F.col("pid").isNotNull()
    attrs = (F.when(~hit, F.col("attributes"))
             .when(F.col("attributes").isNull(), F.to_json(F.col("pmap")))
             .when(old.isNull(), F.col("attributes"))
             .otherwise(merged))
    nxt = conform(rows.withColumns({
        "devicelimit": F.when(hit & F.col("new_limit").isNotNull(), F.col("new_limit"))
        .otherwise(F.col("devicelimit")),
        "attributes": attrs}), "accounts")
    feed = patches.select(F.col("userid").alias("id")).distinct() \
        .join(t.accounts.select("id"), "id", "left_semi")
    return nxt, feed
