"""Hand-built cases for the table changes."""

import json

from billfold.operators import backfill, changes
from tests.tables import plans, tables, ts


def _sub(i, user, status="active", plan="basic", limit=30, **kw):
    row = {"id": i, "userid": user, "plan_id": plan, "status": status, "device_limit": limit,
           "cancel_at_period_end": False}
    row.update(kw)
    return row


def test_set_device_owner_records_the_owner_before_the_last_command(spark):
    t = tables(spark, device_ownership=[{"deviceid": 10, "ownerid": 1,
                                         "created_at": ts("2024-01-01 00:00:00")}],
               accounts=[{"id": i} for i in (1, 2, 3)], devices=[{"id": 10}, {"id": 11}])
    cmds = spark.createDataFrame(
        [(10, 2, ts("2024-02-01 00:00:00"), 1), (10, 3, ts("2024-03-01 00:00:00"), 2),
         (11, 2, ts("2024-02-01 00:00:00"), 1)],
        "deviceid BIGINT, ownerid BIGINT, at TIMESTAMP_NTZ, seq INT")
    rows = {r.deviceid: r for r in changes.set_device_owner(t, cmds).collect()}
    assert (rows[10].ownerid, rows[10].transferred_from) == (3, 2)
    assert rows[10].transferred_at == ts("2024-03-01 00:00:00")
    assert rows[10].created_at == ts("2024-01-01 00:00:00")
    # A device without a row is inserted, not transferred.
    assert (rows[11].ownerid, rows[11].transferred_from) == (2, None)


def test_expire_past_due_keeps_rows_exactly_at_the_grace_limit(spark):
    t = tables(spark, subscriptions=[
        _sub(1, 1, "past_due", current_period_end=ts("2024-12-02 00:00:00")),  # exactly 30 days
        _sub(2, 2, "PAST_DUE", current_period_end=ts("2024-12-01 23:59:59")),
        _sub(3, 3, "past_due"),  # NULL end
        _sub(4, 4, "active", current_period_end=ts("2024-01-01 00:00:00"))])
    out = {r.id: r.status for r in changes.expire_past_due(t).collect()}
    assert out == {1: "past_due", 2: "canceled", 3: "past_due", 4: "active"}


def test_sync_entitlements_resets_users_without_a_live_row(spark):
    t = tables(spark, accounts=[{"id": 1, "devicelimit": 30}, {"id": 2, "devicelimit": 30},
                                {"id": 3, "devicelimit": 7}],
               subscriptions=[_sub(5, 1, "unpaid"),
                              _sub(9, 2, "trialing", limit=80,
                                   current_period_end=ts("2025-02-01 00:00:00")),
                              _sub(8, 2, "active", limit=5,
                                   current_period_end=ts("2025-03-01 00:00:00"))])
    synced = {r.id: (r.devicelimit, r.expirationtime)
              for r in backfill.sync_entitlements(t).collect()}
    assert synced == {1: (-1, None), 2: (5, ts("2025-03-01 00:00:00")), 3: (7, None)}
    bulk = {r.id: r.devicelimit for r in backfill.bulk_sync(t).collect()}
    assert bulk == {1: 30, 2: 5, 3: 7}


def test_patch_accounts_merges_and_keeps_json_types(spark):
    t = tables(spark, accounts=[
        {"id": 1, "attributes": json.dumps({"n": 3, "z": None, "o": {"a": [1]},
                                            "subscriptionPlan": "old"})},
        {"id": 2, "attributes": None}, {"id": 3, "attributes": "{}"},
        {"id": 4, "attributes": '{"broken": '}, {"id": 5, "attributes": '{"keep": 1}'}],
        subscriptions=[_sub(1, 1, plan="moderate", limit=80), _sub(2, 2), _sub(3, 3),
                       _sub(4, 4), _sub(5, 5, "canceled")])
    nxt, feed = changes.patch_accounts(t)
    rows = {r.id: r for r in nxt.collect()}
    assert json.loads(rows[1].attributes) == {"n": 3, "z": None, "o": {"a": [1]},
                                              "subscriptionPlan": "moderate",
                                              "subscriptionStatus": "active"}
    assert rows[1].devicelimit == 80
    assert json.loads(rows[2].attributes) == {"subscriptionPlan": "basic",
                                              "subscriptionStatus": "active"}
    assert json.loads(rows[3].attributes) == {"subscriptionPlan": "basic",
                                              "subscriptionStatus": "active"}
    assert rows[4].attributes == '{"broken": ' and rows[4].devicelimit == 30
    assert rows[5].attributes == '{"keep": 1}'
    assert sorted(r.id for r in feed.collect()) == [1, 2, 3, 4]


def test_strip_attributes_removes_only_billing_keys(spark):
    t = tables(spark, accounts=[
        {"id": 1, "attributes": json.dumps({"stripeCustomerId": "cus_1", "subscriptionPlan": "x",
                                            "speedUnit": "kmh", "n": 2})},
        {"id": 2, "attributes": json.dumps({"stripeSubscriptionId": None,
                                            "subscriptionPlan": "x"})},
        {"id": 3, "attributes": '{"stripeCustomerId": "cus_3", '}])
    rows = {r.id: r.attributes for r in backfill.strip_attributes(t).collect()}
    assert json.loads(rows[1]) == {"speedUnit": "kmh", "n": 2}
    assert json.loads(rows[2]) == {"stripeSubscriptionId": None, "subscriptionPlan": "x"}
    assert rows[3] == '{"stripeCustomerId": "cus_3", '


def test_derive_history_logs_status_and_plan_changes(spark):
    old = tables(spark, subscriptions=[_sub(1, 1), _sub(2, 2, "active", "basic")]).subscriptions
    new = tables(spark, subscriptions=[_sub(1, 1, "Active"), _sub(2, 2, "past_due", "moderate"),
                                       _sub(3, 3, "trialing", "test", 5)]).subscriptions
    rows = sorted((r.subscription_id, r.event_type, json.loads(r.metadata))
                  for r in changes.derive_history(old, new).collect())
    assert rows == [
        (2, "plan_changed", {"old_plan": "basic", "new_plan": "moderate"}),
        (2, "status_changed", {"old_status": "active", "new_status": "past_due"}),
        (3, "subscription_created", {"plan_id": "test", "status": "trialing", "device_limit": 5}),
    ]


def test_upsert_overwrites_the_first_row_and_inserts_otherwise(spark):
    t = tables(spark, accounts=[{"id": 1, "devicelimit": 30}, {"id": 2, "devicelimit": -1}],
               subscriptions=[_sub(7, 1, "active", "basic", stripe_payment_method_id="pm_1",
                                   cancel_at_period_end=True),
                              _sub(9, 1, "canceled", "test")])
    cmd_schema = ("userid BIGINT, at TIMESTAMP_NTZ, seq INT, plan_id STRING, "
                  "stripe_customer_id STRING, stripe_subscription_id STRING, "
                  "stripe_payment_method_id STRING, status STRING, device_limit INT, "
                  "current_period_start TIMESTAMP_NTZ, current_period_end TIMESTAMP_NTZ, "
                  "trial_start TIMESTAMP_NTZ, trial_end TIMESTAMP_NTZ, "
                  "canceled_at TIMESTAMP_NTZ, cancel_at_period_end BOOLEAN")
    end = ts("2025-02-01 00:00:00")
    cmds = spark.createDataFrame([
        (1, ts("2024-12-01 00:00:00"), 1, "moderate", "cus", "sub_1", None, "past_due", 80,
         None, end, None, None, ts("2024-11-30 00:00:00"), None),
        (2, ts("2024-12-02 00:00:00"), 1, "test", "cus2", "sub_2", None, "active", 5,
         None, end, None, None, ts("2024-11-30 00:00:00"), None),
    ], cmd_schema)
    nxt, accounts, history = changes.upsert_subscriptions(t, cmds)
    subs = {r.userid * 100 + (r.id % 100 if r.id < 100 else 0): r for r in nxt.collect()}
    first = subs[107]
    assert (first.plan_id, first.status, first.device_limit) == ("moderate", "past_due", 80)
    # Omitted fields are reset by the overwrite.
    assert first.stripe_payment_method_id is None and first.cancel_at_period_end is False
    assert subs[109].status == "canceled"
    inserted = subs[200]
    assert inserted.plan_id == "test" and inserted.canceled_at is None
    limits = {r.id: (r.devicelimit, r.expirationtime) for r in accounts.collect()}
    assert limits[1] == (-1, None)  # no live row is left for user 1
    assert limits[2] == (5, end)
    kinds = sorted((r.userid, r.event_type) for r in history.collect())
    assert kinds == [(1, "plan_changed"), (1, "status_changed"), (2, "subscription_created")]


def test_cascade_delete_counts_removed_and_unlinked_rows(spark):
    t = tables(spark, accounts=[{"id": 1}], devices=[{"id": 10}],
               subscriptions=[_sub(1, 1), _sub(2, 99)],
               subscription_history=[
                   {"id": 1, "userid": 1, "subscription_id": 1, "event_type": "x"},
                   {"id": 2, "userid": 99, "subscription_id": 2, "event_type": "x"},
                   {"id": 3, "userid": 1, "subscription_id": 555, "event_type": "x"}],
               device_ownership=[{"deviceid": 10, "ownerid": 1, "transferred_from": 99},
                                 {"deviceid": 11, "ownerid": 1}],
               stripe_events=[{"id": 1, "stripe_event_id": "e1", "event_type": "x", "userid": 99}])
    nxt, report = changes.cascade_delete(t)
    counts = {r.table_name: (r.rows_removed, r.rows_nulled) for r in report.collect()}
    assert counts == {"subscriptions": (1, 0), "subscription_history": (1, 1),
                      "device_ownership": (1, 1), "stripe_events": (0, 1)}
    assert [r.subscription_id for r in nxt["subscription_history"].orderBy("id").collect()] == \
        [1, None]


def test_create_subscriptions_adds_rows_without_checking(spark):
    t = tables(spark, accounts=[{"id": 1}, {"id": 2}], subscriptions=[_sub(5, 1)], plans=plans())
    out = changes.create_subscriptions(t).collect()
    new = [r for r in out if r.id != 5]
    assert [(r.userid, r.plan_id, r.status, r.device_limit) for r in new] == \
        [(2, "basic", "active", 30)]
    assert len({r.id for r in out}) == len(out)
