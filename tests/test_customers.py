"""Duplicate and merged accounts, the change feed, rejects, and what the provider tells, on small made-up tables."""

import json

import pytest

from billfold.functions import is_live
from billfold.operators import changes, conversion, customers, feed, merging, missed, recognition, recovery
from tests.tables import plans, tables, ts

# All ids, emails and amounts are made up for the tests.


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def delivery(at, event, kind, created, **obj):
    stamp = int((ts(created) - ts("1970-01-01")).total_seconds())
    return {"received_at": ts(at), "body": json.dumps({"id": event, "type": kind, "created": stamp, "data": {"object": obj}})}


def invoice(event, created, subscription="s1", paid=True, at=None, **more):
    return delivery(at or created, event, "invoice.payment_succeeded" if paid else "invoice.payment_failed", created,
                    **{"id": f"in_{event}", "object": "invoice", "subscription": subscription} | more)


@pytest.fixture(scope="module")
def doubles(spark):
    """A chain of four accounts: 1 and 2 share an email, 2 and 3 a stored customer id, 3 and 4 one of a subscription."""
    accounts = [{"id": 1, "email": " Ann@x.test"}, {"id": 2, "email": "ann@X.test", "attributes": '{"stripeCustomerId":"c1"}'},
                {"id": 3, "email": "", "attributes": '{"stripeCustomerId":"c1"}'}, {"id": 4, "email": "d@x.test"}, {"id": 5, "email": " "},
                {"id": 6, "email": None, "attributes": "{broken"}]
    subscriptions = [{"id": i, "userid": user, "stripe_customer_id": customer, "status": status} for i, user, customer, status in (
        (1, 3, "c2", "active"), (2, 4, "c2", " Trialing"), (3, 5, None, "active"), (4, 99, "c2", "active"))]
    return tables(spark, accounts=accounts, subscriptions=subscriptions,
                  device_access=[{"userid": u, "deviceid": d} for u, d in ((1, 7), (2, 7), (2, 8), (5, 7), (5, 7))],
                  device_ownership=[{"deviceid": 7, "ownerid": 4, "transferred_from": 2}, {"deviceid": 8, "ownerid": 5}],
                  subscription_history=[{"id": 1, "userid": 2, "event_type": "x"}], stripe_events=[{"id": 1, "userid": 3, "event_type": "x"}])


def test_chain_of_shared_values_is_one_customer(doubles):
    assert rows(customers.duplicate_accounts(doubles)) == [(1, 1, 4, 0), (2, 1, 4, 0), (3, 1, 4, 1), (4, 1, 4, 1)]


def test_merged_accounts_keep_everything_once(doubles):
    merged, report = merging.merge_accounts(doubles)
    assert rows(report) == [(1, [2, 3, 4], 2, 2, 1, 2, 1)]
    assert rows(merged["device_access"]) == [(1, 7), (1, 8), (5, 7), (5, 7)]
    assert rows(merged["device_ownership"].select("deviceid", "ownerid", "transferred_from")) == [(7, 1, 1), (8, 5, None)]
    assert rows(merged["accounts"].select("id")) == [(1,), (5,), (6,)] and merged["subscriptions"].where(is_live()).count() == 4
    assert merging.merge_accounts(doubles.replace(**merged))[1].count() == 0


def test_failed_payments_are_followed_to_their_end(spark):
    fail = lambda event, created, **more: invoice(event, created, paid=False, **more)
    events = [fail("a", "2024-01-01", amount_due=5, id="i1"), fail("b", "2024-01-02", amount_due=7, id="i1"), fail("c", "2024-02-20", id="i2"),
              invoice("d", "2024-03-01"), fail("e", "2024-03-05", amount_due=1), delivery("2024-03-06", "f", "customer.subscription.deleted", "2024-03-06", id="s1"),
              fail("g", "2024-12-30", amount_due=2), invoice("h", "2024-12-31", subscription=None), fail("k", "2024-12-30", subscription=None)]
    found = recovery.payment_recovery(tables(spark, webhook_events=events + events[:3]), bucket_hours=24)
    assert rows(found) == [("a", "s1", ts("2024-01-01"), 3, 7, "recovered", ts("2024-03-01"), 60),
                           ("e", "s1", ts("2024-03-05"), 1, 1, "lost", ts("2024-03-06"), 1), ("g", "s1", ts("2024-12-30"), 1, 2, "open", None, 2)]


def snapshot(at, status="active", price="price_basic", end=1735689600, flag=False, name="s1"):
    return {"observed_at": ts(at), "id": name, "customer": "c", "status": status, "items": [(price, 1)] if price else [], "current_period_end": end,
            "cancel_at_period_end": flag}


def test_changes_without_an_event_are_missed(spark):
    snaps = [snapshot("2024-01-01"), snapshot("2024-02-01", "past_due"), snapshot("2024-03-01", price=None), snapshot("2024-03-01", "unpaid"),
             snapshot("2024-04-01", price=None, flag=True), snapshot("2024-05-01", price=None, flag=True)]
    told = [delivery("2024-02-02", "a", "customer.subscription.updated", "2024-02-01", id="s1"), invoice("b", "2024-02-20")]
    ledger = [{"id": 1, "stripe_event_id": "c", "event_type": "customer.subscription.updated", "stripe_subscription_id": "s1", "created_at": at} for at in (None, ts("2024-04-02"))]
    found = missed.missed_events(tables(spark, subscription_snapshots=snaps + snaps[:2], webhook_events=told, stripe_events=ledger), bucket_hours=24)
    assert rows(found) == [("s1", ts("2024-03-01"), ts("2024-02-01"), ["status", "price"], "past_due", "active"),
                           ("s1", ts("2024-04-01"), ts("2024-03-01"), ["cancel_flag"], "active", "active")]


def test_invoices_are_earned_over_their_month(spark):
    events = [invoice("a", "2024-01-31", amount_paid=1000), invoice("b", "2024-01-31", id="in_a", amount_paid=9), invoice("c", "2024-04-01", amount_paid=300),
              invoice("d", "2024-04-01", amount_paid=0), invoice("e", "2024-09-01", amount_paid="5")]
    ledger = [{"id": 1, "stripe_event_id": "z", "event_type": "invoice.payment_succeeded", "created_at": ts("2024-05-16"), "payload": '{"id":"in_z","amount_paid":31}'}]
    found = recognition.revenue_recognition(tables(spark, webhook_events=events, stripe_events=ledger))
    # The first invoice pays for 31 January to 28 February, 29 dates.
    assert rows(found) == [("2024-01", 1, 1000, 34, 966), ("2024-02", 0, 0, 966, 0), ("2024-03", 0, 0, 0, 0), ("2024-04", 1, 300, 300, 0),
                           ("2024-05", 1, 31, 16, 15), ("2024-06", 0, 0, 15, 0)]


def test_checkouts_are_followed_to_their_payment(spark):
    asked = [{"request_id": i, "received_at": ts(at), "kind": "checkout", "plan_id": plan, "email": email} for i, at, plan, email in (
        (1, "2024-01-01", "basic", "a@x.test"), (2, "2024-01-02", "basic", "A@x.test"), (3, "2024-01-03", "none", "a@x.test"),
        (4, "2024-01-01", "test", "b@x.test"), (5, "2024-01-01", "test", "c@x.test"))]
    done = lambda event, created, email, subscription: delivery(created, event, "checkout.session.completed", created, id=f"cs_{event}", object="checkout.session",
                                                                customer_email=email, subscription=subscription)
    events = [done("a", "2024-01-04", "a@X.test ", "s1"), done("b", "2024-01-05", "a@x.test", "s2"), done("c", "2024-01-02", "b@x.test", "s3"),
              done("d", "2023-12-01", "c@x.test", "s4"), invoice("e", "2024-01-01"), invoice("f", "2024-01-04"), invoice("g", "2024-02-04")]
    found = conversion.checkout_conversion(tables(spark, plans=plans(), checkout_requests=asked, webhook_events=events + events[:2]), bucket_hours=24)
    assert rows(found.select("request_id", "outcome", "session_id", "completed_at", "paid_at")) == [
        (1, "retried", None, None, None), (2, "paid", "cs_a", ts("2024-01-04"), ts("2024-01-04")),
        (4, "completed", "cs_c", ts("2024-01-02"), None), (5, "abandoned", None, None, None)]


def test_applied_feed_demands_nothing_again(spark):
    events = [invoice("a", "2024-01-02", at="2024-01-02", customer_email="a@x.test"), invoice("b", "2024-01-01", at="2024-01-03", paid=False, customer_email="a@x.test")]
    accounts = [{"id": 1, "email": "a@x.test", "disabled": True, "devicelimit": 3, "attributes": '{"subscriptionStatus":"active"}'}]
    t = tables(spark, plans=plans(), accounts=accounts, webhook_events=events)
    found = {r.field: (r.old_value, r.new_value, r.event_id) for r in feed.account_change_feed(t).collect()}
    assert found == {"disabled": ("true", "false", "a"), "lastPaymentDate": (None, "2024-01-02T00:00:00.000Z", "a"), "lastPaymentAttempt": (None, "2024-01-01T00:00:00.000Z", "b")}
    after = accounts[0] | {"disabled": False, "attributes": json.dumps({"subscriptionStatus": "active"} | {k: v[1] for k, v in found.items() if k != "disabled"})}
    assert feed.account_change_feed(tables(spark, plans=plans(), accounts=[after], webhook_events=events)).count() == 0
    assert rows(feed.arrival_order_drift(t)) == [(1, "subscriptionStatus", "active", "payment_failed", "a", "b")]


def test_end_is_logged_for_every_given_user(spark):
    t = tables(spark, accounts=[{"id": 1, "disabled": True}, {"id": 2, "disabled": True}, {"id": 3}],
               subscriptions=[{"id": 1, "userid": 1, "plan_id": "basic", "status": "active"}, {"id": 2, "userid": 3, "status": "active"}])
    after, _, history = changes.end_subscriptions(t)
    assert rows(after.select("id", "status")) == [(1, "canceled"), (2, "active")]
    assert rows(history.select("userid", "subscription_id", "event_type")) == [(1, 1, "subscription_ended"), (2, None, "subscription_ended")]
