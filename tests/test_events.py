"""Webhook ingestion, event routing, as-of snapshots and the billing-event fold."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from billfold.operators import events
from billfold.sources import load_tables
from billfold.sources.webhooks import ingest_webhook_events_split
from tests.tables import plans, tables, ts

# All ids, emails and amounts below are made up for the tests.
EMAIL = "new.user@example.test"


def body(eid, kind, created, obj):
    return json.dumps({"id": eid, "object": "event", "created": created, "type": kind,
                       "data": {"object": obj}})


def sub_obj(sid, price, status, email=EMAIL, **kw):
    obj = {"id": sid, "object": "subscription", "customer": "cus_n", "status": status,
           "items": {"data": [{"price": {"id": price}}]}, "metadata": {"userEmail": email},
           "cancel_at_period_end": False, "current_period_start": 1719792000,
           "current_period_end": 1722470400, "trial_start": None, "trial_end": None,
           "canceled_at": None}
    obj.update(kw)
    return obj


def invoice(iid, email=EMAIL, amount=2000):
    return {"id": iid, "object": "invoice", "customer": "cus_n", "subscription": "sub_n",
            "customer_email": email, "amount_due": amount, "amount_paid": amount}


def checkout(cid, email=EMAIL):
    return {"id": cid, "object": "checkout.session", "customer": "cus_n",
            "customer_email": email, "subscription": "sub_n",
            "metadata": {"planId": "basic", "deviceLimit": "30", "userEmail": email,
                         "userName": "New User", "temporaryPassword": "made-up-secret"}}


BASE = 1720000000  # 2024-07-03 09:46:40 UTC


def sequence_deliveries():
    events_ = [
        ("evt_1", "customer.subscription.created", sub_obj("sub_n", "price_basic", "active")),
        ("evt_2", "checkout.session.completed", checkout("cs_1")),
        ("evt_3", "invoice.payment_failed", invoice("in_1")),
        ("evt_4", "customer.subscription.updated", sub_obj("sub_n", "price_moderate", "past_due")),
        ("evt_5", "customer.subscription.updated", sub_obj("sub_n", "price_unknown", "active")),
        ("evt_6", "customer.subscription.deleted", sub_obj("sub_n", "price_moderate", "canceled")),
        ("evt_7", "invoice.payment_succeeded", invoice("in_2")),
    ]
    rows = []
    for i, (eid, kind, obj) in enumerate(events_):
        created = BASE + 60 * i
        rows.append({"received_at": ts("2024-07-03 10:00:00") + pd.Timedelta(minutes=i),
                     "body": body(eid, kind, created, obj)})
    # Event 7 is delivered again later, and a broken delivery lands too.
    rows.append({"received_at": ts("2024-07-04 00:00:00"), "body": rows[-1]["body"]})
    rows.append({"received_at": ts("2024-07-04 00:00:01"), "body": '{"id": "evt_x", "type'})
    return rows


def sequence_tables(spark):
    snap = {"observed_at": ts("2024-07-03 09:00:00"), "id": "sub_n", "customer": "cus_n",
            "status": "active", "items": [("price_basic", 1)],
            "metadata": (EMAIL, "New User", "basic"), "cancel_at_period_end": False,
            "current_period_start": 1719792000, "current_period_end": 1722470400}
    return tables(spark, plans=plans(), webhook_events=sequence_deliveries(),
                  subscription_snapshots=[snap],
                  accounts=[{"id": 1, "email": "someone@example.test", "devicelimit": 5}])


def test_ingest_dedupes_quarantines_and_drops_secrets(spark):
    t = sequence_tables(spark)
    ev, rejected = ingest_webhook_events_split(t.webhook_events)
    rows = {r.event_id: r for r in ev.collect()}
    assert sorted(rows) == [f"evt_{i}" for i in range(1, 8)]
    assert rows["evt_7"].deliveries == 2
    assert rows["evt_7"].last_received_at == ts("2024-07-04 00:00:00")
    assert "temporaryPassword" not in rows["evt_2"].object_json
    assert json.loads(rows["evt_2"].object_json)["metadata"]["userName"] == "New User"
    assert rows["evt_2"].customer_email == EMAIL
    assert [r.reasons for r in rejected.collect()] == [["invalid_json"]]


def test_subscription_as_of_matches_brute_force(spark, sf001):
    t = load_tables(spark, sf001)
    got = {r.event_id: (r.found, r.observed_at, r.status)
           for r in events.subscription_as_of(t).collect()}
    ev = events.events(t).filter(
        (F.col("event_type") == "checkout.session.completed") & F.col("subscription").isNotNull()
    ).select("event_id", "subscription", "created").toPandas()
    snaps = t.subscription_snapshots.select("id", "observed_at", "status",
                                            "current_period_end").toPandas()
    by_id = dict(tuple(snaps.groupby("id")))
    for e in ev.itertuples():
        cand = by_id.get(e.subscription)
        want = (False, None, None)
        if cand is not None:
            before = cand[cand.observed_at <= e.created]
            pool = before[before.observed_at == before.observed_at.max()] if len(before) else \
                cand[cand.observed_at == cand[cand.observed_at > e.created].observed_at.min()]
            best = pool.sort_values(["status", "current_period_end"]).iloc[0]
            want = (True, best.observed_at.to_pydatetime(), best.status)
        assert got[e.event_id] == want, e.event_id


def test_provision_accounts_one_per_new_email(spark):
    t = sequence_tables(spark)
    rows = events.provision_accounts(t).collect()
    assert [(r.email, r.name, r.devicelimit, r.disabled) for r in rows] == \
        [(EMAIL, "New User", 30, False)]
