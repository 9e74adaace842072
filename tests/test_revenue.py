"""Collected revenue per month counts each invoice once per outcome."""

from billfold.operators import analytics
from tests.tables import tables, ts


def _row(i, kind, meta, at, user=1):
    return {"id": i, "userid": user, "subscription_id": 10, "plan_id": "basic",
            "status": "active", "event_type": kind, "metadata": meta, "created_at": ts(at)}


def test_repeated_invoice_counts_once_and_bad_metadata_is_unreadable(spark):
    history = [
        # The same paid invoice logged twice, as a redelivered event would.
        _row(1, "payment_succeeded", '{"invoiceId": "in_a", "amount": 2000}', "2024-01-05 10:00:00"),
        _row(2, "payment_succeeded", '{"invoiceId": "in_a", "amount": 2000}', "2024-01-06 10:00:00"),
        _row(3, "payment_succeeded", '{"invoiceId": "in_b", "amount": 500}', "2024-01-20 00:00:00",
             user=2),
        # Made-up truncated metadata, as a cut-off write would leave it.
        _row(4, "payment_succeeded", '{"invoiceId": "in_c", "amo', "2024-02-01 00:00:00"),
        _row(5, "payment_failed", '{"invoiceId": "in_d", "amount": 900}', "2024-02-02 00:00:00"),
        _row(6, "payment_failed", None, "2024-02-03 00:00:00"),
        _row(7, "plan_changed", '{"old_plan": "basic", "new_plan": "moderate"}',
             "2024-02-04 00:00:00"),
    ]
    got = {r["month"]: r.asDict() for r in
           analytics.billed_revenue_by_month(tables(spark, subscription_history=history)).collect()}
    assert got["2024-01"] == {"month": "2024-01", "paid_invoices": 2, "collected_amount": 2500,
                              "paying_accounts": 2, "failed_invoices": 0, "failed_amount": 0,
                              "unreadable_amounts": 0}
    assert got["2024-02"] == {"month": "2024-02", "paid_invoices": 1, "collected_amount": 0,
                              "paying_accounts": 1, "failed_invoices": 2, "failed_amount": 900,
                              "unreadable_amounts": 2}
