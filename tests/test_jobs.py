"""Multi-step jobs: idempotent migration, streams equal to batch runs, publishing,
and the shape of the physical plans."""

import json
import os

from pyspark.sql import functions as F

from billfold import jobs
from billfold.plans.backfill_run import run_backfill
from billfold.sources import load_tables
from billfold.streaming import quota_stream
from tests.tables import frame, plans, tables, ts

SMALL_QUOTAS = (("api", 900, 1), ("checkout", 3600, 1), ("webhook", 60, 1))


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_run_backfill_second_run_adds_nothing(spark, odd):
    first = run_backfill(load_tables(spark, odd))
    steps = {r.step: r.rows for r in first.report.collect()}
    assert steps[2] > 0 and steps[3] > 0 and steps[4] > 0
    again = run_backfill(first.tables)
    assert {r.step: r.rows for r in again.report.collect()} == {i: 0 for i in range(1, 6)}


def _split_log(spark, folder, scratch):
    """The access log as several files, so the stream sees several micro-batches."""
    log = spark.read.parquet(os.path.join(folder, "request_log.parquet"))
    src = os.path.join(scratch, "log")
    for i in range(3):
        part = os.path.join(scratch, f"part{i}")
        log.filter(F.abs(F.hash("ts", "ip", "path")) % 3 == i).coalesce(1).write.parquet(part)
        name = [x for x in os.listdir(part) if x.endswith(".parquet")][0]
        os.makedirs(src, exist_ok=True)
        os.replace(os.path.join(part, name), os.path.join(src, f"request_log_{i}.parquet"))
    return src


def test_quota_stream_counts_rows_that_come_after_a_restart(spark, scratch_dir):
    src, work = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "work")

    def land(number, times):
        rows = [{"ts": ts(f"2024-12-01 {at}"), "ip": "192.0.2.1", "method": "POST", "path": "/billing/checkout", "status": 200} for at in times]
        part = os.path.join(scratch_dir, f"part{number}")
        frame(spark, "request_log", rows).coalesce(1).write.parquet(part)
        os.makedirs(src, exist_ok=True)
        os.replace(next(e.path for e in os.scandir(part) if e.name.endswith(".parquet")), os.path.join(src, f"request_log_{number}.parquet"))
        return sorted((r.window_start.hour, r.requests) for r in quota_stream.run_to_end(spark, src, work, (("checkout", 3600, 4),)).collect())

    assert land(0, [f"09:0{i}:00" for i in range(5)]) == [(9, 5)]
    assert land(1, ["09:30:00"] * 3) == [(9, 8)]
    # The row of 9:55 is eight minutes late; the last one closes the hour.
    assert land(2, ["10:03:00"]) == [(9, 8)]
    assert land(3, ["09:55:00"] + ["11:20:00"] * 5) == [(9, 9), (11, 5)]
    assert land(4, ["11:21:00"]) == [(9, 9), (11, 6)]


def _deliver(spark, scratch, number, deliveries):
    """Land made-up deliveries (received_at, event id, email, created) as one file of the stream's source."""
    rows = [{"received_at": ts(at), "body": json.dumps({"id": event, "type": "invoice.payment_succeeded", "created": created, "data": {
        "object": {"id": f"in_{event}", "object": "invoice", "customer_email": email, "amount_paid": 5}}})} for at, event, email, created in deliveries]
    part, src = os.path.join(scratch, f"part{number}"), os.path.join(scratch, "src")
    frame(spark, "webhook_events", rows).coalesce(1).write.parquet(part)
    os.makedirs(src, exist_ok=True)
    os.replace(next(e.path for e in os.scandir(part) if e.name.endswith(".parquet")), os.path.join(src, f"webhook_events_{number}.parquet"))
    return src


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark, sf001):
    names = ["user_subscription_status", "device_ownership_details", "subscription_analytics",
             "constraint_audit", "system_health", "route_events", "event_ledger",
             "validate_checkout_requests", "request_quota_audit", "upsert_subscriptions"]
    for name in names:
        plan = _plan(getattr(jobs, name)(spark, sf001))
        for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                       "ArrowEvalPython"):
            assert banned not in plan, (name, banned)


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(jobs.user_history(spark, sf001))
    assert "PushedFilters: [IsNotNull(userid), EqualTo(userid,3)]" in plan
    scan = jobs.orphaned_devices(spark, sf001)
    assert "lastupdate" not in _plan(scan)
