"""Small hand-made inputs for rules that plain data never touches; all values are made up."""

import datetime as dt
import os
from billfold.streaming import quota_stream

QUOTA_LOG = "ts TIMESTAMP_NTZ, ip STRING, method STRING, path STRING, status INT, latency_ms INT"


def test_stream_emits_the_last_windows_and_later_rows(spark, scratch_dir):
    quotas = [("checkout", 3600, 1)]
    log, work = f"{scratch_dir}/log", f"file://{scratch_dir}/work"

    def land(name, hour, count):
        rows = [(dt.datetime(2024, 12, 1, hour, i), "10.0.0.1", "POST", "/billing/checkout", 200, 5) for i in range(count)]
        spark.createDataFrame(rows, QUOTA_LOG).toPandas().to_parquet(f"{log}/request_log_{name}.parquet", coerce_timestamps="us")

    os.makedirs(log)
    land("1", 9, 5)
    assert [r.requests for r in quota_stream.run_to_end(spark, log, work, quotas).collect()] == [5]
    land("2", 15, 3)
    assert sorted(r.requests for r in quota_stream.run_to_end(spark, log, work, quotas).collect()) == [3, 5]
