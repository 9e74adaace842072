"""Explicit schemas of the billing tables.

Every table is read with its schema so a scan never infers types, and so a
missing or retyped column fails at read time instead of deep inside a job.
Times are ``timestamp_ntz`` holding UTC.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

SCHEMAS_DDL = {
    "plans": (
        "id BIGINT, plan_id STRING, name STRING, description STRING, price DECIMAL(10,2), "
        "currency STRING, device_limit INT, user_limit INT, features ARRAY<STRING>, "
        "stripe_price_id STRING, active BOOLEAN, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ"
    ),
    "accounts": (
        "id BIGINT, name STRING, email STRING, devicelimit INT, expirationtime TIMESTAMP_NTZ, "
        "administrator BOOLEAN, disabled BOOLEAN, attributes STRING"
    ),
    "devices": (
        "id BIGINT, name STRING, uniqueid STRING, status STRING, disabled BOOLEAN, "
        "lastupdate TIMESTAMP_NTZ"
    ),
    "device_ownership": (
        "deviceid BIGINT, ownerid BIGINT, created_at TIMESTAMP_NTZ, transferred_from BIGINT, "
        "transferred_at TIMESTAMP_NTZ"
    ),
    "device_access": "userid BIGINT, deviceid BIGINT",
    "subscriptions": (
        "id BIGINT, userid BIGINT, plan_id STRING, stripe_customer_id STRING, "
        "stripe_subscription_id STRING, stripe_payment_method_id STRING, status STRING, "
        "device_limit INT, user_limit INT, start_date TIMESTAMP_NTZ, "
        "current_period_start TIMESTAMP_NTZ, current_period_end TIMESTAMP_NTZ, "
        "trial_start TIMESTAMP_NTZ, trial_end TIMESTAMP_NTZ, canceled_at TIMESTAMP_NTZ, "
        "ended_at TIMESTAMP_NTZ, cancel_at_period_end BOOLEAN, created_at TIMESTAMP_NTZ, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "subscription_history": (
        "id BIGINT, userid BIGINT, subscription_id BIGINT, plan_id STRING, status STRING, "
        "event_type STRING, description STRING, metadata STRING, created_at TIMESTAMP_NTZ"
    ),
    "stripe_events": (
        "id BIGINT, stripe_event_id STRING, event_type STRING, stripe_customer_id STRING, "
        "stripe_subscription_id STRING, userid BIGINT, payload STRING, processed BOOLEAN, "
        "error_message STRING, created_at TIMESTAMP_NTZ, processed_at TIMESTAMP_NTZ"
    ),
    "ownership_snapshots": "snapshot_at TIMESTAMP_NTZ, deviceid BIGINT, ownerid BIGINT",
    "webhook_events": "received_at TIMESTAMP_NTZ, body STRING",
    "subscription_snapshots": (
        "observed_at TIMESTAMP_NTZ, id STRING, customer STRING, status STRING, "
        "items ARRAY<STRUCT<price_id: STRING, quantity: INT>>, "
        "metadata STRUCT<userEmail: STRING, userName: STRING, planId: STRING>, "
        "cancel_at_period_end BOOLEAN, current_period_start BIGINT, current_period_end BIGINT, "
        "trial_start BIGINT, trial_end BIGINT, canceled_at BIGINT"
    ),
    "checkout_requests": (
        "request_id BIGINT, received_at TIMESTAMP_NTZ, kind STRING, plan_id STRING, email STRING, "
        "customer_id STRING, metadata STRING"
    ),
    "request_log": (
        "ts TIMESTAMP_NTZ, ip STRING, method STRING, path STRING, status INT, latency_ms INT"
    ),
}

TABLE_NAMES = tuple(SCHEMAS_DDL)


def schema(name: str) -> StructType:
    """The StructType of one billing table."""
    return StructType.fromDDL(SCHEMAS_DDL[name])
