"""Small hand-built billing tables for tests."""

from __future__ import annotations

import datetime as dt

from billfold.sources import Tables
from billfold.sources.schemas import TABLE_NAMES, schema


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, name: str, rows: list[dict]):
    s = schema(name)
    unknown = {k for r in rows for k in r} - set(s.fieldNames())
    assert not unknown, unknown
    data = [tuple(r.get(f) for f in s.fieldNames()) for r in rows]
    return spark.createDataFrame(data, s)


def tables(spark, **rows_by_table) -> Tables:
    """A Tables object whose tables are the given rows; the others are empty."""
    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in TABLE_NAMES}
    return Tables(spark, None, **frames)


PLANS = [
    {"id": 1, "plan_id": "test", "name": "Test Plan", "price": None, "device_limit": 5,
     "stripe_price_id": "price_test"},
    {"id": 2, "plan_id": "basic", "name": "Basic Plan", "price": None, "device_limit": 30,
     "stripe_price_id": "price_basic"},
    {"id": 3, "plan_id": "moderate", "name": "Moderate Plan", "price": None, "device_limit": 80,
     "stripe_price_id": "price_moderate"},
    {"id": 4, "plan_id": "advance", "name": "Advance Plan", "price": None, "device_limit": 350,
     "stripe_price_id": "price_advance"},
]


def plans():
    from decimal import Decimal
    prices = {"test": "5.00", "basic": "20.00", "moderate": "40.00", "advance": "100.00"}
    return [dict(p, price=Decimal(prices[p["plan_id"]]), active=True) for p in PLANS]
