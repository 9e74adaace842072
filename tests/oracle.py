"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from decimal import Decimal

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def cell(v, json_cols=False):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, cell(x)) for k, x in v.items()))
    return v


def as_json(v):
    """JSON text compared as a parsed value; key order and spacing do not matter."""
    if v is None:
        return None
    try:
        return json.dumps(json.loads(v), sort_keys=True)
    except (TypeError, ValueError):
        return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalise(rows, json_columns=()):
    out = []
    for r in rows:
        out.append(tuple(as_json(v) if i in json_columns else cell(v) for i, v in enumerate(r)))
    return sorted(out, key=_key)


def spark_rows(df, json_columns=()):
    return normalise([tuple(r) for r in df.collect()], json_columns)


def assert_same_rows(got, want):
    assert len(got) == len(want), f"row counts differ: spark {len(got)} duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\nspark  {g}\nduckdb {w}"


def assert_matches(spark_df, folder: str, sql: str, json_cols: tuple[str, ...] = ()):
    con = duck(folder)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    columns = list(spark_df.columns)
    assert names == columns, (names, columns)
    idx = tuple(columns.index(c) for c in json_cols)
    want = normalise(res.fetchall(), idx)
    got = spark_rows(spark_df, idx)
    assert_same_rows(got, want)
