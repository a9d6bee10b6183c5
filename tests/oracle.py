"""Compare a Spark result with a reference DuckDB query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = (
    "customer_orders",
    "runner_orders",
    "runners",
    "pizza_names",
    "pizza_recipes",
    "pizza_toppings",
    "runner_rating",
    "rating_submissions",
    "delivery_fixes",
    "menu_changes",
    "ingredient_costs",
    "runner_shifts",
)


def run_sql(sql: str, source_dir: str):
    con = duckdb.connect()
    for name in RAW_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)), repr(x)) for x in row)


def normalised(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_matches(df, sql: str, source_dir: str):
    cols, expected = run_sql(sql, source_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    a, e = normalised(actual), normalised(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    mismatches = [(x, y) for x, y in zip(a, e) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
