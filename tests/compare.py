"""Row comparison between a Spark result and a DuckDB reference query."""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("order_lines", "customer_master", "product_catalog")


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize()
    if hasattr(value, "tzinfo") and getattr(value, "tzinfo", None) is not None:
        return value.replace(tzinfo=None)
    return value


def _close(a, b) -> bool:
    if a == b:
        return True
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return False


def assert_same_rows(spark_df, root: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duck_rows(root, sql)
    assert cols == spark_df.columns, f"columns differ: {spark_df.columns} vs {cols}"
    actual = [tuple(r) for r in spark_df.collect()]
    assert len(actual) == len(expected), f"row count {len(actual)} vs {len(expected)}"
    if ordered:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert all(_close(x, y) or _norm(x) == _norm(y) for x, y in zip(a, e)), f"row {i}: {a} vs {e}"
        return
    if any(isinstance(v, float) for r in actual + expected for v in r):
        key = lambda r: tuple((0, "") if v is None else (1, round(v, 3) if isinstance(v, float) else _norm(v)) for v in r)
        for a, e in zip(sorted(actual, key=key), sorted(expected, key=key)):
            assert all(_close(x, y) or _norm(x) == _norm(y) for x, y in zip(a, e)), f"{a} vs {e}"
        return
    left = Counter(tuple(_norm(v) for v in r) for r in actual)
    right = Counter(tuple(_norm(v) for v in r) for r in expected)
    missing = list((right - left).elements())[:5]
    extra = list((left - right).elements())[:5]
    assert not missing and not extra, f"missing {missing}; unexpected {extra}"
