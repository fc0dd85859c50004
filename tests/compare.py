"""Comparison of a Spark result with a DuckDB reference query over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

RAW_TABLES = ("legacy_users", "card_pages", "store_responses", "product_sheet", "order_times", "order_rows",
              "product_sheet_later", "order_times_later", "order_rows_later")


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Runs ``sql`` in DuckDB with every raw table at hand registered as a view under its name."""
    con = duckdb.connect()
    for t in (t for t in RAW_TABLES if os.path.exists(f"{source_dir}/{t}.parquet")):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    """Rows as tuples with floats rounded to 6 places, sorted with nulls placed apart."""
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def differences(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two row sets (empty when they match)."""
    a, b = normalized(spark_rows), normalized(duck_rows)
    if len(a) != len(b):
        sa, sb = set(a), set(b)
        return [f"row counts {len(a)} vs {len(b)}",
                f"only in spark: {sorted(sa - sb, key=_key)[:limit]}",
                f"only in duckdb: {sorted(sb - sa, key=_key)[:limit]}"]
    out = []
    for x, y in zip(a, b):
        if not close(x, y):
            out.append(f"spark {x} != duckdb {y}")
            if len(out) >= limit:
                break
    return out
