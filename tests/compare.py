"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("sales_detail", "product_feed", "item_master", "item_flag", "item_supplier", "item_seasons",
          "order_head", "order_line", "store_traffic", "business_list", "merch_codes", "partners")


def duck_connection(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6)) if isinstance(x, float)
                 else (1, str(x)) for x in row)


def _close(a, b, rel=1e-7, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in res.fetchall()]


def diff_rows(left, right, limit=5):
    """Return a short description of the difference, or None when equal."""
    if len(left) != len(right):
        return f"row count {len(left)} != {len(right)}"
    ls, rs = sorted(left, key=_key), sorted(right, key=_key)
    bad = []
    for a, b in zip(ls, rs):
        if not all(_close(x, y) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    return None if not bad else f"{len(bad)}+ differing rows, e.g. {bad[:limit]}"


def compare(df, con, sql):
    columns = df.columns
    return diff_rows(spark_rows(df, columns), duck_rows(con, sql, columns))
