"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "orderlake" / "plans" / "sql"
TABLES = ["shop_orders", "shop_customers", "order_items", "order_payments", "order_reviews",
          "customer_updates", "products", "sellers", "geolocation", "category_translation",
          "events", "orders", "lineitem", "part"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        if isinstance(v, float) and math.isnan(v):
            return ("nan", 0)
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("a", tuple(_norm(x) for x in v))
    if v is None:
        return ("null", 0)
    return ("s", str(v))


def _key(row):
    return tuple((t, round(x, 4) if isinstance(x, float) else x) for t, x in row)


def _close(a, b, tol=1e-6):
    if a[0] != b[0] and not (a[0] == "n" and b[0] == "n"):
        return False
    if a[0] == "n":
        return abs(a[1] - b[1]) <= tol * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "a":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def compare(spark_df, source_dir: str, sql: str, columns: list[str] | None = None) -> list[str]:
    """Return a list of differences (empty when the results agree as multisets)."""
    cols, expected = duckdb_rows(source_dir, sql)
    columns = columns or spark_df.columns
    got = [tuple(_norm(r[c]) for c in columns) for r in spark_df.select(*columns).collect()]
    idx = [cols.index(c) for c in columns]
    exp = [tuple(_norm(row[i]) for i in idx) for row in expected]
    problems = []
    if len(got) != len(exp):
        problems.append(f"row count spark={len(got)} duckdb={len(exp)}")
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"spark={g} duckdb={e}")
            if len(problems) > 5:
                break
    return problems
