"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = [
    "cust_info", "prd_info", "sales_details", "cust_az12", "loc_a101", "px_cat_g1v2",
    "cust_updates", "landing_lines", "audit_history",
    "lineitem", "orders", "customer", "part", "nation", "region",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(sf_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(norm(x) for x in r) for r in rel.fetchall()]


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def compare(spark_df, con, sql: str) -> str | None:
    """None when equal as multisets of rows (columns matched by name), else a message."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_duck(con, sql)
    if [c.lower() for c in scols] != [c.lower() for c in dcols]:
        return f"columns differ: spark={scols} duck={dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"rows differ: spark={len(srows)} duck={len(drows)}; only spark {only_s}; only duck {only_d}"
