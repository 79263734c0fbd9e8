"""DuckDB over the test tables, and comparison of rows regardless of their order."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("struc_ul", "gmdt", "ul_dist_model", "spcode", "ul_model", "val_date", "ul_model_history", "legacy_points")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        if not os.path.exists(f"{tables_dir}/{t}.parquet"):
            continue
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (Decimal, float)):
        return round(float(v), 4)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(records) -> Counter:
    """Rows as a multiset of normalised tuples (order-free, decimals as floats)."""
    return Counter(tuple(_norm(v) for v in r) for r in records)


def assert_same_rows(got_records, expected_records) -> None:
    got, expected = rows_of(got_records), rows_of(expected_records)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )


def assert_matches_sql(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    expected = cur.fetchall()
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)
