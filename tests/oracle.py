"""Run the SQL statement of a rule with DuckDB over the test tables and compare rows with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("txn_feed_a", "txn_feed_b", "product_details")


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = res.fetchall()
    con.close()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral() else v.quantize(Decimal("0.0000000001")).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(df, sql: str, folder: str, check_names: bool = True) -> None:
    """The Spark DataFrame and the SQL give the same multiset of rows (and column names)."""
    names, expected = duck_rows(sql, folder)
    got = [tuple(r) for r in df.collect()]
    if check_names:
        assert list(df.columns) == names, f"columns differ: {df.columns} vs {names}"
    a, b = normalise(got), normalise(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_sql = list((b - a).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(a.values())} rows, sql {sum(b.values())} rows\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}"
        )
