"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

SOURCE_TABLES = (
    "uprm", "uprmaddr", "uservice", "scisban", "bhall", "ledger", "fwacmas", "fcihistf",
    "fcihistv", "ciconsumptionhist", "ciconsumptionhistblock", "ratemaster",
    "fciaddr", "gisviewnew", "service_locations", "assessor",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("d", str(v.normalize()))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, datetime.datetime):
        return ("t", v.date().isoformat() if v.time() == datetime.time() else v.isoformat())
    if isinstance(v, datetime.date):
        return ("t", v.isoformat())
    if v is None:
        return ("n", "")
    if isinstance(v, bool):
        return ("b", str(v))
    if isinstance(v, int):
        return ("i", str(v))
    return ("s", str(v))


def rows_of(records) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in records)


def assert_same(df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    """``df`` has the SQL result's columns, in order, and the same rows."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall())
    assert df.columns == names
    got = rows_of(df.collect())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
