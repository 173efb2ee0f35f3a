"""Comparison of Spark results with DuckDB statements over the same tables."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal

import duckdb

from patrimonia.sources.tables import INPUT_TABLES


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("n", str(v.normalize()) if v != 0 else "0")
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        if abs(v) < 1e-9:
            return ("n", "0")
        return ("n", f"{v:.{digits}g}")
    if isinstance(v, int):
        return ("n", str(v))
    if isinstance(v, (datetime.date, datetime.datetime)):
        return ("d", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("b", bytes(v).hex())
    return ("s", str(v))


def canonical(rows, digits: int = 10) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda t: tuple((x is None, x if x is not None else ("", "")) for x in t))


def assert_same_rows(spark_df, con, sql: str, digits: int = 10) -> None:
    """The Spark result equals the statement's result as a multiset of rows."""
    got = canonical([tuple(r) for r in spark_df.collect()], digits)
    want = canonical(con.execute(sql).fetchall(), digits)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
