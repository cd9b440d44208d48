"""Comparing DataFrame results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb

TABLES = ["poll_payloads", "feed_messages", "staged_states", "aircraft_versions", "position_facts",
          "airports", "airlines", "topic_records", "flight_mart_versions"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalize(rows, digits: int = 6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, digits: int = 6, ordered: bool = False):
    got = [tuple(_norm(v, digits) for v in r) for r in spark_rows(spark_df)]
    want = [tuple(_norm(v, digits) for v in r) for r in duck_rows]
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"row differs:\n got  {g}\n want {w}"


def parsed(text):
    return json.loads(text) if text is not None else None
