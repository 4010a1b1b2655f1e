"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW = ["historical_prices", "coin_metadata", "api_payloads", "tracked_coins", "coin_pegs"]


class Result:
    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = columns
        self.rows = rows


def duckdb_result(data_dir: str, sql: str) -> Result:
    con = duckdb.connect()
    for name in RAW:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return Result(columns, cur.fetchall())


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return 0.0 if v == 0 else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(spark_df, expected: Result, key: list[str] | None = None) -> None:
    columns = spark_df.columns
    assert expected.columns == columns, (expected.columns, columns)
    got = [tuple(_norm(x) for x in row) for row in spark_df.collect()]
    exp = [tuple(_norm(x) for x in row) for row in expected.rows]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if key:
        idx = [columns.index(k) for k in key]
        got.sort(key=lambda row: _key([row[i] for i in idx]))
        exp.sort(key=lambda row: _key([row[i] for i in idx]))
    else:
        got.sort(key=_key)
        exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if not all(_close(a, b) for a, b in zip(g, e))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
