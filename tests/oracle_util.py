"""Compare a Spark result with a DuckDB SQL restatement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ("user_account", "user_identity", "user_detail", "application", "bill", "bill_sub", "remittance",
          "repayment_history", "login_log", "sendmessage_log", "balance_reading", "landed_line",
          "collector_assignment")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)


def assert_same(df, con, sql: str, float_tol: float = 1e-9):
    cols, want = rows_of_sql(con, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = rows_of_spark(df)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), (g, w)
            elif a != b and _as_time(a) is not None and _as_time(b) is not None:
                # times derived from floating-point fits may differ by rounding only
                assert abs((_as_time(a) - _as_time(b)).total_seconds()) <= 0.001, (g, w)
            else:
                assert a == b, (g, w)


def _as_time(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.fromisoformat(v)
    except ValueError:
        return None
