"""Comparing a Spark result with DuckDB SQL over the same Parquet tables.

Rows are compared as Python values (``collect`` and ``fetchall``), which keep
null and NaN apart; floats are compared with a relative tolerance, and rows
are matched after sorting, since no query promises an order.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(Path(data_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, bool):
            out.append((1, float(v), ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6), ""))
        else:
            out.append((2, 0.0, repr(v)))
    return tuple(out)


def same_rows(got: list[tuple], want: list[tuple], rel: float = 1e-9) -> None:
    assert len(got) == len(want), f"row counts differ: got {len(got)}, want {len(want)}"
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, (float, int)) and not isinstance(b, bool):
                assert math.isclose(a, float(b), rel_tol=rel, abs_tol=1e-9), f"{g} != {w}"
            else:
                assert a == b, f"{g} != {w}"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_matches_sql(df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    """The Spark DataFrame and the DuckDB SQL give the same columns and rows."""
    want_cols, want = duckdb_rows(data_dir, sql)
    got_cols, got = spark_rows(df)
    assert got_cols == want_cols, f"columns {got_cols} != {want_cols}"
    same_rows(got, [tuple(_norm(v) for v in r) for r in want], rel)
