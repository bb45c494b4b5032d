"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 9) if abs(v) < 1e15 else v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (3, bytes(v))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return (5, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "isoformat"):
        return (6, pd.Timestamp(v).tz_localize(None).value if getattr(v, "tzinfo", None) is None
                else pd.Timestamp(v).tz_convert("UTC").tz_localize(None).value)
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return (2, float(v) if abs(v) < 2**53 else v)
    return (7, str(v))


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same(df, con, sql: str) -> None:
    """Equal column names and equal rows as multisets (floats to 1e-9)."""
    scols, srows = rows_of_spark(df)
    dcols, drows = rows_of_duck(con, sql)
    assert scols == dcols, (scols, dcols)
    assert len(srows) == len(drows), (len(srows), len(drows))
    srows.sort(key=repr)
    drows.sort(key=repr)
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
