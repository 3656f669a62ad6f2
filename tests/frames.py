"""Comparing Spark results with DuckDB results as multisets of rows.

Timestamps are compared as microseconds since the epoch (some decoded times
lie beyond year 9999, which Python datetimes cannot hold), dates as ISO text
and floating-point values with a relative tolerance.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLES = ["device_messages", "usage_archive", "user_metadata", "user_updates", "telemetry_lines", "antenna_positions"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def spark_rows(df: DataFrame) -> pd.DataFrame:
    cols = []
    for f in df.schema.fields:
        kind = f.dataType.typeName()
        c = F.col(f"`{f.name}`")
        if kind in ("timestamp", "timestamp_ntz"):
            c = F.unix_micros(c.cast("timestamp"))
        elif kind == "date":
            c = c.cast("string")
        elif kind == "binary":
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return df.select(*cols).toPandas()


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    cols = []
    for name, typ in zip(rel.columns, rel.types):
        t = str(typ).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            cols.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            cols.append(f"CAST({q} AS VARCHAR) AS {q}")
        elif t == "BLOB":
            cols.append(f"hex({q}) AS {q}")
        else:
            cols.append(q)
    return con.sql(f"SELECT {', '.join(cols)} FROM ({sql})").df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, (bytes, bytearray)):
        return v.hex()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, float) and v.is_integer() and abs(v) < 2 ** 53:
        return v
    return v


def _key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, 0, ""))
        elif isinstance(x, (int, float)):
            out.append((0, 0, round(float(x), 6)))
        else:
            out.append((0, 1, str(x)))
    return tuple(out)


def as_sorted_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=_key)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = as_sorted_rows(actual), as_sorted_rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        for name, x, y in zip(actual.columns, ra, re_):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} {name}: {x!r} != {y!r}\n{ra}\n{re_}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), f"row {i} {name}: {x} != {y}"
            else:
                assert x == y or str(x) == str(y), f"row {i} {name}: {x!r} != {y!r}\n{ra}\n{re_}"
