"""Compares a Spark result with the same result stated as DuckDB SQL over
the input tables, registered as views under their own names."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "trip_transactions",
    "ride_ratings",
    "landing_lines",
    "blob_events",
    "run_notifications",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v, kind: str):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if kind == "date":
        return str(pd.Timestamp(v).date())
    if kind == "timestamp":
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if kind.startswith("array"):
        return tuple(_norm(x, kind[6:-1]) for x in list(v))
    if kind == "boolean":
        return bool(v)
    if kind in ("bigint", "int", "smallint", "tinyint"):
        return int(v)
    if kind in ("double", "float") or kind.startswith("decimal"):
        return float(v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def rows(df: pd.DataFrame, columns: list[str], kinds: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x, k) for x, k in zip(rec, kinds)))
    return sorted(out, key=_key)


def spark_rows(sdf) -> tuple[list[str], list[str], list[tuple]]:
    cols = sdf.columns
    kinds = [f.dataType.simpleString() for f in sdf.schema.fields]
    data = [tuple(r) for r in sdf.collect()]
    pdf = pd.DataFrame.from_records(data, columns=cols)
    for c in cols:
        pdf[c] = pdf[c].astype(object)
    return cols, kinds, rows(pdf, cols, kinds)


def assert_same(sdf, sql: str, data_dir: str) -> None:
    cols, kinds, got = spark_rows(sdf)
    exp_df = duckdb_frame(sql, data_dir).astype(object)
    assert list(exp_df.columns) == cols, (list(exp_df.columns), cols)
    exp = rows(exp_df, cols, kinds)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for a, b in zip(got, exp):
        assert _close(a, b), f"{a} != {b}"


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b
