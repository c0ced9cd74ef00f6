"""Exact multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

EXPORT_TABLES = ("well_readings", "pump_runs", "pump_stoppages", "ingest_ledger")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in EXPORT_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    # fetchall keeps SQL NULL (None) apart from NaN, which a pandas frame would merge.
    return pd.DataFrame(cur.fetchall(), columns=names, dtype=object)


def _norm_value(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ("ts", ts.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, (bool,)):
        return ("bool", v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return ("list", tuple(_norm_value(x) for x in seq))
    return ("str", str(v))


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=repr)


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)


def assert_same_rows(spark_df, sql: str, folder: str) -> None:
    expected = duckdb_rows(sql, folder)
    actual = spark_rows(spark_df)
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = _rows(actual, list(actual.columns)), _rows(expected, list(actual.columns))
    assert len(a) == len(e), f"row counts differ: spark {len(a)} duckdb {len(e)}"
    if a != e:
        diffs = [(x, y) for x, y in zip(a, e) if x != y][:3]
        raise AssertionError(f"rows differ, first: {diffs}")
