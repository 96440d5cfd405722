"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

PROJECT_TABLES = ("readings", "feed_lines", "live_readings", "geocodes", "districts",
                  "fault_reports")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _cell(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of_pandas(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return out


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_cell(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_cell(v) for v in r) for r in res.fetchall()]


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, f"{round(v, 6):.6f}"))
        else:
            key.append((1, str(v)))
    return key


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def assert_same_rows(got, want, ordered: bool = False, rel: float = 1e-9) -> None:
    gcols, grows = got
    wcols, wrows = want
    assert gcols == wcols, f"columns differ: {gcols} vs {wcols}"
    assert len(grows) == len(wrows), f"row counts differ: {len(grows)} vs {len(wrows)}"
    if not ordered:
        grows = sorted(grows, key=_sort_key)
        wrows = sorted(wrows, key=_sort_key)
    for i, (g, w) in enumerate(zip(grows, wrows)):
        assert all(_same(x, y, rel) for x, y in zip(g, w)), f"row {i} differs:\n {g}\n {w}"
