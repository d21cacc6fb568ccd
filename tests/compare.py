"""Comparing Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb

TABLES = (
    "air_pollution", "province", "population", "run_logs", "api_responses", "gazetteer", "census_sheet",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits=9):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits=9):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def assert_same_rows(df, sql: str, folder: str, digits: int = 9) -> None:
    """The DataFrame's rows equal the statement's rows (order ignored, floats to ``digits`` significant digits)."""
    cols, expected = duck(sql, folder)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalized([tuple(r) for r in df.collect()], digits)
    exp = normalized(expected, digits)
    assert len(got) == len(exp), (len(got), len(exp))
    mism = [(g, e) for g, e in zip(got, exp) if g != e]
    assert not mism, mism[:3]
