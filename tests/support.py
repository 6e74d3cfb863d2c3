"""Helpers shared by the tests: test-data folders, DuckDB views and result comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from crashlens.sources.tables import TABLE_NAMES

DATA_DIR = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    """A folder of test tables under ``TEST_DATA_DIR`` (``sf0.001``, ``sf0.01``, ``odd`` ...)."""
    return os.path.join(DATA_DIR, name)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with every crash table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(spark_df, duck_rows, rel_tol: float = 1e-9):
    """Spark rows and DuckDB rows are equal as multisets (floats within ``rel_tol``)."""
    got = normalise(spark_rows(spark_df))
    want = normalise(duck_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}\n{got[:10]}\n{want[:10]}"
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-12), (g, w)
            else:
                assert a == b, (g, w)
