"""Helpers to compare a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np

TABLES = ("datasets", "models", "feature_rows", "predictions", "score_requests", "matrices",
          "matrix_cells", "csv_lines")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.replace(tzinfo=None) if getattr(v, "tzinfo", None) else v
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    return v


def _close(a, b, rel=1e-7, abs_tol=1e-9) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            fa, fb = float(a), float(b)
        except (TypeError, ValueError):
            return False
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str], rel: float = 1e-7):
    """Spark rows and SQL rows agree column by column, matched on ``keys``."""
    cols = spark_df.columns
    got = {tuple(_norm(r[k]) for k in keys): tuple(_norm(r[c]) for c in cols)
           for r in spark_df.collect()}
    con = duck(data_dir)
    res = con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall()
    want = {}
    for row in res:
        rec = dict(zip(cols, row))
        want[tuple(_norm(rec[k]) for k in keys)] = tuple(_norm(rec[c]) for c in cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    missing = [k for k in want if k not in got]
    assert not missing, f"{len(missing)} keys missing, e.g. {missing[:3]}"
    bad = [(k, got[k], want[k]) for k in want if not _close(got[k], want[k], rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"
