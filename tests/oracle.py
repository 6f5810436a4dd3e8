"""Comparing Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sale_rows", "product_sheet", "workbooks", "sheet_cells")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: "|".join(map(str, v)) if isinstance(v, (list, tuple, np.ndarray)) else v)
    return df.sort_values(list(df.columns), na_position="first").reset_index(drop=True)


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    g, e = _normal(got), _normal(expected)
    for c in g.columns:
        a, b = g[c], e[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            ok = np.isclose(a.astype(float), b.astype(float), rtol=rtol, equal_nan=True)
        else:
            ok = a.astype(str).to_numpy() == b.astype(str).to_numpy()
        assert bool(np.all(ok)), f"column {c} differs:\n{pd.concat([g[~ok].head(), e[~ok].head()], axis=1)}"
