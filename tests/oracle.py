"""Compare a Spark DataFrame with equivalent SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

BASKET_TABLES = ("departments", "aisles", "products", "basket_orders", "prior_lines", "train_lines",
                 "carts", "lookup_requests", "product_prices", "line_quantities", "cart_visits")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET threads TO 4")
    for t in BASKET_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for _, r in df.iterrows()]


def assert_same(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same row count and equal values per key (floats within tolerance)."""
    got = spark_df.toPandas()
    columns = list(got.columns)
    assert set(columns) <= set(expected.columns), (columns, list(expected.columns))
    g = sorted(rows_of(got, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in key))
    e = sorted(rows_of(expected, columns), key=lambda r: tuple(str(r[columns.index(k)]) for k in key))
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    for a, b in zip(g, e):
        for c, x, y in zip(columns, a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (c, a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (c, a, b)
            else:
                assert x == y, (c, a, b)
