"""Compare a Spark result with DuckDB running a reference statement over the same tables."""

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, np.ndarray):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    return v


def _rows(df: pd.DataFrame, cols):
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same(spark_df, duck_df: pd.DataFrame, key, rel=1e-6):
    got = spark_df.toPandas()
    cols = list(duck_df.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    assert len(got) == len(duck_df), (len(got), len(duck_df))
    a = sorted(_rows(got, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    b = sorted(_rows(duck_df, cols), key=lambda r: tuple(str(r[cols.index(k)]) for k in key))
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (c, ra, rb)
            else:
                assert x == y, (c, ra, rb)
