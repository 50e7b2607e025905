"""Comparison of Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "usuarios",
    "jefaturas",
    "notificados_usuario",
    "notificados_jefatura",
    "entregas",
    "plantillas",
    "recursos",
    "cambios_usuarios",
    "cambios_jefaturas",
)


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime.combine(v, dt.time())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_pandas(pdf: pd.DataFrame, columns) -> list[tuple]:
    pdf = pdf[list(columns)]
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_key)


def assert_same(spark_df, folder: str, sql: str) -> None:
    expected = rows_of_pandas(duck_rows(folder, sql), spark_df.columns)
    got = rows_of_spark(spark_df)
    if got != expected:
        gs, es = set(got), set(expected)
        only_got = sorted(gs - es, key=_key)[:5]
        only_exp = sorted(es - gs, key=_key)[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; "
            f"only in Spark: {only_got}; only in SQL: {only_exp}"
        )
