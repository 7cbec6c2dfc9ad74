"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["company_versions", "price_feed", "filings", "factor_definitions", "factor_loads",
                "calculation_log", "filing_details"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _missing(v) -> bool:
    return v is None or v is pd.NA or v is pd.NaT or (np.isscalar(v) and not isinstance(v, str) and pd.isna(v))


def _canon(v) -> str:
    if _missing(v):
        return "~"
    if isinstance(v, (float, np.floating)):
        return f"{float(v):.6g}"
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        t = pd.Timestamp(v)
        return str(t.date()) if t == t.normalize() else str(t)
    return str(v)


def _same(a, b, rel: float) -> bool:
    if _missing(a) or _missing(b):
        return _missing(a) and _missing(b)
    if isinstance(a, (dt.date, pd.Timestamp)) or isinstance(b, (dt.date, pd.Timestamp)):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    if isinstance(a, (np.integer, int)) and isinstance(b, (np.integer, int)):
        return int(a) == int(b)
    return a == b


def differences(spark_pdf: pd.DataFrame, sql_pdf: pd.DataFrame, rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Human-readable differences; empty when the results agree."""
    if list(spark_pdf.columns) != list(sql_pdf.columns):
        return [f"columns {list(spark_pdf.columns)} != {list(sql_pdf.columns)}"]
    if len(spark_pdf) != len(sql_pdf):
        return [f"row count {len(spark_pdf)} != {len(sql_pdf)}"]

    def ordered(df):
        key = df.astype(object).apply(lambda r: "|".join(_canon(x) for x in r), axis=1)
        return df.assign(_key=key).sort_values("_key").drop(columns="_key").reset_index(drop=True)

    a, b = ordered(spark_pdf), ordered(sql_pdf)
    out = []
    for i in range(len(a)):
        for c in a.columns:
            if not _same(a.at[i, c], b.at[i, c], rel):
                out.append(f"row {i} column {c}: {a.at[i, c]!r} != {b.at[i, c]!r}")
                if len(out) >= limit:
                    return out
    return out
