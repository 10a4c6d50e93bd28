"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math

import duckdb
import pandas as pd

RAW_TABLES = ("nyc_payroll", "chicago_payroll", "nyc_postings", "department_rules")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v) -> str:
    if v is None or v is pd.NA or v is pd.NaT:
        return "None"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, (list, tuple)) or (getattr(v, "ndim", 0) == 1):
        return str([_cell(x) for x in list(v)])
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "None"
        if v == int(v) and abs(v) < 1e15:
            return str(int(v))
        # Sums in different orders differ in the last bits: compare at 9 significant digits.
        return f"{v:.9g}"
    return str(v)


def normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.astype(object).map(_cell)
    return out.sort_values(list(out.columns)).reset_index(drop=True)


def same_rows(got: pd.DataFrame, want: pd.DataFrame) -> tuple[bool, str]:
    if list(got.columns) != list(want.columns):
        return False, f"columns {list(got.columns)} != {list(want.columns)}"
    a, b = normalize(got), normalize(want)
    if a.equals(b):
        return True, ""
    diff = pd.concat([a.assign(side="spark"), b.assign(side="duckdb")]).drop_duplicates(
        subset=list(a.columns), keep=False
    )
    return False, f"spark={len(a)} duckdb={len(b)}\n{diff.head(12).to_string()}"
