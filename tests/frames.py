"""Comparison of a Spark result with a DuckDB result, row for row, as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "invoice_lines",
    "product_events",
    "event_mappings",
    "company_names",
    "company_profiles",
    "feedback_weekly",
    "applications",
]


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-9) -> list[str]:
    """Differences between two results (empty when equal as multisets of rows)."""
    problems = []
    if list(spark_pdf.columns) != list(duck_pdf.columns):
        missing = [c for c in duck_pdf.columns if c not in spark_pdf.columns]
        extra = [c for c in spark_pdf.columns if c not in duck_pdf.columns]
        if missing or extra:
            return [f"columns differ: missing {missing}, extra {extra}"]
    cols = list(duck_pdf.columns)
    a = sorted(_rows(spark_pdf, cols), key=_sort_key)
    b = sorted(_rows(duck_pdf, cols), key=_sort_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
        return problems
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            if not _close(x, y, rel, abs_):
                problems.append(f"{c}: {x!r} != {y!r} in {ra[:3]}")
                if len(problems) > 8:
                    return problems
    return problems
