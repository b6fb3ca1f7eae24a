"""Comparing a Spark result with a DuckDB result as multisets of rows.

Floating-point columns are compared with a tolerance, since sums and means
depend on the order the engines add values in.  Both results are sorted on
every column (exact values first, then floats) and compared row by row.
"""

from __future__ import annotations

import math

import duckdb
import pandas as pd

ORDER_TABLES = ["order_rows", "order_messages", "order_files", "product_files", "order_state", "order_updates", "delayed_messages"]
REL_TOL = 1e-9
ABS_TOL = 1e-9


def duckdb_result(folder: str, sql: str, **views: str) -> pd.DataFrame:
    """What ``sql`` gives over the folder's tables; ``views`` state other tables, in place of some of these."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ORDER_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    for name, view in views.items():
        con.execute(f"CREATE TABLE {name}_made AS {view}")
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_made")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _sort_key(row: tuple):
    exact = tuple((0, "") if v is None else (1, repr(v)) for v in row if not isinstance(v, float))
    floats = tuple(v for v in row if isinstance(v, float))
    return exact, floats


def _equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=REL_TOL, abs_tol=ABS_TOL)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=REL_TOL, abs_tol=ABS_TOL)
    return a == b


def diff(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame) -> tuple[int, int, list]:
    """Rows of the Spark result without a partner, rows of the DuckDB result without one, and examples."""
    cols = list(spark_pdf.columns)
    a = sorted(_rows(spark_pdf, cols), key=_sort_key)
    b = sorted(_rows(duck_pdf, cols), key=_sort_key)
    mismatched = [(x, y) for x, y in zip(a, b) if not all(_equal(p, q) for p, q in zip(x, y))]
    extra_a = max(0, len(a) - len(b))
    extra_b = max(0, len(b) - len(a))
    return len(mismatched) + extra_a, len(mismatched) + extra_b, mismatched[:3]
