"""Order-insensitive comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(v, numeric_text: bool = False):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral_value() else str(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if numeric_text and isinstance(v, str):
        try:
            return round(float(v), 9)
        except ValueError:
            return v
    return v


def normalize(rows, numeric_text_cols: set[int] = frozenset()):
    return Counter(tuple(_norm(v, i in numeric_text_cols) for i, v in enumerate(r)) for r in rows)


def diff(spark_rows, duck_rows, numeric_text_cols=frozenset(), show: int = 5) -> str:
    """Empty string when both multisets of rows are equal, else a short report."""
    a, b = normalize(spark_rows, numeric_text_cols), normalize(duck_rows, numeric_text_cols)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    return (f"spark rows {sum(a.values())}, duckdb rows {sum(b.values())}; "
            f"only in spark: {list(only_a.items())[:show]}; only in duckdb: {list(only_b.items())[:show]}")
