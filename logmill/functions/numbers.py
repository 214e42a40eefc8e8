"""Strict number parsing for text fields.

Spark's casts trim white space and accept forms such as ``1e3``; these
helpers first require the exact textual form, then cast with ``try_cast`` so
out-of-range values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end; $ would also match before a final line end.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base10_int(c: Column | str) -> Column:
    """A signed base-10 integer within the 32-bit range, else null."""
    col = _col(c)
    return F.when(col.rlike(INT_TEXT), col.try_cast("int"))


def base10_long(c: Column | str) -> Column:
    """A signed base-10 integer within the 64-bit range, else null."""
    col = _col(c)
    return F.when(col.rlike(INT_TEXT), col.try_cast("bigint"))


def finite_decimal(c: Column | str) -> Column:
    """A finite decimal number (no exponent, NaN or words) as double, else null."""
    col = _col(c)
    number = col.try_cast("double")
    return F.when(col.rlike(DECIMAL_TEXT) & (F.abs(number) < float("inf")), number)
