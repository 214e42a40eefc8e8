"""Quoted CSV review lines ``review,rating`` typed into columns.

A field in double quotes may hold commas, and a doubled quote inside stands
for one quote; an unquoted field runs to the next comma.  Fields are never
trimmed.  The splitter uses possessive regular expressions so long reviews do
not recurse deeply in the JVM regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_QUOTED = r'^"((?:[^"]++|"")*+)"(?=,|$)'
_PLAIN = r"^([^,]*+)"


def _field(text: Column) -> tuple[Column, Column]:
    """(value, raw length) of the first CSV field of ``text``."""
    quoted = text.rlike(_QUOTED)
    q = F.regexp_extract(text, _QUOTED, 1)
    p = F.regexp_extract(text, _PLAIN, 1)
    value = F.when(quoted, F.replace(q, F.lit('""'), F.lit('"'))).otherwise(p)
    raw_len = F.when(quoted, F.length(q) + 2).otherwise(F.length(p))
    return value, raw_len


def reviews_from_lines(lines: DataFrame, header_lines: int = 1) -> DataFrame:
    """One row per data line: file_name, line_no, review, rating.

    The first ``header_lines`` lines of each file are headers and are skipped.
    rating is '' when empty and null when the line has only one field.
    """
    data = lines.where(F.col("line_no") > header_lines)
    first, n1 = _field(F.col("value"))
    step = data.select("file_name", "line_no", F.col("value").alias("_line"),
                       first.alias("review"), n1.alias("_n1"))
    has_second = F.substring(F.col("_line"), F.col("_n1") + 1, F.lit(1)) == ","
    rest = F.substring(F.col("_line"), F.col("_n1") + 2, F.lit(1 << 30))
    step = step.select("file_name", "line_no", "review",
                       F.when(has_second, rest).alias("_rest"))
    second, _n2 = _field(F.col("_rest"))
    return step.select("file_name", "line_no", "review",
                       F.when(F.col("_rest").isNotNull(), second).alias("rating"))
