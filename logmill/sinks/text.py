"""Text result writers: ``key<TAB>value`` and ``(key,n)`` lines, and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tsv_line(key: Column | str, value: Column | str, float_digits: int | None = None) -> Column:
    """``key<TAB>value``; floats get ``float_digits`` decimals when given."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    v = F.format_string(f"%.{float_digits}f", v) if float_digits is not None else v.cast("string")
    return F.concat_ws("\t", k, v)


def tuple_line(key: Column | str, value: Column | str, style: str = "jvm") -> Column:
    """``(k,n)`` as a JVM tuple prints, or ``('k', n)`` as Python prints."""
    k = F.col(key) if isinstance(key, str) else key
    v = (F.col(value) if isinstance(value, str) else value).cast("string")
    if style == "python":
        return F.concat(F.lit("('"), k, F.lit("', "), v, F.lit(")"))
    return F.concat(F.lit("("), k, F.lit(","), v, F.lit(")"))


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "overwrite",
                sort_within: list[str] | None = None) -> str:
    """Write one text line per row; optionally sorted within each part file."""
    out = df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    out.select((F.col(line) if isinstance(line, str) else line).alias("value")) \
        .write.mode(mode).text(path)
    return path


def preview(df: DataFrame, n: int = 20, order: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (0 means all), for printing."""
    out = df.orderBy(*order) if order else df
    return out.limit(n) if n else out
