"""Keep filters from re-running expensive parsing.

Catalyst pushes a filter below the projection that computes its column and
substitutes the column's expression into the filter.  For a parsed column
(a split and a strict time parse, or a JSON document) the parse then runs in
the filter and again in the projection, once per reference.  Passing the
computed columns through a one-row generator (``inline`` of a one-element
array) keeps later filters above it: each row is parsed once, in one
code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stop_pushdown(df: DataFrame) -> DataFrame:
    """The same rows and columns; filters on them stay above their computation."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def reject_text() -> Column:
    """``original`` for rows that are set aside, null for valid rows, which their columns describe."""
    return F.when(F.col("reason") != "ok", F.col("original")).alias("original")


def write_by_reason(classified: DataFrame, path: str, columns: list[str],
                    extra_partitions: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Write classified rows once, partitioned by ``reason``; return the valid
    rows and the rejected rows read back from ``path``.

    Valid rows and rejects come from one scan and one write of the input;
    each read prunes to its own ``reason`` folders.  ``reason`` has a few
    values, so every task writes a few files and nothing shuffles.
    ``extra_partitions`` are further partition columns of ``columns``.
    """
    table = classified.select(*columns, "reason")
    table.write.mode("overwrite").partitionBy("reason", *extra_partitions).parquet(path)
    stored = classified.sparkSession.read.schema(table.schema).parquet(path)
    ok = F.col("reason") == "ok"
    return stored.where(ok), stored.where(~ok)
