"""Sorting, top-k and first-n.

Top-k uses ``orderBy(...).limit(k)``, which Spark plans as a per-partition
top-k followed by a merge of k rows per partition (TakeOrderedAndProject), so
no full sort happens.  Ties are broken on the key itself, making the order
total and the result deterministic.  A global rank over a whole table is
computed from range-partitioned, sorted part files (see
``logmill.plans.text_jobs``), never by pulling rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, by: str, tie: str, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``by`` descending, ties to the larger ``tie``, ranked 1..k."""
    order = [F.col(by).desc(), F.col(tie).desc()]
    top = df.orderBy(*order).limit(k)
    # The window spans at most k rows that the limit already gathered.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_name),
                      *df.columns)


def first_n(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order``; ``n == 0`` means all rows, sorted."""
    ordered = df.orderBy(*order)
    return ordered.limit(n) if n else ordered


def sort_by_key(df: DataFrame, keys: list[str], within_partitions: bool = False) -> DataFrame:
    """Sort by key text in byte (code-point) order.

    ``within_partitions`` sorts each partition only, for sorted part files
    after a range or hash partitioning by the same keys.
    """
    return df.sortWithinPartitions(*keys) if within_partitions else df.orderBy(*keys)
