"""Keyed aggregates over typed events and other tables.

Every aggregate is a ``groupBy`` that Spark splits into a map-side partial
aggregate and a final one, so hot keys (one URL is a tenth of all traffic) are
combined before the shuffle.  Hour keys are grouped on the truncated instant
and formatted last: grouping on a two-digit-year string would merge centuries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions import time_key


def _hour(ts: str = "event_ts") -> Column:
    return F.date_trunc("hour", F.col(ts))


def count_lines_and_events(classified: DataFrame, *by: str) -> DataFrame:
    """All lines and valid ones (``reason == 'ok'``), overall or per ``by``."""
    aggs = [F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("reason") == "ok").alias("valid_events")]
    return classified.groupBy(*by).agg(*aggs)


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    """Number of rows, as a one-row table."""
    return df.agg(F.count(F.lit(1)).alias(name))


def events_per_hour(events: DataFrame, key_format: str = "hour_colon",
                    key_name: str = "hour_key", count_name: str = "event_count") -> DataFrame:
    """Events per UTC hour; empty hours are absent and duplicates count."""
    return (events.groupBy(_hour().alias("_hour"))
            .agg(F.count(F.lit(1)).alias(count_name))
            .select(time_key("_hour", key_format).alias(key_name), count_name))


def hour_counts_and_rejects(classified: DataFrame, reject_cols: list[str]) -> DataFrame:
    """Valid-event counts per UTC hour and the rejected rows, from one pass.

    Valid rows fold map-side into one partial count per hour; each rejected
    row is its own group (a row id keeps repeated rows apart, so no group
    grows with repeats).  Returns ``_hour``, ``_n`` and ``reject_cols``:
    hour rows have ``_hour`` and ``_n`` set and null ``reason``, reject rows
    carry their columns with null ``_hour``.  Only the hourly partials and
    the rejects shuffle.
    """
    ok = F.col("reason") == "ok"
    keys = [F.when(ok, _hour()).alias("_hour"),
            F.when(~ok, F.monotonically_increasing_id()).alias("_row"),
            *[F.when(~ok, F.col(c)).alias(c) for c in reject_cols]]
    return (classified.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
            .select("_hour", "_n", *reject_cols))


def partial_hourly_counts(events: DataFrame, shard: str = "file_name") -> DataFrame:
    """Per-shard hourly counts: (shard, hour_key, n), the mapper/combiner output."""
    return (events.groupBy(F.col(shard), _hour().alias("_hour"))
            .agg(F.count(F.lit(1)).alias("n"))
            .select(shard, time_key("_hour").alias("hour_key"), "n"))


def merge_partial_counts(pairs: DataFrame, key: str = "hour_key", n: str = "n",
                         total: str = "event_count") -> DataFrame:
    """Add already aggregated (key, n) pairs into one total per key."""
    return pairs.groupBy(key).agg(F.sum(n).cast("bigint").alias(total))


def distinct_hour_urls(events: DataFrame, key_format: str = "hour_colon") -> DataFrame:
    """Each distinct (UTC hour, url) pair."""
    return (events.select(_hour().alias("_hour"), "url").distinct()
            .select(time_key("_hour", key_format).alias("hour_key"), "url"))


def unique_urls_per_hour(events: DataFrame, key_format: str = "hour_colon",
                         key_name: str = "hour_key", count_name: str = "unique_urls") -> DataFrame:
    """Exact number of distinct URLs per UTC hour.

    Spark plans ``count(DISTINCT url)`` as a partial aggregate on (hour, url),
    a shuffle on (hour, url) and a final count per hour, so a hot URL is
    deduplicated map-side and no single hour's URL set is held in one task.
    """
    return (events.groupBy(_hour().alias("_hour"))
            .agg(F.count_distinct("url").alias(count_name))
            .select(time_key("_hour", key_format).alias(key_name), count_name))


def approx_unique_urls_per_hour(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per UTC hour with a HyperLogLog++ sketch.

    The sketch per hour has a fixed size (set by ``rsd``) whatever the number
    of URLs; partial sketches merge by register maximum, so the estimate does
    not depend on row order or partitioning.
    """
    return (events.groupBy(_hour().alias("_hour"))
            .agg(F.approx_count_distinct("url", rsd).cast("double").alias("unique_urls_est"))
            .select(time_key("_hour").alias("hour_key"), "unique_urls_est"))


def hits_per_url(events: DataFrame) -> DataFrame:
    """Requests per full URL (query text included)."""
    return events.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def prefix_counts(df: DataFrame, col: str, length: int = 13,
                  key_name: str = "hour_prefix", count_name: str = "event_count") -> DataFrame:
    """Counts by the first ``length`` characters of an unparsed text column.

    Invalid times still count; text shorter than ``length`` is its own key.
    """
    return (df.groupBy(F.substring(F.col(col), 1, length).alias(key_name))
            .agg(F.count(F.lit(1)).alias(count_name)))


def max_per_day(readings: DataFrame, ts: str = "ts", value: str = "temp",
                key_format: str = "day_short") -> DataFrame:
    """True maximum per UTC day, keyed by a day spelling; no floor or cap."""
    return (readings.groupBy(F.date_trunc("day", F.col(ts)).alias("_day"))
            .agg(F.max(value).alias("max_temp"))
            .select(time_key("_day", key_format).alias("day_key"), "max_temp"))


def count_by(df: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per distinct value of ``key`` (null is a key of its own)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))


def sum_amounts(payments: DataFrame, keys: tuple[str, ...] = ("name", "dt"),
                amount: str = "amt") -> DataFrame:
    """Exact decimal sum per key; null amounts skipped, all-null gives null."""
    return payments.groupBy(*keys).agg(
        F.sum(F.col(amount).cast("decimal(18,2)")).cast("decimal(28,2)").alias("total_amt"))
