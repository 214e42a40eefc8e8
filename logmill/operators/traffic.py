"""Network traffic counters ``clock,node_id,bits_sent,bits_received``.

A line loads when it has exactly four comma-separated fields, a clock
``yyyy-MM-dd HH:mm:ss`` (four-digit year, real time, UTC) and two signed
base-10 integers within the 64-bit range.  Everything else is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import base10_long, plain_datetime
from logmill.operators.materialize import stop_pushdown


def classify_traffic(lines: DataFrame) -> DataFrame:
    """Every traffic line typed, with ``loaded`` true when all rules hold."""
    parts = F.split(F.col("value"), ",", -1)
    split = lines.select("file_name", "line_no", parts.alias("_p"))
    typed = split.select(
        "file_name", "line_no", F.size("_p").alias("n_fields"),
        plain_datetime(F.get("_p", 0)).alias("clock"), F.get("_p", 1).alias("node_id"),
        base10_long(F.get("_p", 2)).alias("bits_sent"),
        base10_long(F.get("_p", 3)).alias("bits_received"))
    loaded = ((F.col("n_fields") == 4) & F.col("clock").isNotNull()
              & F.col("bits_sent").isNotNull() & F.col("bits_received").isNotNull())
    return stop_pushdown(typed.withColumn("loaded", loaded))


TRAFFIC_SCHEMA = "clock timestamp, node_id string, bits_sent bigint, bits_received bigint"


def per_node_hour(loaded: DataFrame) -> DataFrame:
    """Readings and exact sums of both counters per node and UTC hour.

    A long has 19 digits, so the sums are decimals of 38.
    """
    return loaded.groupBy("node_id", F.date_trunc("hour", "clock").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        *(F.sum(F.col(c).cast("decimal(28,0)")).cast("decimal(38,0)").alias(c) for c in ("bits_sent", "bits_received")))
