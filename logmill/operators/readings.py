"""Temperature readings ``uuid,timestamp,temp`` from raw lines.

A line is stripped of surrounding white space and split at every comma; the
fields themselves are not trimmed.  It is kept with at least three fields, a
time ``yyyy-MM-ddTHH:mm:ss[.f{1,9}]Z`` and a finite decimal temperature.  No
floor is applied: sensor faults such as -273.1 are real readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.functions import finite_decimal, iso_instant_z
from logmill.operators.materialize import stop_pushdown

READING_REASONS = ("empty", "short", "bad_time", "bad_temp")


def classify_readings(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")
                      ) -> DataFrame:
    """Every reading line typed, with ``reason``: ok or the first of READING_REASONS."""
    stripped = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    split = lines.select(*keep, stripped.alias("_line"),
                         F.split(stripped, ",", -1).alias("_parts"))
    typed = split.select(
        *keep, "_line", F.size("_parts").alias("n_fields"),
        F.get("_parts", 0).alias("uuid"),
        iso_instant_z(F.get("_parts", 1)).alias("ts"),
        finite_decimal(F.get("_parts", 2)).alias("temp"))
    reason = (F.when(F.col("_line") == "", "empty")
              .when(F.col("n_fields") < 3, "short")
              .when(F.col("ts").isNull(), "bad_time")
              .when(F.col("temp").isNull(), "bad_temp")
              .otherwise("ok"))
    return stop_pushdown(typed.withColumn("reason", reason).drop("_line"))


def readings_from_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")
                        ) -> DataFrame:
    """Valid readings: ``keep`` columns, uuid, ts (UTC) and temp; repeats included."""
    return classify_readings(lines, keep).where(F.col("reason") == "ok") \
        .select(*keep, "uuid", "ts", "temp")
