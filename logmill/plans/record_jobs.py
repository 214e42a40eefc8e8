"""Batch jobs over the Avro log export (``log_records``: nine string fields).

The export is read by file type (Avro or Parquet).  Records are typed with the
same rules as raw lines; ``count(DISTINCT url)`` per hour is planned by Spark
as a partial aggregate on (hour, url) followed by a count per hour, so the
one URL that holds a tenth of all traffic is deduplicated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import iso_instant
from logmill.operators import aggregates as agg
from logmill.operators import weblogs
from logmill.plans import sql_parts as _sql
from logmill.session import run_dir, use_utc
from logmill.sinks import tables as keyed
from logmill.sinks.text import tuple_line, write_lines
from logmill.sources.tables import read_export, table_path

# Catalog of the stored distinct-URL table: hour is the row key, the count
# goes to column count_unique_url of family data.
UNIQUE_URLS_CATALOG = keyed.catalog(
    "datetime_hour", {"count_unique_url": ("data", "count_unique_url", "int")})


def _records(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_export(spark, table_path(folder, "log_records"))


def log_records_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per reason: ok, bad_time, bad_code or bad_ttfb (first failing check)."""
    classified = weblogs.classify_records(_records(spark, folder), columns=())
    return agg.count_by(classified, "reason", "records")


def normalize_event_times(spark: SparkSession, folder: str) -> DataFrame:
    """Raw timestamp text and the UTC instant it names (null when unparseable)."""
    return _records(spark, folder).select(F.col("timestamp").alias("raw_ts"),
                                          iso_instant("timestamp").alias("event_ts"))


def hourly_unique_urls(spark: SparkSession, folder: str, key_format: str = "hour_space"
                       ) -> DataFrame:
    """Exact distinct URLs per UTC hour over valid records."""
    events = weblogs.events_from_records(_records(spark, folder), columns=("event_ts", "url"))
    return agg.unique_urls_per_hour(events, key_format, "hour", "unique_urls")


def hourly_unique_urls_table(spark: SparkSession, folder: str, out: str | None = None
                             ) -> DataFrame:
    """Distinct URLs per UTC hour saved through a column catalog, replacing
    earlier contents, and read back through the same catalog."""
    out = out or f"{run_dir(spark, 'hourly_unique_urls')}/table"
    counts = hourly_unique_urls(spark, folder, "hour_space").select(
        F.col("hour").alias("datetime_hour"),
        F.col("unique_urls").cast("int").alias("count_unique_url"))
    keyed.save_catalog_mapped(counts, UNIQUE_URLS_CATALOG, out)
    return keyed.load_catalog_mapped(spark, UNIQUE_URLS_CATALOG, out)


def hourly_unique_urls_to_cells(spark: SparkSession, folder: str, table: str | None = None
                                ) -> DataFrame:
    """Distinct URLs per UTC hour put as cells ``(hour, url, count, n)`` into a
    keyed cell table; a later put of a cell replaces it, so reruns change nothing."""
    table = table or f"{run_dir(spark, 'hourly_unique_urls_cells')}/cells"
    counts = hourly_unique_urls(spark, folder, "hour_colon")
    keyed.merge_cells(keyed.to_cells(counts, "hour", "url", "count", "unique_urls"), table)
    return keyed.read_cells(spark, table)


def hourly_prefix_counts_to_text(spark: SparkSession, folder: str, out: str | None = None
                                 ) -> DataFrame:
    """Records per first 13 characters of the raw timestamp, written as ``(key,n)`` lines."""
    out = out or f"{run_dir(spark, 'hourly_prefix_counts')}/text"
    counts = agg.prefix_counts(_records(spark, folder), "timestamp", 13)
    result = counts.withColumn("line", tuple_line("hour_prefix", "event_count"))
    result.write.mode("overwrite").parquet(out + "_table")
    stored = result.sparkSession.read.parquet(out + "_table")
    write_lines(stored, "line", out)
    return stored


# ---- SQL checks (DuckDB) over the same tables --------------------------


_TYPED_RECORDS = f"""(SELECT *, CASE WHEN event_ts IS NULL THEN 'bad_time'
    WHEN response_code IS NULL THEN 'bad_code' WHEN ttfb IS NULL THEN 'bad_ttfb' ELSE 'ok' END AS reason
  FROM (SELECT url, {_sql.iso_instant('"timestamp"')} AS event_ts,
               {_sql.base10_int('code')} AS response_code, {_sql.finite_decimal('ttfb')} AS ttfb
        FROM log_records))"""

RECORDS_PER_REJECT_REASON_SQL = f"SELECT reason, count(*) AS records FROM {_TYPED_RECORDS} GROUP BY reason"

NORMALIZED_EVENT_TIMES_SQL = f"""SELECT "timestamp" AS raw_ts, {_sql.iso_instant('"timestamp"')} AS event_ts
FROM log_records"""

HOURLY_UNIQUE_URLS_SQL = f"""SELECT {_sql.hour_key('event_ts', '%Y-%m-%d %H')} AS datetime_hour,
  CAST(count(DISTINCT url) AS INTEGER) AS count_unique_url
FROM {_TYPED_RECORDS} WHERE reason = 'ok' GROUP BY 1"""

HOURLY_UNIQUE_URL_CELLS_SQL = f"""SELECT {_sql.hour_key('event_ts')} AS row_key, 'url' AS family,
  'count' AS qualifier, CAST(count(DISTINCT url) AS VARCHAR) AS value
FROM {_TYPED_RECORDS} WHERE reason = 'ok' GROUP BY 1"""

HOURLY_PREFIX_COUNTS_SQL = """SELECT substr("timestamp", 1, 13) AS hour_prefix, count(*) AS event_count,
  '(' || substr("timestamp", 1, 13) || ',' || CAST(count(*) AS VARCHAR) || ')' AS line
FROM log_records GROUP BY 1"""
