"""Batch jobs over readings, reviews, payments, traffic and access lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from logmill.operators import access, aggregates as agg, click_graph, readings, reviews, traffic
from logmill.operators.materialize import reject_text, write_by_reason
from logmill.plans import sql_parts as _sql
from logmill.session import run_dir, use_utc
from logmill.sinks import tables as keyed
from logmill.sinks.text import tsv_line, write_lines
from logmill.sources.tables import read_table

PAYMENT_KEYS = ["name", "dt", "uuid"]
PAYMENTS_SCHEMA = "name STRING, dt TIMESTAMP, uuid STRING, amt DECIMAL(18,2)"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


# ---- readings -------------------------------------------------------------

def ingest_reading_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed readings; short lines, bad times and non-numeric values set aside."""
    out = out or run_dir(spark, "ingest_readings")
    lines = _table(spark, folder, "reading_lines").withColumn("original", F.col("value"))
    columns = ["file_name", "line_no", "uuid", "ts", "temp"]
    classified = readings.classify_readings(lines, keep=("file_name", "line_no", "original"))
    valid, _ = write_by_reason(classified.select(*columns, reject_text(), "reason"), f"{out}/readings",
                               [*columns, "original"])
    return valid.select("file_name", "line_no", "uuid", "ts", "temp")


def reading_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reading lines per reason: ok or the first failing check."""
    classified = readings.classify_readings(_table(spark, folder, "reading_lines"), keep=())
    return agg.count_by(classified, "reason", "lines")


def daily_max_temperature_job(spark: SparkSession, folder: str, out: str | None = None
                              ) -> DataFrame:
    """True maximum temperature per UTC day, also written as ``yy-MM-dd<TAB>max`` text.

    The text has six decimals; the rows returned have the value itself."""
    work = run_dir(spark, "daily_max_temperature")
    valid = readings.readings_from_lines(_table(spark, folder, "reading_lines"), keep=())
    maxima = agg.max_per_day(valid)
    maxima.write.parquet(f"{work}/table")
    stored = spark.read.schema(maxima.schema).parquet(f"{work}/table")
    write_lines(stored, tsv_line("day_key", "max_temp", float_digits=6), out or f"{work}/text",
                sort_within=["day_key"])
    return stored


# ---- reviews --------------------------------------------------------------

def ingest_review_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Review text and rating of each data line (headers skipped)."""
    return reviews.reviews_from_lines(_table(spark, folder, "review_lines"))


def rating_histogram_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per rating string, exactly as written."""
    rated = reviews.reviews_from_lines(_table(spark, folder, "review_lines"))
    return agg.count_by(rated, "rating", "reviews")


# ---- payments -------------------------------------------------------------

def current_payments(writes: DataFrame) -> DataFrame:
    """Per (name, dt, uuid), the amount of the write with the greatest write_id."""
    return keyed.upsert_latest(writes, PAYMENT_KEYS, ["amt"], "write_id")


def payments_table_load(spark: SparkSession, folder: str, location: str | None = None,
                        namespace: str = "payments_ns", table: str = "payments") -> DataFrame:
    """Recreate the payments namespace and table, then upsert every write."""
    location = location or run_dir(spark, "payments_table")
    name = keyed.recreate_table(spark, namespace, table, PAYMENTS_SCHEMA, location)
    current = current_payments(_table(spark, folder, "payment_writes"))
    current.select("name", "dt", "uuid", F.col("amt").cast("decimal(18,2)")) \
        .write.insertInto(name, overwrite=True)
    return spark.table(name)


def payments_per_name_day(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of current amounts per payer and payment day."""
    current = current_payments(_table(spark, folder, "payment_writes"))
    return agg.sum_amounts(current)


def amount_history(writes: DataFrame) -> DataFrame:
    """Every amount that a payment has had, with the time from and to which it was in force.

    A write opens a version if it is the payment's first or changes its amount;
    null differs from every number.  The last version has no end.  Rows are put in
    order per payment, never per payer.
    """
    by_key = Window.partitionBy(*PAYMENT_KEYS).orderBy("write_id")
    first, same = F.lag("write_id").over(by_key).isNull(), F.col("amt").eqNullSafe(F.lag("amt").over(by_key))
    opened = writes.select(*PAYMENT_KEYS, "write_id", "amt", "written_at", (first | ~same).alias("opens")).where("opens")
    return opened.select(*PAYMENT_KEYS, F.row_number().over(by_key).cast("bigint").alias("version"), "amt",
                         F.col("written_at").alias("valid_from"), F.lead("written_at").over(by_key).alias("valid_to"))


def payment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount a payment has had and the time it was in force, from the write log."""
    return amount_history(_table(spark, folder, "payment_writes"))


# ---- traffic --------------------------------------------------------------

def traffic_bulk_load(spark: SparkSession, folder: str, location: str | None = None,
                      table: str = "traffic") -> DataFrame:
    """Append loadable traffic lines to a typed table and warn of rejected ones.

    Rejected lines are counted while the others are written."""
    location = location or run_dir(spark, "traffic_load")
    seen = Observation("traffic lines")
    traffic.classify_traffic(_table(spark, folder, "traffic_lines")) \
        .observe(seen, F.count_if(~F.col("loaded")).alias("rejected")) \
        .where("loaded").select("clock", "node_id", "bits_sent", "bits_received") \
        .write.mode("append").parquet(f"{location}/{table}")
    if rejected := seen.get.get("rejected"):
        logging.getLogger("logmill").warning("%d traffic lines rejected", rejected)
    return spark.read.schema(traffic.TRAFFIC_SCHEMA).parquet(f"{location}/{table}")


def traffic_per_node_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals per node over the traffic lines that load."""
    return traffic.per_node_hour(traffic.classify_traffic(_table(spark, folder, "traffic_lines")).where("loaded"))


# ---- access lines ---------------------------------------------------------

def ingest_access_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed access lines of the three forms; unmatched lines set aside."""
    out = out or run_dir(spark, "ingest_access")
    lines = _table(spark, folder, "access_lines").withColumn("original", F.col("value"))
    classified = access.classify_access_lines(lines, keep=("file_name", "line_no", "original"))
    valid, _ = write_by_reason(classified.select(*access.ACCESS_COLUMNS, reject_text(), "reason"), f"{out}/lines",
                               [*access.ACCESS_COLUMNS, "original"])
    return valid.select(*access.ACCESS_COLUMNS)


def access_hits_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and summed response bytes per requested path."""
    lines = _table(spark, folder, "access_lines")
    return access.hits_per_path(access.access_from_lines(lines, ("request", "bytes"), keep=()))


def click_rank(spark: SparkSession, folder: str, site: str = "http://example.com") -> DataFrame:
    """Pages of the site and those that link to it, ranked by the clicks that lead to them."""
    served = access.access_from_lines(_table(spark, folder, "access_lines"), ("request", "referer"), keep=())
    return click_graph.click_rank(click_graph.clicks_between_pages(served, site), run_dir(spark, "click_rank"))


# ---- SQL checks (DuckDB) over the same tables --------------------------

_READING_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z"
_READINGS = f"""(SELECT *, CASE WHEN _line = '' THEN 'empty' WHEN len(_f) < 3 THEN 'short'
    WHEN ts IS NULL THEN 'bad_time' WHEN temp IS NULL THEN 'bad_temp' ELSE 'ok' END AS reason
  FROM (SELECT file_name, line_no, _line, _f, _f[1] AS uuid,
               {_sql.iso_instant('_f[2]', _READING_TIME)} AS ts, {_sql.finite_decimal('_f[3]')} AS temp
        FROM (SELECT *, string_split(_line, ',') AS _f
              FROM (SELECT file_name, line_no,
                           regexp_replace(value, '^[ \\t\\n\\v\\f\\r]+|[ \\t\\n\\v\\f\\r]+$', '', 'g') AS _line
                    FROM reading_lines))))"""

TYPED_READINGS_SQL = f"SELECT file_name, line_no, uuid, ts, temp FROM {_READINGS} WHERE reason = 'ok'"

READING_LINES_PER_REASON_SQL = f"SELECT reason, count(*) AS lines FROM {_READINGS} GROUP BY reason"

DAILY_MAX_TEMPERATURE_SQL = f"""SELECT strftime(date_trunc('day', ts), '%y-%m-%d') AS day_key,
  max(temp) AS max_temp FROM {_READINGS} WHERE reason = 'ok' GROUP BY 1"""

_QUOTED = '^"((?:[^"]|"")*)"(,|$)'


def _csv_first(x: str) -> tuple[str, str]:
    value = (f"""(CASE WHEN regexp_matches({x}, '{_QUOTED}')
        THEN replace(regexp_extract({x}, '{_QUOTED}', 1), '""', '"')
        ELSE regexp_extract({x}, '^([^,]*)', 1) END)""")
    raw_len = (f"""(CASE WHEN regexp_matches({x}, '{_QUOTED}')
        THEN length(regexp_extract({x}, '{_QUOTED}', 1)) + 2
        ELSE length(regexp_extract({x}, '^([^,]*)', 1)) END)""")
    return value, raw_len


_R1, _N1 = _csv_first("value")
_R2, _ = _csv_first("_rest")
REVIEW_FIELDS_SQL = f"""SELECT file_name, line_no, review,
  CASE WHEN _rest IS NOT NULL THEN {_R2} END AS rating
FROM (SELECT file_name, line_no, {_R1} AS review,
        CASE WHEN substr(value, {_N1} + 1, 1) = ',' THEN substr(value, {_N1} + 2) END AS _rest
      FROM review_lines WHERE line_no > 1)"""

REVIEWS_PER_RATING_SQL = f"SELECT rating, count(*) AS reviews FROM ({REVIEW_FIELDS_SQL}) GROUP BY rating"

CURRENT_PAYMENTS_SQL = """SELECT name, CAST(dt AS TIMESTAMP) AS dt, uuid, amt FROM (
  SELECT *, row_number() OVER (PARTITION BY name, dt, uuid ORDER BY write_id DESC) AS _rn
  FROM payment_writes) WHERE _rn = 1"""

PAYMENT_HISTORY_SQL = """WITH log AS (SELECT *, row_number() OVER k AS n, lag(amt) OVER k AS before FROM payment_writes
  WINDOW k AS (PARTITION BY name, dt, uuid ORDER BY write_id))
SELECT name, CAST(dt AS TIMESTAMP) AS dt, uuid, row_number() OVER k AS version, amt, CAST(written_at AS TIMESTAMP) AS valid_from,
  CAST(lead(written_at) OVER k AS TIMESTAMP) AS valid_to
FROM log WHERE n = 1 OR amt IS DISTINCT FROM before WINDOW k AS (PARTITION BY name, dt, uuid ORDER BY write_id)"""

PAYMENTS_PER_NAME_DAY_SQL = f"""SELECT name, dt, CAST(sum(amt) AS DECIMAL(28,2)) AS total_amt
FROM ({CURRENT_PAYMENTS_SQL}) GROUP BY name, dt"""

LOADED_TRAFFIC_SQL = f"""SELECT clock, node_id, bits_sent, bits_received FROM (
  SELECT len(_f) AS n,
    CASE WHEN regexp_full_match(_f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime(_f[1], '%Y-%m-%d %H:%M:%S') END AS clock,
    _f[2] AS node_id, {_sql.base10_int('_f[3]', 'BIGINT')} AS bits_sent,
    {_sql.base10_int('_f[4]', 'BIGINT')} AS bits_received
  FROM (SELECT string_split(value, ',') AS _f FROM traffic_lines))
WHERE n = 4 AND clock IS NOT NULL AND bits_sent IS NOT NULL AND bits_received IS NOT NULL"""

TRAFFIC_PER_NODE_HOUR_SQL = f"""SELECT node_id, date_trunc('hour', clock) AS hour_start, count(*) AS readings,
  CAST(sum(CAST(bits_sent AS HUGEINT)) AS DECIMAL(38,0)) AS bits_sent, CAST(sum(CAST(bits_received AS HUGEINT)) AS DECIMAL(38,0)) AS bits_received
FROM ({LOADED_TRAFFIC_SQL}) GROUP BY 1, 2"""

_ACC_COMMON = r'(\S+) (\S+) (\S+) \[([^\]]*)\] "([^"]*)" ([+-]?[0-9]+) (-|[0-9]+)'
_ACC_COMBINED = _ACC_COMMON + r' "([^"]*)" "([^"]*)"'
_ACC_IO = _ACC_COMBINED + r" (-|[0-9]+) (-|[0-9]+)"


def _g(i: int) -> str:
    return f"regexp_extract(value, '^{_ACC_IO}$', {i})"


def _tail(i: int) -> str:
    return f"regexp_extract(value, ' (-|[0-9]+) (-|[0-9]+)$', {i})"


def _gc(i: int) -> str:
    return f"regexp_extract(value, '^{_ACC_COMBINED}$', {i})"


def _gm(i: int) -> str:
    return f"regexp_extract(value, '^{_ACC_COMMON}$', {i})"


def _pick(i: int) -> str:
    return f"(CASE fmt WHEN 'combinedio' THEN {_g(i)} WHEN 'combined' THEN {_gc(i)} ELSE {_gm(i)} END)"


def _nd(x: str) -> str:
    return f"NULLIF({x}, '-')"


TYPED_ACCESS_LINES_SQL = f"""SELECT * FROM (
  SELECT file_name, line_no, fmt, {_nd(_pick(1))} AS host, {_nd(_pick(2))} AS ident,
    {_nd(_pick(3))} AS user_name,
    CAST(try_strptime({_pick(4)}, '%d/%b/%Y:%H:%M:%S %z') AS TIMESTAMP) AS ts,
    {_pick(5)} AS request, TRY_CAST({_pick(6)} AS INTEGER) AS status,
    TRY_CAST({_nd(_pick(7))} AS BIGINT) AS bytes,
    CASE WHEN fmt <> 'common' THEN {_nd(_pick(8))} END AS referer,
    CASE WHEN fmt <> 'common' THEN {_nd(_pick(9))} END AS agent,
    CASE WHEN fmt = 'combinedio' THEN TRY_CAST({_nd(_tail(1))} AS BIGINT) END AS bytes_in,
    CASE WHEN fmt = 'combinedio' THEN TRY_CAST({_nd(_tail(2))} AS BIGINT) END AS bytes_out
  FROM (SELECT *, CASE WHEN regexp_full_match(value, '{_ACC_IO}') THEN 'combinedio'
                       WHEN regexp_full_match(value, '{_ACC_COMBINED}') THEN 'combined'
                       WHEN regexp_full_match(value, '{_ACC_COMMON}') THEN 'common' END AS fmt
        FROM access_lines))
WHERE fmt IS NOT NULL AND ts IS NOT NULL AND status IS NOT NULL"""

ACCESS_HITS_PER_PATH_SQL = f"""SELECT string_split(request, ' ')[2] AS path, count(*) AS hits,
  CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ({TYPED_ACCESS_LINES_SQL}) WHERE len(string_split(request, ' ')) >= 2 GROUP BY 1"""
