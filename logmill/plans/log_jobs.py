"""Batch jobs over raw web-log lines (``log_lines``).

Every job parses lines with the same rules (``logmill.operators.weblogs``):
split at every comma, at least nine fields, an ISO-8601 instant, a base-10
int status and a finite decimal ttfb.  Parsing is a narrow projection fused
into the scan's code-generated stage; only the grouped results shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions import TIME_KEY_FORMATS, time_key
from logmill.functions.render import space_message
from logmill.operators import aggregates as agg
from logmill.operators import callbacks, ranking, weblogs
from logmill.operators.materialize import write_by_reason
from logmill.plans import sql_parts as _sql
from logmill.session import run_dir, use_utc
from logmill.sinks import tables as keyed
from logmill.sinks.text import tsv_line, tuple_line, write_lines
from logmill.sinks.topics import read_topic, write_topic
from logmill.sources.files import filter_glob
from logmill.sources.tables import read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, "log_lines")


def _events(spark: SparkSession, folder: str, keep=("file_name", "line_no"),
            columns=weblogs.EVENT_COLUMNS) -> DataFrame:
    return weblogs.events_from_lines(_lines(spark, folder), keep=keep, columns=columns)


def count_events(spark: SparkSession, folder: str) -> DataFrame:
    """All log lines and the valid events among them, as one row."""
    classified = weblogs.classify_lines(_lines(spark, folder), keep=(), columns=())
    return agg.count_lines_and_events(classified)


def events_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Each log file's line count and valid event count."""
    classified = weblogs.classify_lines(_lines(spark, folder), keep=("file_name",), columns=())
    return agg.count_lines_and_events(classified, "file_name")


def log_line_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per reason: ok, or the first check a line fails."""
    classified = weblogs.classify_lines(_lines(spark, folder), keep=(), columns=())
    return agg.count_by(classified, "reason", "lines")


def distinct_hour_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (UTC hour, url) among valid events."""
    return agg.distinct_hour_urls(_events(spark, folder, keep=(), columns=("event_ts", "url")))


def hits_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Requests per full URL over valid events."""
    return agg.hits_per_url(_events(spark, folder, keep=(), columns=("url",)))


def top_urls(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested URLs; equal hits go to the larger URL."""
    hits = agg.hits_per_url(_events(spark, folder, keep=(), columns=("url",)))
    return ranking.top_k(hits, k, "hits", "url")


def first_n_events(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` lines in file-name then line order (0 means all)."""
    return ranking.first_n(_lines(spark, folder).select("file_name", "line_no", "value"), n,
                           ["file_name", "line_no"])


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per UTC hour (``hour_key``, ``event_count``)."""
    return agg.events_per_hour(_events(spark, folder, keep=(), columns=("event_ts",)))


def hourly_event_counts_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Read every log file, set invalid lines aside with a reason, count valid
    events per UTC hour and write ``hour_key<TAB>event_count`` text lines."""
    out = out or run_dir(spark, "hourly_event_counts")
    outcome = agg.hour_counts_and_rejects(
        weblogs.classify_lines(_lines(spark, folder), columns=("event_ts",)),
        ["file_name", "line_no", "value", "reason"])
    # The lines are scanned once; both outputs come from the stored outcome,
    # which holds one row per hour plus the rejected lines.
    outcome.write.mode("overwrite").parquet(f"{out}/outcome")
    stored = spark.read.parquet(f"{out}/outcome")
    stored.where(F.col("reason").isNotNull()) \
        .select("file_name", "line_no", "value", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejects")
    counts = stored.where(F.col("reason").isNull()) \
        .select(time_key("_hour").alias("hour_key"), F.col("_n").alias("event_count"))
    write_lines(counts, tsv_line("hour_key", "event_count"), f"{out}/counts",
                sort_within=["hour_key"])
    return read_result_pairs(spark, f"{out}/counts", "tab").select(
        F.col("key").alias("hour_key"), F.col("n").alias("event_count"))


def merge_partial_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file hourly partial counts merged into hourly totals."""
    partials = agg.partial_hourly_counts(
        _events(spark, folder, keep=("file_name",), columns=("event_ts",)))
    return agg.merge_partial_counts(partials)


def reduce_by_key_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file hourly partial counts folded with a user-supplied addition."""
    partials = agg.partial_hourly_counts(
        _events(spark, folder, keep=("file_name",), columns=("event_ts",)))
    folded = callbacks.reduce_by_key(partials.select("hour_key", "n"), "hour_key", "n",
                                     lambda a, b: a + b, "bigint")
    return folded.select("hour_key", F.col("n").alias("event_count"))


def approx_unique_urls_per_hour(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URLs per UTC hour (HyperLogLog++ sketch per hour)."""
    events = _events(spark, folder, keep=(), columns=("event_ts", "url"))
    return agg.approx_unique_urls_per_hour(events, rsd)


def event_counter_total(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Add this run's line count to the shared counter ``counts/total``.

    Starting from a fresh counter table unless ``table`` names an existing one;
    each run adds, so rerunning doubles the value.
    """
    table = table or f"{run_dir(spark, 'event_counter')}/counters"
    deltas = agg.count_rows(_lines(spark, folder), "value") \
        .select(F.lit("counts").alias("name"), F.lit("total").alias("field"), "value")
    keyed.add_to_counters(deltas, table)
    return keyed.read_counters(spark, table)


def ingest_csv_log_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Typed event table from raw lines; invalid lines quarantined with a reason.

    One write holds both: rows are partitioned by ``reason`` and then by UTC
    event date, so valid events and the quarantine are each read by pruning,
    and jobs that filter on a day read only that day's folder.  Log files
    arrive in day folders, so each task writes few dates and no shuffle is
    needed.
    """
    out = out or run_dir(spark, "ingest_csv_log_lines")
    classified = weblogs.classify_lines(_lines(spark, folder))
    # Rejected lines keep their text and sit under reason=<why>/event_date=null.
    ok = F.col("reason") == "ok"
    dated = classified.select(
        "file_name", "line_no", *weblogs.EVENT_COLUMNS,
        F.when(~ok, F.col("value")).alias("value"),
        F.when(ok, F.to_date("event_ts")).alias("event_date"), "reason")
    events, _ = write_by_reason(dated, f"{out}/lines",
                                ["file_name", "line_no", *weblogs.EVENT_COLUMNS, "value",
                                 "event_date"], extra_partitions=("event_date",))
    return events.select("file_name", "line_no", *weblogs.EVENT_COLUMNS)


def event_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid event with its hour and day keys in each spelling."""
    events = _events(spark, folder, columns=("event_ts",))
    return events.select("file_name", "line_no", "event_ts",
                         *[time_key("event_ts", name).alias(name) for name in TIME_KEY_FORMATS])


def _short_key(url):
    return F.substring(url, 21, 7)


def url_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Short URL key (characters 21-27), composite ``hour:url`` key and the
    hour recovered from it."""
    events = _events(spark, folder, columns=("event_ts", "url"))
    hour_url = F.concat_ws(":", time_key("event_ts", "hour_space"), F.col("url"))
    return events.select("file_name", "line_no", _short_key(F.col("url")).alias("short_key"),
                         hour_url.alias("hour_url")) \
        .withColumn("recovered_hour", F.substring_index("hour_url", ":", 1))


def map_records_url_keys(spark: SparkSession, folder: str) -> DataFrame:
    """A user-supplied one-to-one function (short URL key) applied per event."""
    events = _events(spark, folder, columns=("url",))
    return callbacks.map_records(events, "url", lambda url: url[20:27], "string", "short_key") \
        .select("file_name", "line_no", "short_key")


def read_result_pairs(spark: SparkSession, path: str, style: str) -> DataFrame:
    """Read ``key<TAB>n``, ``(key,n)`` or ``('key', n)`` lines back (style ``tab``,
    ``tuple`` or ``python``); non-numeric counts are skipped."""
    lines = spark.read.text(path)
    return parse_result_pairs(lines, style)


def parse_result_pairs(lines: DataFrame, style: str, value: str = "value") -> DataFrame:
    """(style, key, n) from result lines of the given style."""
    v = F.col(value)
    if style == "tab":
        parts = F.split(v, "\t", 2)
        key, n = F.get(parts, 0), F.get(parts, 1)
    else:
        # JVM tuples print (k,n); Python tuples print ('k', n).
        pattern = r"^\('(.*)', ([^,]*)\)$" if style == "python" else r"^\((.*),([^,]*)\)$"
        matched = v.rlike(pattern)
        key = F.when(matched, F.regexp_extract(v, pattern, 1))
        n = F.when(matched, F.regexp_extract(v, pattern, 2))
    from logmill.functions import base10_long
    typed = lines.select(F.lit(style).alias("style"), key.alias("key"), base10_long(n).alias("n"))
    return typed.where(F.col("n").isNotNull() & F.col("key").isNotNull())


def read_back_result_pairs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Hourly counts written as tab lines (plus damaged ``n/a`` lines) and as
    tuple lines, then read back into typed pairs."""
    out = out or run_dir(spark, "result_pairs")
    counts = hourly_event_counts(spark, folder)
    tab = counts.select(tsv_line("hour_key", "event_count").alias("line")).unionByName(
        counts.select(F.concat_ws("\t", "hour_key", F.lit("n/a")).alias("line")))
    write_lines(tab, "line", f"{out}/tab")
    write_lines(counts, tuple_line("hour_key", "event_count"), f"{out}/tuple")
    return read_result_pairs(spark, f"{out}/tab", "tab").unionByName(
        read_result_pairs(spark, f"{out}/tuple", "tuple"))


def space_log_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events rendered as space-separated messages and ingested back."""
    events = _events(spark, folder)
    messages = events.select("file_name", "line_no", space_message().alias("_msg"))
    back = weblogs.parse_delimited(
        messages.withColumn("_msg", F.translate("_msg", " ", ",")), "_msg", ",",
        keep=("file_name", "line_no"))
    return back.where(F.col("reason") == "ok").select("file_name", "line_no",
                                                      *weblogs.EVENT_COLUMNS)


def publish_log_files_to_topic(spark: SparkSession, folder: str, location: str | None = None,
                               topic: str = "weblogs-text", fmt: str = "parquet") -> DataFrame:
    """Backfill stored log files into a topic: one space-separated message per
    valid line, no key.  Returns the published message values."""
    location = location or f"{run_dir(spark, 'publish_log_files')}/topic"
    messages = _events(spark, folder, keep=()).select(
        F.lit(None).cast("binary").alias("key"), space_message().cast("binary").alias("value"))
    write_topic(messages, location, topic, fmt)
    if fmt == "kafka":
        return messages.select(F.decode("value", "UTF-8").alias("value"))
    return read_topic(spark, location).select(F.decode("value", "UTF-8").alias("value"))


def scan_log_lines_glob(spark: SparkSession, folder: str,
                        glob: str = "weblogs/dt=2024-03-1*/*.log") -> DataFrame:
    """Lines of only the files whose whole path matches ``glob``."""
    return filter_glob(_lines(spark, folder), glob).select("file_name", "line_no", "value")


# ---- SQL checks (DuckDB) over the same tables --------------------------


_VALID = _sql.valid_lines("log_lines", "file_name, line_no")
_HOURLY = f"""SELECT {_sql.hour_key('event_ts')} AS hour_key, count(*) AS event_count
FROM {_VALID} GROUP BY 1"""

LINES_AND_VALID_EVENTS_SQL = f"""SELECT count(*) AS lines,
  count(*) FILTER (WHERE reason = 'ok') AS valid_events
FROM {_sql.classified_lines('log_lines', 'file_name')}"""

LINES_AND_VALID_EVENTS_PER_FILE_SQL = f"""SELECT file_name, count(*) AS lines,
  count(*) FILTER (WHERE reason = 'ok') AS valid_events
FROM {_sql.classified_lines('log_lines', 'file_name')} GROUP BY file_name"""

LINES_PER_REJECT_REASON_SQL = f"""SELECT reason, count(*) AS lines
FROM {_sql.classified_lines('log_lines', 'file_name')} GROUP BY reason"""

DISTINCT_HOUR_URLS_SQL = f"SELECT DISTINCT {_sql.hour_key('event_ts')} AS hour_key, url FROM {_VALID}"

HITS_PER_URL_SQL = f"SELECT url, count(*) AS hits FROM {_VALID} GROUP BY url"

TOP_FIVE_URLS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY hits DESC, url DESC) AS INTEGER) AS rank,
  url, hits FROM ({HITS_PER_URL_SQL}) ORDER BY rank LIMIT 5"""

FIRST_TWENTY_LINES_SQL = """SELECT file_name, line_no, value FROM log_lines
ORDER BY file_name, line_no LIMIT 20"""

HOURLY_EVENT_COUNTS_SQL = _HOURLY

HOURLY_COUNTS_FROM_FILE_PARTIALS_SQL = f"""SELECT hour_key, CAST(sum(n) AS BIGINT) AS event_count
FROM (SELECT file_name, {_sql.hour_key('event_ts')} AS hour_key, count(*) AS n
      FROM {_VALID} GROUP BY 1, 2) GROUP BY hour_key"""

LINE_COUNTER_SQL = "SELECT 'counts' AS name, 'total' AS field, count(*) AS value FROM log_lines"

TYPED_LOG_EVENTS_SQL = f"""SELECT file_name, line_no, uuid, event_ts, url, user_id, country,
  ua_browser, ua_os, response_code, ttfb FROM {_VALID}"""

EVENT_TIME_KEYS_SQL = f"""SELECT file_name, line_no, event_ts,
  strftime(event_ts, '%Y-%m-%d:%H') AS hour_colon, strftime(event_ts, '%y-%m-%d %H') AS hour_short,
  strftime(event_ts, '%Y-%m-%dT%H') AS hour_t, strftime(event_ts, '%Y-%m-%d %H') AS hour_space,
  strftime(event_ts, '%Y%m%d_%H') AS hour_compact, strftime(event_ts, '%y-%m-%d') AS day_short
FROM {_VALID}"""

URL_KEYS_SQL = f"""SELECT file_name, line_no, substr(url, 21, 7) AS short_key,
  strftime(event_ts, '%Y-%m-%d %H') || ':' || url AS hour_url,
  split_part(strftime(event_ts, '%Y-%m-%d %H') || ':' || url, ':', 1) AS recovered_hour
FROM {_VALID}"""

SHORT_URL_KEYS_SQL = f"SELECT file_name, line_no, substr(url, 21, 7) AS short_key FROM {_VALID}"

RESULT_PAIRS_SQL = f"""SELECT 'tab' AS style, hour_key AS key, event_count AS n FROM ({_HOURLY})
UNION ALL SELECT 'tuple', hour_key, event_count FROM ({_HOURLY})"""

SPACE_ROUND_TRIP_SQL = f"""SELECT file_name, line_no, uuid, event_ts, url, user_id, country,
  ua_browser, ua_os, response_code, round(ttfb, 4) AS ttfb FROM {_VALID}"""

GLOB_LINES_SQL = r"""SELECT file_name, line_no, value FROM log_lines
WHERE regexp_full_match(file_name, 'weblogs/dt=2024-03-1[^/]*/[^/]*\.log')"""

PUBLISHED_SPACE_MESSAGES_SQL = f"""SELECT concat_ws(' ', uuid, strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%fZ'),
  url, user_id, country, ua_browser, ua_os, CAST(response_code AS VARCHAR), printf('%.4f', ttfb)) AS value
FROM {_VALID}"""
