"""Streaming jobs over the input tables, run until the available input is
processed (``availableNow``), returning the tables they keep current.

Each run gets a fresh folder under the shared root holding its checkpoints
and output tables.  Passing the same ``work`` folder again resumes from the
checkpoints: only new input is processed, and replayed batches rewrite their
own output, so stops and restarts neither lose nor repeat rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.render import MICRO_INSTANT, json_row, space_message
from logmill.operators import json_logs, weblogs
from logmill.plans import log_jobs as _log
from logmill.plans import message_jobs as _msg
from logmill.plans import sql_parts as _sql
from logmill.plans import table_jobs as _tab
from logmill.session import run_dir, use_utc
from logmill.sinks.tables import latest_by_key
from logmill.sinks.topics import TOPIC_SCHEMA, read_topic, write_topic
from logmill.sources.tables import read_table, table_path
from logmill.streaming import jobs
from logmill.streaming.sinks import to_files, to_topic
from logmill.streaming.sources import table_stream, topic_stream

EVENT_SCHEMA = ("uuid string, event_ts timestamp, url string, user_id string, country string, "
                "ua_browser string, ua_os string, response_code int, ttfb double")
SPACE_SCHEMA = ("topic string, partition int, offset bigint, msg_ts timestamp, " + EVENT_SCHEMA)
PAYMENT_SCHEMA = "name string, dt timestamp, uuid string, amt decimal(18,2), write_id bigint"
# Files per micro-batch when a stream starts over a large existing folder.  Streams with
# a watermark have no such limit: in a later batch, rows of closed windows would be late.
FILES_PER_TRIGGER = 1000


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    use_utc(spark)
    return work or run_dir(spark, job)


def _input(spark: SparkSession, folder: str, table: str, source: DataFrame | None,
           max_files_per_trigger: int | None, topic: str | None = None) -> DataFrame:
    """The stream a job reads: ``source`` when given (for example a Kafka topic
    from ``topic_stream(..., fmt="kafka")``), else the table in ``folder``."""
    if source is not None:
        return source.where(F.col("topic") == topic) if topic else source
    if table == "log_messages":
        return topic_stream(spark, table_path(folder, table), topic=topic,
                            max_files_per_trigger=max_files_per_trigger)
    return table_stream(spark, table_path(folder, table), max_files_per_trigger)


def stream_hourly_event_counts(spark: SparkSession, folder: str, work: str | None = None,
                               source: DataFrame | None = None,
                               max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Hourly event counts kept current as log files arrive, merged by hour."""
    work = _work(spark, "stream_hourly_event_counts", work)
    lines = _input(spark, folder, "log_lines", source, max_files_per_trigger)
    jobs.hourly_counts_stream(lines, f"{work}/hourly", f"{work}/_checkpoint")
    return jobs.read_hourly_counts(spark, f"{work}/hourly")


def stream_running_total(spark: SparkSession, folder: str, work: str | None = None,
                         source: DataFrame | None = None,
                         max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Shared running total of ingested log lines."""
    work = _work(spark, "stream_running_total", work)
    lines = _input(spark, folder, "log_lines", source, max_files_per_trigger)
    jobs.running_total_stream(lines, f"{work}/counters", f"{work}/_checkpoint")
    return jobs.read_running_total(spark, f"{work}/counters")


def stream_partition_counts(spark: SparkSession, folder: str, work: str | None = None,
                            source: DataFrame | None = None,
                            max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Running message counts per topic partition plus an overall row."""
    work = _work(spark, "stream_partition_counts", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    jobs.partition_counts_stream(messages, f"{work}/report", f"{work}/_checkpoint")
    return jobs.read_latest_report(spark, f"{work}/report", jobs.PARTITION_COUNTS_SCHEMA)


def roll_log_files(spark: SparkSession, folder: str, work: str | None = None,
                   source: DataFrame | None = None,
                   max_records: int = 10_000, max_files_per_trigger: int | None = FILES_PER_TRIGGER
                   ) -> DataFrame:
    """Arriving log lines written into rolling part files of at most ``max_records`` rows."""
    work = _work(spark, "roll_log_files", work)
    lines = _input(spark, folder, "log_lines", source, max_files_per_trigger)
    to_files(lines.select("file_name", "line_no", "value"), f"{work}/rolled",
             f"{work}/_checkpoint", max_records_per_file=max_records)
    return spark.read.parquet(f"{work}/rolled")


def ship_text_files_to_topic(spark: SparkSession, folder: str, work: str | None = None,
                             source: DataFrame | None = None,
                             max_bytes: int = 1_000_000,
                             max_files_per_trigger: int | None = FILES_PER_TRIGGER
                             ) -> DataFrame:
    """Forward each non-empty text line of at most ``max_bytes`` UTF-8 bytes to a topic.

    The message key is ``file_name:line_no``, identifying the source line.
    """
    work = _work(spark, "ship_text_files", work)
    lines = _input(spark, folder, "text_lines", source, max_files_per_trigger)
    eligible = lines.where((F.col("value") != "") & (F.octet_length("value") <= max_bytes))
    messages = eligible.select(
        F.concat_ws(":", "file_name", F.col("line_no").cast("string")).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"))
    to_topic(messages, f"{work}/topic", f"{work}/_checkpoint", "text-lines")
    shipped = read_topic(spark, f"{work}/topic")
    key = F.decode("key", "UTF-8")
    return shipped.select(F.regexp_extract(key, r"^(.*):([0-9]+)$", 1).alias("file_name"),
                          F.regexp_extract(key, r"^(.*):([0-9]+)$", 2).cast("bigint")
                          .alias("line_no"),
                          F.decode("value", "UTF-8").alias("value"))


def stream_uppercase_messages(spark: SparkSession, folder: str, work: str | None = None,
                              source: DataFrame | None = None,
                              max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Every message copied to another topic, text upper-cased, keys dropped."""
    work = _work(spark, "stream_uppercase", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    upper = messages.select(F.lit(None).cast("binary").alias("key"),
                            F.upper(F.make_valid_utf8(F.col("value").cast("string"))).cast("binary").alias("value"))
    to_topic(upper, f"{work}/topic", f"{work}/_checkpoint", "upper-case")
    return read_topic(spark, f"{work}/topic").select(F.decode("value", "UTF-8").alias("value"))


def stream_typed_json_events(spark: SparkSession, folder: str, work: str | None = None,
                             source: DataFrame | None = None,
                             name: str = "typed_json_events",
                             max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A typed event stream over the JSON topic, persisted as the named stream
    ``name``; a second stream reads it, and its rows are returned."""
    if work is None:
        # A fresh run starts a fresh named stream; the table is external, so
        # dropping an earlier definition removes only its catalog entry.
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    work = _work(spark, "stream_typed_json", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    typed = json_logs.typed_json_events(messages, keep=("topic", "partition", "offset", "value"))
    to_files(typed.where(F.col("event_ts").isNull()).select("topic", "partition", "offset", "value"),
             f"{work}/set_aside", f"{work}/_checkpoint_set_aside")
    declared = jobs.stream_select(
        typed, f"{name}_source",
        f"SELECT {', '.join(weblogs.EVENT_COLUMNS)} FROM `{name}_source` "
        "WHERE event_ts IS NOT NULL")
    jobs.derived_stream(declared, name, f"{work}/{name}", f"{work}/_checkpoint_{name}")
    to_files(spark.readStream.table(name), f"{work}/second_hop", f"{work}/_checkpoint_hop")
    return spark.read.parquet(f"{work}/second_hop")


def stream_space_messages_to_table(spark: SparkSession, folder: str, work: str | None = None,
                                   source: DataFrame | None = None,

                                   max_files_per_trigger: int | None = FILES_PER_TRIGGER
                                   ) -> DataFrame:
    """Space-separated messages typed into a table; invalid ones set aside."""
    work = _work(spark, "stream_space_messages", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger,
                      "weblogs-text")
    parsed = weblogs.classify_space_messages(messages, topic=None,
                                             keep=("topic", "partition", "offset", "msg_ts", "value"))
    cols = ["topic", "partition", "offset", "msg_ts", *weblogs.EVENT_COLUMNS]
    jobs.split_stream(parsed, F.col("reason") == "ok", f"{work}/table", f"{work}/set_aside",
                      f"{work}/_checkpoint", cols, ["topic", "partition", "offset", "value", "reason"])
    return jobs.read_appended(spark, f"{work}/table", SPACE_SCHEMA)


def stream_payment_upserts(spark: SparkSession, folder: str, work: str | None = None,
                           source: DataFrame | None = None,
                           max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Payment writes applied batch by batch to the keyed table; latest write wins."""
    work = _work(spark, "stream_payment_upserts", work)
    writes = _input(spark, folder, "payment_writes", source, max_files_per_trigger)
    keys, values = ["name", "dt", "uuid"], ["amt"]
    jobs.upsert_stream(writes, f"{work}/payments", f"{work}/_checkpoint", keys, values, "write_id",
                       schema=PAYMENT_SCHEMA)
    return jobs.read_upserted(spark, f"{work}/payments", keys, values, "write_id",
                              PAYMENT_SCHEMA)


def stream_os_tumbling_counts(spark: SparkSession, folder: str, work: str | None = None,
                              source: DataFrame | None = None,
                              size: str = "5 seconds", delay: str = "1 second",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-OS counts of closed 5-second windows on message time, published as ``(os,n)``."""
    work = _work(spark, "stream_os_tumbling", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger,
                      "weblogs-text")
    events = weblogs.events_from_space_messages(messages, topic=None, keep=("msg_ts",),
                                                columns=("ua_os",))
    jobs.tumbling_counts_stream(events, f"{work}/windows", f"{work}/topic", f"{work}/_checkpoint",
                                size=size, delay=delay)
    result = jobs.read_appended(spark, f"{work}/windows", jobs.WINDOW_SCHEMA)
    return result.select("ua_os", "window_start", "window_end", "cnt",
                         F.concat(F.lit("("), "ua_os", F.lit(","), F.col("cnt").cast("string"),
                                  F.lit(")")).alias("message"))


def _json_times(spark: SparkSession, folder: str, max_files_per_trigger: int | None,
                source: DataFrame | None = None) -> DataFrame:
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    times = json_logs.json_event_times(messages)
    return times.where(F.col("event_ts").isNotNull() & F.col("ua_os").isNotNull())


def stream_windowed_os_table(spark: SparkSession, folder: str, work: str | None = None,
                             source: DataFrame | None = None,
                             lateness: str = "24 hours",
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Continuously updated counts per OS and 60-second payload-time window."""
    work = _work(spark, "stream_windowed_os", work)
    jobs.windowed_table_stream(_json_times(spark, folder, max_files_per_trigger, source),
                               f"{work}/table", f"{work}/_checkpoint", lateness=lateness)
    return jobs.read_windowed_table(spark, f"{work}/table")


def stream_os_count_changelog(spark: SparkSession, folder: str, work: str | None = None,
                              source: DataFrame | None = None,
                              max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """The new count of an OS and 60-second window after every JSON message."""
    work = _work(spark, "stream_os_changelog", work)
    jobs.changelog_stream(_json_times(spark, folder, max_files_per_trigger, source),
                          f"{work}/changelog", f"{work}/counts", f"{work}/_checkpoint")
    return jobs.read_appended(spark, f"{work}/changelog", jobs.OS_TABLE_SCHEMA)


def stream_proctime_os_counts(spark: SparkSession, folder: str, work: str | None = None,
                              source: DataFrame | None = None,
                              max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Per-OS counts in 5-second processing-time windows as JSON rows with window end."""
    work = _work(spark, "stream_proctime_os", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    jobs.proctime_counts_stream(messages, f"{work}/json", f"{work}/_checkpoint")
    rows = jobs.read_appended(spark, f"{work}/json",
                              jobs.WINDOW_SCHEMA + ", json string")
    current = latest_by_key(rows.withColumn("_seq", F.col("cnt")), ["ua_os", "window_start"],
                            ["window_end", "cnt", "json"], ["_seq"])
    return current.select("ua_os", "window_end", "cnt", "json")


def stream_late_row_drops(spark: SparkSession, folder: str, work: str | None = None,
                          source: DataFrame | None = None,
                          delay: str = "1 second", size: str = "5 seconds",
                          max_files_per_trigger: int | None = 1) -> DataFrame:
    """Windowed counts on message time with a one-second disorder bound; reports
    per batch how many rows arrived too late for their window and were dropped."""
    work = _work(spark, "stream_late_rows", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger,
                      "weblogs-text")
    events = weblogs.events_from_space_messages(messages, topic=None, keep=("msg_ts",),
                                                columns=("ua_os",))
    jobs.on_time_counts_stream(events, f"{work}/windows", f"{work}/late_rows", f"{work}/_checkpoint",
                               size=size, delay=delay)
    return jobs.read_late_rows(spark, f"{work}/late_rows")


def stream_late_rows_per_batch(spark: SparkSession, folder: str, work: str | None = None,
                               source: DataFrame | None = None, delay: str = "1 second",
                               max_files_per_trigger: int | None = 1) -> DataFrame:
    """Late messages of every batch and topic, counted one by one before any aggregation."""
    work = _work(spark, "stream_late_messages", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    jobs.late_messages_stream(messages, f"{work}/late_messages", f"{work}/_checkpoint", delay)
    return jobs.read_late_messages(spark, f"{work}/late_messages")


def stream_without_retries(spark: SparkSession, folder: str, work: str | None = None,
                           source: DataFrame | None = None,
                           max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Topics copied to a topic without the messages that producers sent again."""
    work = _work(spark, "stream_without_retries", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger)
    to_topic(jobs.without_retries(messages), f"{work}/topic", f"{work}/_checkpoint")
    return read_topic(spark, f"{work}/topic").select("topic", F.decode("value", "UTF-8").alias("value"))


def replay_logs_to_url_windows(spark: SparkSession, folder: str, work: str | None = None,
                               size: str = "5 seconds") -> DataFrame:
    """Log files replayed through a topic, and the clicks per URL and 5-second window counted from it.

    Messages carry the time of their event and are keyed by URL, so counting
    needs no parsing.  With an earlier run's ``work``, nothing is published or
    counted again.
    """
    work = _work(spark, "replay_logs", work)
    events = weblogs.events_from_lines(read_table(spark, folder, "log_lines"), keep=())
    write_topic(events.select(F.col("url").alias("key"), F.col("event_ts").alias("timestamp"), space_message().alias("value")),
                f"{work}/topic", "weblogs-text", write_id="replay")
    jobs.key_windows_stream(topic_stream(spark, f"{work}/topic"), f"{work}/windows", f"{work}/_checkpoint", size)
    return jobs.read_key_windows(spark, f"{work}/windows") \
        .select(F.decode("key", "UTF-8").alias("url"), "window_start", "window_end", F.col("cnt").alias("clicks"))


def stream_text_topic_as_json(spark: SparkSession, folder: str, work: str | None = None,
                              source: DataFrame | None = None,
                              max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Space-separated messages published again as JSON, and read from there as typed events.

    Messages keep their timestamp; invalid ones are set aside.
    """
    work = _work(spark, "stream_text_as_json", work)
    messages = _input(spark, folder, "log_messages", source, max_files_per_trigger, "weblogs-text")
    parsed = weblogs.classify_space_messages(messages.withColumn("original", F.col("value")), topic=None, keep=("timestamp", "original"))
    keys = {column: key for column, key in json_logs.JSON_KEYS.items() if column != "event_time"} | {"event_ts": "eventTimestamp"}
    event = json_row(*((keys[c], F.col(c)) for c in weblogs.EVENT_COLUMNS), time_format=MICRO_INSTANT)
    jobs.republish_stream(parsed.select("timestamp", event.alias("value"), "original", "reason"), F.col("reason") == "ok",
                          f"{work}/topic", "weblogs-json", f"{work}/set_aside", f"{work}/_checkpoint")
    to_files(topic_stream(spark, f"{work}/topic", "weblogs-json"), f"{work}/read", f"{work}/_checkpoint_read")
    events = json_logs.typed_json_events(spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/read"), keep=("partition", "offset", "timestamp"))
    return events.select("partition", "offset", F.col("timestamp").alias("msg_ts"), *weblogs.EVENT_COLUMNS)


def publish_text_files(spark: SparkSession, root: str, work: str | None = None, topic: str = "weblogs-json") -> DataFrame:
    """Every line of the text files under ``root`` published unparsed as a message, and the topic read back.

    Returns the messages as a stream job reads them.  Empty lines are left out.
    """
    work = _work(spark, "publish_text_files", work)
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(root)
    write_topic(lines.where("value != ''"), f"{work}/topic", topic, write_id="files")
    to_files(topic_stream(spark, f"{work}/topic", topic), f"{work}/read", f"{work}/_checkpoint")
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/read") \
        .select("partition", "offset", "timestamp", F.decode("value", "UTF-8").alias("value"))


def copy_from_topic_end(spark: SparkSession, location: str, work: str) -> DataFrame:
    """Messages that arrive at a stored topic after this job's first start.

    The first run notes where the topics end.  Later runs with the same ``work``
    go on where the last one stopped.
    """
    use_utc(spark)
    messages = topic_stream(spark, location, starting="latest", position=f"{work}/position")
    text = F.try_validate_utf8(F.col("value").cast("string"))
    to_files(messages.select("topic", "partition", "offset", F.col("timestamp").alias("msg_ts"), text.alias("value")),
             f"{work}/messages", f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/messages")


# ---- SQL checks (DuckDB) for the final state of each stream -------------


HOURLY_EVENT_COUNTS_SQL = _log.HOURLY_EVENT_COUNTS_SQL

RUNNING_TOTAL_SQL = "SELECT 'counts' AS name, count(*) AS total FROM log_lines"

PARTITION_COUNTS_SQL = """SELECT topic, "partition", count(*) AS messages FROM log_messages
GROUP BY topic, "partition"
UNION ALL SELECT NULL, NULL, count(*) FROM log_messages"""

ALL_LINES_SQL = "SELECT file_name, line_no, value FROM log_lines"

SHIPPED_LINES_SQL = """SELECT file_name, line_no, value FROM text_lines
WHERE value <> '' AND octet_length(encode(value)) <= 1000000"""

TYPED_SPACE_MESSAGES_SQL = _msg.TYPED_SPACE_MESSAGES_SQL

CURRENT_PAYMENTS_SQL = _tab.CURRENT_PAYMENTS_SQL

CLOSED_OS_WINDOWS_SQL = f"""WITH ev AS (SELECT msg_ts, ua_os FROM ({_msg.TYPED_SPACE_MESSAGES_SQL}))
SELECT ua_os, time_bucket(INTERVAL 5 SECOND, msg_ts) AS window_start,
  time_bucket(INTERVAL 5 SECOND, msg_ts) + INTERVAL 5 SECOND AS window_end, count(*) AS cnt,
  '(' || ua_os || ',' || CAST(count(*) AS VARCHAR) || ')' AS message
FROM ev GROUP BY 1, 2
HAVING time_bucket(INTERVAL 5 SECOND, msg_ts) + INTERVAL 5 SECOND
       <= (SELECT max(msg_ts) FROM ev) - INTERVAL 1 SECOND"""

OS_MINUTE_COUNTS_SQL = f"""SELECT ua_os, time_bucket(INTERVAL 60 SECOND, event_ts) AS win_start,
  time_bucket(INTERVAL 60 SECOND, event_ts) + INTERVAL 60 SECOND AS win_end, count(*) AS os_count
FROM {_sql.JSON_TIMES} WHERE event_ts IS NOT NULL AND ua_os IS NOT NULL GROUP BY 1, 2"""

OS_MINUTE_CHANGELOG_SQL = f"""SELECT ua_os, time_bucket(INTERVAL 60 SECOND, event_ts) AS win_start,
  time_bucket(INTERVAL 60 SECOND, event_ts) + INTERVAL 60 SECOND AS win_end,
  row_number() OVER (PARTITION BY ua_os, time_bucket(INTERVAL 60 SECOND, event_ts)) AS os_count
FROM {_sql.JSON_TIMES} WHERE event_ts IS NOT NULL AND ua_os IS NOT NULL"""

TYPED_JSON_EVENTS_SQL = f"""SELECT * FROM (SELECT
  {_sql.json_string('uuid')} AS uuid, {_sql.json_time(_sql.json_string('eventTimestamp'))} AS event_ts,
  {_sql.json_string('url')} AS url, {_sql.json_string('userId')} AS user_id,
  {_sql.json_string('country')} AS country, {_sql.json_string('uaBrowser')} AS ua_browser,
  {_sql.json_string('uaOs')} AS ua_os,
  CASE WHEN json_type(v, '$.responseCode') IN ('UBIGINT', 'BIGINT')
       THEN TRY_CAST(json_extract_string(v, '$.responseCode') AS INTEGER) END AS response_code,
  CASE WHEN json_type(v, '$.ttfb') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
       THEN CAST(json_extract_string(v, '$.ttfb') AS DOUBLE) END AS ttfb
  FROM {_sql.JSON_OBJECTS}) WHERE event_ts IS NOT NULL"""


MESSAGES_WITHOUT_RETRIES_SQL = "SELECT DISTINCT topic, decode(value) AS value FROM log_messages WHERE value IS NOT NULL"

URL_WINDOWS_SQL = f"""SELECT url, time_bucket(INTERVAL 5 SECOND, event_ts) AS window_start,
  time_bucket(INTERVAL 5 SECOND, event_ts) + INTERVAL 5 SECOND AS window_end, count(*) AS clicks
FROM {_sql.valid_lines()} GROUP BY 1, 2"""
