"""Streaming operators.  Each takes a streaming DataFrame and storage
locations, runs to the end of the available input (or keeps running), and
leaves its result in tables that ``read_*`` functions return.

Keyed results are merged per micro-batch with ``foreachBatch``: batch N is
written to ``<table>/batch=N`` with ``overwrite``.  Batch ids come from the
stream's checkpoint, so a batch replayed after a failure or restart rewrites
its own folder instead of adding twice.  Each table belongs to one checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logmill.functions.render import json_row
from logmill.operators import aggregates as agg
from logmill.operators import json_logs, weblogs
from logmill.sinks import tables as keyed
from logmill.sinks.topics import write_topic
from logmill.streaming.sinks import for_each_batch

# ---- hourly counts merged by hour ----------------------------------------

HOURLY_SCHEMA = "hour_key string, event_count bigint"


def _sum_hours(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_key").agg(F.sum("event_count").cast("bigint").alias("event_count"))


def hourly_counts_stream(lines: DataFrame, table: str, checkpoint: str,
                         available_now: bool = True, compact_every: int | None = 100
                         ) -> StreamingQuery:
    """Valid events per UTC hour of each micro-batch, merged into ``table``.

    No lateness bound and no state store: each batch adds its own hourly
    counts, so a late event still updates its hour.  Every ``compact_every``
    batches the sums so far become a snapshot that later reads start from.
    """
    events = weblogs.events_from_lines(lines, keep=(), columns=("event_ts",))

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.compacting(compact_every, batch.sparkSession, table, HOURLY_SCHEMA, _sum_hours,
                         batch_id)
        keyed.write_batch(agg.events_per_hour(batch), table, batch_id)

    return for_each_batch(events, merge, checkpoint, available_now=available_now)


def read_hourly_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current hourly counts: the batches' counts summed per hour."""
    return _sum_hours(keyed.read_batches(spark, table, HOURLY_SCHEMA))


# ---- shared running total -------------------------------------------------

def _sum_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("name", "field").agg(F.sum("value").cast("bigint").alias("value"))


def running_total_stream(lines: DataFrame, table: str, checkpoint: str, name: str = "counts",
                         available_now: bool = True, compact_every: int | None = 100
                         ) -> StreamingQuery:
    """Add each micro-batch's line count to the shared counter ``(name, 'total')``."""

    def add(batch: DataFrame, batch_id: int) -> None:
        keyed.compacting(compact_every, batch.sparkSession, table, keyed.COUNTER_SCHEMA,
                         _sum_counters, batch_id)
        delta = batch.agg(F.count(F.lit(1)).alias("value")) \
            .select(F.lit(name).alias("name"), F.lit("total").alias("field"), "value")
        keyed.add_to_counters(delta, table, batch_id)

    return for_each_batch(lines, add, checkpoint, available_now=available_now)


def read_running_total(spark: SparkSession, table: str) -> DataFrame:
    """The current totals, readable while the stream runs."""
    return keyed.read_counters(spark, table).where(F.col("field") == "total") \
        .select("name", F.col("value").alias("total"))


# ---- per-partition message counts ----------------------------------------

PARTITION_COUNTS_SCHEMA = "topic string, partition int, messages bigint"


def _last_report(rows: DataFrame) -> DataFrame:
    last = rows.agg(F.max(keyed.BATCH_COL).alias(keyed.BATCH_COL))
    return rows.join(last, keyed.BATCH_COL).drop(keyed.BATCH_COL)


def partition_counts_stream(messages: DataFrame, table: str, checkpoint: str,
                            available_now: bool = True, compact_every: int | None = 100
                            ) -> StreamingQuery:
    """Running message counts per (topic, partition), reported after every trigger.

    The count per partition is streaming state (one row per partition);
    every trigger writes the full report, overall row included, as its batch.
    """
    counts = messages.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))

    def report(batch: DataFrame, batch_id: int) -> None:
        keyed.compacting(compact_every, batch.sparkSession, table, PARTITION_COUNTS_SCHEMA,
                         _last_report, batch_id)
        overall = batch.agg(F.sum("messages").cast("bigint").alias("messages")).select(
            F.lit(None).cast("string").alias("topic"), F.lit(None).cast("int").alias("partition"),
            F.coalesce("messages", F.lit(0).cast("bigint")).alias("messages"))
        keyed.write_batch(batch.select("topic", "partition", "messages").unionByName(overall),
                          table, batch_id)

    return for_each_batch(counts, report, checkpoint, output_mode="complete",
                          available_now=available_now)


def read_latest_report(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The rows of the most recent batch of a report table."""
    return _last_report(keyed.read_batches(spark, table, schema))


# ---- keyed upserts ---------------------------------------------------------

def upsert_stream(writes: DataFrame, table: str, checkpoint: str, keys: list[str],
                  values: list[str], seq: str, available_now: bool = True,
                  compact_every: int | None = 100, schema: str | None = None) -> StreamingQuery:
    """Store each batch of keyed writes; reads keep the greatest ``seq`` per key.

    Every ``compact_every`` batches the latest write per key so far becomes a
    snapshot (``schema`` names the stored columns and types).
    """
    cols = [*keys, *values, seq]

    def latest(rows: DataFrame) -> DataFrame:
        return keyed.latest_by_key(rows, keys, [*values, seq], [seq])

    def store(batch: DataFrame, batch_id: int) -> None:
        if schema:
            keyed.compacting(compact_every, batch.sparkSession, table, schema, latest, batch_id)
        keyed.write_batch(batch.select(*cols), table, batch_id)

    return for_each_batch(writes, store, checkpoint, available_now=available_now)


def read_upserted(spark: SparkSession, table: str, keys: list[str], values: list[str],
                  seq: str, schema: str) -> DataFrame:
    """The keyed table after all stored writes: per key, the latest write's values."""
    return keyed.upsert_latest(keyed.read_batches(spark, table, schema), keys, values, seq)


# ---- typed rows with a set-aside table -------------------------------------

def split_stream(rows: DataFrame, ok: Column, table: str, rejects: str, checkpoint: str,
                 columns: list[str], reject_columns: list[str],
                 available_now: bool = True) -> StreamingQuery:
    """Append rows passing ``ok`` to ``table`` and the others to ``rejects``.

    One read of the source per batch feeds both outputs.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keyed.write_batch(batch.where(ok).select(*columns), table, batch_id)
        keyed.write_batch(batch.where(~ok).select(*reject_columns), rejects, batch_id)
        batch.unpersist()

    return for_each_batch(rows, write, checkpoint, available_now=available_now)


def read_appended(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended to a batch table."""
    return keyed.read_batches(spark, table, schema).drop(keyed.BATCH_COL)


# ---- windowed counts --------------------------------------------------------

def windowed_counts(events: DataFrame, time_col: str, key: str, size: str, delay: str
                    ) -> DataFrame:
    """Counts per (key, tumbling window) with a watermark ``delay`` behind event time."""
    return (events.withWatermark(time_col, delay)
            .groupBy(F.window(time_col, size).alias("w"), F.col(key))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "cnt"))


WINDOW_SCHEMA = "ua_os string, window_start timestamp, window_end timestamp, cnt bigint"


def tumbling_counts_stream(events: DataFrame, result: str, topic: str, checkpoint: str,
                           time_col: str = "msg_ts", key: str = "ua_os", size: str = "5 seconds",
                           delay: str = "1 second", available_now: bool = True
                           ) -> StreamingQuery:
    """Closed windows only (append mode): stored, and published as ``(key,n)`` messages."""
    counts = windowed_counts(events, time_col, key, size, delay)

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keyed.write_batch(batch, result, batch_id)
        message = F.concat(F.lit("("), F.col(key), F.lit(","), F.col("cnt").cast("string"),
                           F.lit(")"))
        write_topic(batch.select(message.alias("value")), topic, "window-counts", write_id=f"windows-{batch_id}")
        batch.unpersist()

    return for_each_batch(counts, publish, checkpoint, output_mode="append",
                          available_now=available_now)


OS_TABLE_SCHEMA = "ua_os string, win_start timestamp, win_end timestamp, os_count bigint"


def _latest_window_counts(rows: DataFrame) -> DataFrame:
    return keyed.latest_by_key(rows, ["ua_os", "win_start", "win_end"], ["os_count"],
                               [keyed.BATCH_COL])


def windowed_table_stream(events: DataFrame, table: str, checkpoint: str,
                          time_col: str = "event_ts", key: str = "ua_os",
                          size: str = "60 seconds", lateness: str = "24 hours",
                          available_now: bool = True, compact_every: int | None = 100
                          ) -> StreamingQuery:
    """A continuously updated table of counts per (key, window).

    Update mode emits the new count of every window a batch touched; the
    batch is merged by key, latest batch winning.  Windows older than the
    lateness bound leave the state store.
    """
    counts = windowed_counts(events, time_col, key, size, lateness).select(
        F.col(key).alias("ua_os"), F.col("window_start").alias("win_start"),
        F.col("window_end").alias("win_end"), F.col("cnt").alias("os_count"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.compacting(compact_every, batch.sparkSession, table, OS_TABLE_SCHEMA,
                         _latest_window_counts, batch_id)
        keyed.write_batch(batch, table, batch_id)

    return for_each_batch(counts, merge, checkpoint, output_mode="update",
                          available_now=available_now)


def read_windowed_table(spark: SparkSession, table: str) -> DataFrame:
    """The current window counts: per (ua_os, win_start) the latest emitted count."""
    return _latest_window_counts(keyed.read_batches(spark, table, OS_TABLE_SCHEMA))


def changelog_stream(events: DataFrame, changelog: str, counts: str, checkpoint: str,
                     time_col: str = "event_ts", key: str = "ua_os", size: str = "60 seconds",
                     available_now: bool = True, compact_every: int | None = 100
                     ) -> StreamingQuery:
    """Emit the new count of a (key, window) after every record.

    A batch holding n records of a window whose stored count is c emits the
    counts c+1 .. c+n.  The work is split by input partition: each partition
    counts its own records per window, a prefix sum over the (small) table of
    per-partition counts gives every partition its range, and each range is
    generated where it lies, so a hot window is never numbered in one task.
    Stored counts are read as of the previous batch, so a replay is idempotent.
    """
    usable = events.where(F.col(time_col).isNotNull() & F.col(key).isNotNull())

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        keyed.compacting(compact_every, spark, counts, OS_TABLE_SCHEMA, _latest_window_counts,
                         batch_id)
        w = F.window(time_col, size)
        parts = (batch.select(F.col(key).alias("ua_os"), w.start.alias("win_start"),
                              w.end.alias("win_end"), F.spark_partition_id().alias("_pid"))
                 .groupBy("ua_os", "win_start", "win_end", "_pid")
                 .agg(F.count(F.lit(1)).alias("_n"))).persist()
        stored = keyed.read_batches(spark, counts, OS_TABLE_SCHEMA, upto=batch_id - 1)
        before = keyed.latest_by_key(stored, ["ua_os", "win_start"], ["os_count"],
                                     [keyed.BATCH_COL]).withColumnRenamed("os_count", "_prev")
        earlier = Window.partitionBy("ua_os", "win_start").orderBy("_pid") \
            .rowsBetween(Window.unboundedPreceding, -1)
        ranges = (parts.join(before, ["ua_os", "win_start"], "left")
                  .withColumn("_start", F.coalesce("_prev", F.lit(0))
                              + F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
        rows = (ranges.repartition("ua_os", "win_start", "_pid")
                .select("ua_os", "win_start", "win_end",
                        F.explode(F.sequence(F.col("_start") + 1, F.col("_start") + F.col("_n"))
                                  .cast("array<bigint>")).alias("os_count")))
        keyed.write_batch(rows, changelog, batch_id)
        totals = ranges.groupBy("ua_os", "win_start", "win_end").agg(
            (F.max(F.coalesce("_prev", F.lit(0))) + F.sum("_n")).cast("bigint").alias("os_count"))
        keyed.write_batch(totals, counts, batch_id)
        parts.unpersist()

    return for_each_batch(usable, emit, checkpoint, available_now=available_now)


def proctime_counts_stream(messages: DataFrame, table: str, checkpoint: str,
                           size: str = "5 seconds", clock: Column | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Counts per OS in processing-time windows, published as JSON rows.

    ``clock`` defaults to the batch's processing time; a zero-delay watermark
    closes windows as the clock moves.  Update mode reports each touched
    window's count at every trigger.
    """
    stamp = clock if clock is not None else F.current_timestamp()
    times = json_logs.json_event_times(messages.withColumn("proc_ts", stamp), keep=("proc_ts",))
    stamped = times.where(F.col("ua_os").isNotNull())
    counts = windowed_counts(stamped, "proc_ts", "ua_os", size, "0 seconds")

    def publish(batch: DataFrame, batch_id: int) -> None:
        keyed.write_batch(batch.select(
            "ua_os", "window_start", "window_end", "cnt",
            json_row(("uaOs", F.col("ua_os")), ("window_end", F.col("window_end")),
                     ("cnt", F.col("cnt"))).alias("json")), table, batch_id)

    return for_each_batch(counts, publish, checkpoint, output_mode="update",
                          available_now=available_now)


LATE_ROWS_SCHEMA = "input_rows bigint, dropped_rows bigint, newest bigint"


def on_time_counts_stream(events: DataFrame, counts: str, report: str, checkpoint: str,
                          time_col: str = "msg_ts", key: str = "ua_os", size: str = "5 seconds",
                          delay: str = "1 second", available_now: bool = True) -> StreamingQuery:
    """Counts per (key, window) without late rows, and a report of how many those were.

    A window is closed once an earlier batch held a time ``delay`` or more past
    its end; rows that arrive for it afterwards are dropped.  Late rows are
    counted one by one, before the windows are, and the report of each batch
    is stored with it, so none is lost on a long run or a restart.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark, w = batch.sparkSession, F.window(time_col, size)
        last = keyed.read_batches(spark, report, LATE_ROWS_SCHEMA) \
            .where(F.col(keyed.BATCH_COL) == batch_id - 1).first()
        newest = F.lit(last["newest"] if last else None).cast("bigint")
        closed = w.end <= F.timestamp_micros(newest) - F.expr(f"INTERVAL {delay}")
        rows = batch.select(F.col(key).alias("ua_os"), w.start.alias("window_start"), w.end.alias("window_end"),
                            F.coalesce(closed, F.lit(False)).alias("late"), F.unix_micros(time_col).alias("micros"))
        path = keyed.write_batch(rows.groupBy("ua_os", "window_start", "window_end", "late").agg(
            F.count(F.lit(1)).alias("cnt"), F.max("micros").alias("micros")), counts, batch_id)
        keyed.write_batch(spark.read.parquet(path).agg(
            F.coalesce(F.sum("cnt"), F.lit(0)).alias("input_rows"),
            F.coalesce(F.sum(F.when(F.col("late"), F.col("cnt"))), F.lit(0)).alias("dropped_rows"),
            F.greatest(F.max("micros"), newest).alias("newest")), report, batch_id)

    return for_each_batch(events, merge, checkpoint, available_now=available_now)


def read_on_time_counts(spark: SparkSession, counts: str) -> DataFrame:
    """Rows per (key, window) that were on time."""
    return keyed.read_batches(spark, counts, f"{WINDOW_SCHEMA}, late boolean, micros bigint").where(~F.col("late")) \
        .groupBy("ua_os", "window_start", "window_end").agg(F.sum("cnt").alias("cnt"))


def read_late_rows(spark: SparkSession, report: str) -> DataFrame:
    """Per batch: rows that arrived, and how many of them were too late."""
    return keyed.read_batches(spark, report, LATE_ROWS_SCHEMA) \
        .select(F.col(keyed.BATCH_COL).alias("batch_id"), "input_rows", "dropped_rows")


LATE_MESSAGES_SCHEMA = "topic string, watermark timestamp, messages bigint, late_messages bigint, newest timestamp"


def late_messages_stream(messages: DataFrame, report: str, checkpoint: str, delay: str = "1 second",
                         available_now: bool = True) -> StreamingQuery:
    """Count each batch's messages per topic, and those older than the watermark it began with.

    The watermark is ``delay`` before the newest message of all earlier batches of
    the topic; the first batch has none.  No window is involved, so this tells
    how much disorder a topic has before a lateness bound is chosen.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # One row per topic and batch: small enough to send to every task.
        known = keyed.read_batches(spark, report, LATE_MESSAGES_SCHEMA, upto=batch_id - 1).groupBy("topic") \
            .agg(F.max("newest").alias("before")).withColumn("watermark", F.col("before") - F.expr(f"INTERVAL {delay}"))
        late = F.count_if(F.col("timestamp") < F.col("watermark"))
        keyed.write_batch(batch.join(F.broadcast(known), "topic", "left").groupBy("topic", "watermark").agg(
            F.count(F.lit(1)).alias("messages"), late.alias("late_messages"),
            F.greatest(F.max("timestamp"), F.max("before")).alias("newest")), report, batch_id)

    return for_each_batch(messages, count, checkpoint, available_now=available_now)


def read_late_messages(spark: SparkSession, report: str) -> DataFrame:
    """Per batch and topic: the watermark, the messages and how many of them were late."""
    return keyed.read_batches(spark, report, LATE_MESSAGES_SCHEMA) \
        .select(F.col(keyed.BATCH_COL).alias("batch_id"), "topic", "watermark", "messages", "late_messages")


def without_retries(messages: DataFrame) -> DataFrame:
    """The first of all messages of a topic with the same value, however far apart they are.

    The state holds a 32-byte digest per distinct message for as long as the
    stream lives, so a retry is recognised after any time; use the RocksDB state
    store for large topics.  Values that are null or no UTF-8 text are left out.
    """
    text = F.col("value").isNotNull() & F.try_validate_utf8(F.col("value").cast("string")).isNotNull()
    return messages.where(text).withColumn("digest", F.unhex(F.sha2("value", 256))) \
        .dropDuplicates(["topic", "digest"]).drop("digest")


KEY_WINDOW_SCHEMA = "key binary, window_start timestamp, window_end timestamp, cnt bigint"


def _sum_key_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key", "window_start", "window_end").agg(F.sum("cnt").alias("cnt"))


def key_windows_stream(messages: DataFrame, table: str, checkpoint: str, size: str = "5 seconds",
                       available_now: bool = True, compact_every: int | None = 100) -> StreamingQuery:
    """Messages per key and window of message time, merged into ``table``.

    Each batch adds its own counts, so no message is ever late and the newest
    windows are there as soon as they have a message.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        keyed.compacting(compact_every, batch.sparkSession, table, KEY_WINDOW_SCHEMA, _sum_key_windows, batch_id)
        w = F.window("timestamp", size)
        keyed.write_batch(batch.groupBy("key", w.start.alias("window_start"), w.end.alias("window_end"))
                          .agg(F.count(F.lit(1)).alias("cnt")), table, batch_id)

    return for_each_batch(messages, merge, checkpoint, available_now=available_now)


def read_key_windows(spark: SparkSession, table: str) -> DataFrame:
    """Current counts per key and window."""
    return _sum_key_windows(keyed.read_batches(spark, table, KEY_WINDOW_SCHEMA))


def republish_stream(rows: DataFrame, ok: Column, location: str, topic: str, rejects: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Publish the rows passing ``ok`` as messages of ``topic`` and set the others aside, from one read of the source."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        keyed.write_batch(batch.where(~ok), rejects, batch_id)
        write_topic(batch.where(ok), location, topic, write_id=f"valid-{batch_id}")
        batch.unpersist()

    return for_each_batch(rows, publish, checkpoint, available_now=available_now)


def text_lines_stream(lines: DataFrame, root: str, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Number the lines of arriving text files and append them to ``table``.

    ``lines`` comes from ``text_file_stream``.  Each micro-batch holds whole
    new files, so lines are numbered within the batch, split by split.
    """
    from logmill.sources.files import number_lines, split_positions

    def append(batch: DataFrame, batch_id: int) -> None:
        numbered = number_lines(split_positions(batch), root)
        keyed.write_batch(numbered, table, batch_id)

    return for_each_batch(lines, append, checkpoint, available_now=available_now)


TEXT_LINES_SCHEMA = "file_name string, line_no bigint, value string"


def stream_select(stream: DataFrame, view: str, query: str | None = None) -> DataFrame:
    """Name a typed stream as a view and select from it with Spark SQL.

    Without ``query`` every arriving row is emitted (``SELECT *``).
    """
    stream.createOrReplaceTempView(view)
    return stream.sparkSession.sql(query or f"SELECT * FROM `{view}`")


def derived_stream(stream: DataFrame, name: str, path: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Persist a stream as a named table that later streams read with ``readStream.table``."""
    writer = stream.writeStream.option("path", path).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.toTable(name)
    if available_now:
        query.awaitTermination()
    return query


__all__ = ["hourly_counts_stream", "read_hourly_counts", "running_total_stream",
           "read_running_total", "partition_counts_stream", "read_latest_report",
           "upsert_stream", "read_upserted", "split_stream", "read_appended",
           "tumbling_counts_stream", "windowed_table_stream", "read_windowed_table",
           "changelog_stream", "proctime_counts_stream", "on_time_counts_stream",
           "read_on_time_counts", "read_late_rows", "stream_select",
           "text_lines_stream", "late_messages_stream", "read_late_messages", "without_retries",
           "key_windows_stream", "read_key_windows", "republish_stream",
           "derived_stream"]
