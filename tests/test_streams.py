"""Streams over files that arrive in several drops, with stops, restarts and
replayed batches: results equal the batch jobs, with nothing lost or repeated."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from logmill.operators import weblogs
from logmill.plans import log_jobs, table_jobs
from logmill.sinks import tables as keyed
from logmill.streaming import jobs
from logmill.streaming.sinks import to_files
from logmill.streaming.sources import table_stream
from tests.compare import diff
from tests.conftest import data_dir
from tests.streams_util import forget_last_commit, new_dir, split_rows, write_arrivals


def _table(name: str, scale: str = "sf0.01") -> pa.Table:
    return pq.read_table(os.path.join(data_dir(scale), f"{name}.parquet"))


def test_hourly_counts_survive_restart_and_replay(spark):
    lines = _table("log_lines")
    parts = split_rows(lines, 4)
    src, work = new_dir("src"), new_dir("work")
    write_arrivals(lines, src, parts[:2])

    def stream():
        return table_stream(spark, src, max_files_per_trigger=1)

    jobs.hourly_counts_stream(stream(), f"{work}/t", f"{work}/cp", compact_every=2)
    write_arrivals(lines, src, parts[2:], start=2)
    jobs.hourly_counts_stream(stream(), f"{work}/t", f"{work}/cp", compact_every=2)
    forget_last_commit(f"{work}/cp")
    jobs.hourly_counts_stream(stream(), f"{work}/t", f"{work}/cp", compact_every=2)
    assert os.path.isdir(f"{work}/t/_snapshots")
    got = jobs.read_hourly_counts(spark, f"{work}/t").collect()
    want = log_jobs.hourly_event_counts(spark, data_dir("sf0.01")).collect()
    assert not diff(got, want)


def test_running_total_survives_restart(spark):
    lines = _table("log_lines", "odd")
    parts = split_rows(lines, 3)
    src, work = new_dir("src"), new_dir("work")
    write_arrivals(lines, src, parts[:1])
    jobs.running_total_stream(table_stream(spark, src, 1), f"{work}/c", f"{work}/cp",
                              compact_every=1)
    first = jobs.read_running_total(spark, f"{work}/c").collect()[0].total
    assert first == parts[0].num_rows
    write_arrivals(lines, src, parts[1:], start=1)
    forget_last_commit(f"{work}/cp")
    jobs.running_total_stream(table_stream(spark, src, 1), f"{work}/c", f"{work}/cp",
                              compact_every=1)
    assert jobs.read_running_total(spark, f"{work}/c").collect()[0].total == lines.num_rows


def test_payment_upserts_any_batching(spark):
    writes = _table("payment_writes", "odd").sort_by("write_id")
    src, work = new_dir("src"), new_dir("work")
    write_arrivals(writes, src, split_rows(writes, 5))
    keys, values = ["name", "dt", "uuid"], ["amt"]
    schema = "name string, dt timestamp, uuid string, amt decimal(18,2), write_id bigint"
    jobs.upsert_stream(table_stream(spark, src, 2), f"{work}/p", f"{work}/cp", keys, values,
                       "write_id", compact_every=1, schema=schema)
    forget_last_commit(f"{work}/cp")
    jobs.upsert_stream(table_stream(spark, src, 2), f"{work}/p", f"{work}/cp", keys, values,
                       "write_id", compact_every=1, schema=schema)
    got = jobs.read_upserted(spark, f"{work}/p", keys, values, "write_id", schema).collect()
    want = table_jobs.payments_table_load(spark, data_dir("odd"), namespace="payments_check") \
        .collect()
    assert not diff(got, want)


def test_rolled_files_are_bounded_and_exact(spark):
    lines = _table("log_lines")
    parts = split_rows(lines, 3)
    src, work = new_dir("src"), new_dir("work")
    write_arrivals(lines, src, parts[:2])
    to_files(table_stream(spark, src, 1), f"{work}/out", f"{work}/cp", max_records_per_file=500)
    write_arrivals(lines, src, parts[2:], start=2)
    to_files(table_stream(spark, src, 1), f"{work}/out", f"{work}/cp", max_records_per_file=500)
    out = spark.read.parquet(f"{work}/out")
    per_file = out.groupBy(F.input_file_name()).count().agg(F.max("count")).collect()[0][0]
    assert per_file <= 500
    assert not diff(out.select("file_name", "line_no", "value").collect(),
                    spark.read.parquet(os.path.join(data_dir("sf0.01"), "log_lines.parquet"))
                    .select("file_name", "line_no", "value").collect())


def _message(sec: int) -> dict:
    ts = dt.datetime(2024, 1, 1, 0, 0, 0) + dt.timedelta(seconds=sec)
    text = (f"u{sec} {ts.isoformat()}.000Z http://example.com/?url=1 user-1 US IE Mac 200 0.1")
    return {"topic": "weblogs-text", "partition": 0, "offset": sec, "timestamp": ts,
            "key": None, "value": text.encode()}


def test_late_rows_are_dropped(spark):
    # Made-up messages: the row at 104 s arrives after the watermark passed its window.
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us")), ("key", pa.binary()),
                        ("value", pa.binary())])
    drops = [[101, 102], [120], [103], [104]]
    groups = [pa.Table.from_pylist([_message(s) for s in d], schema) for d in drops]
    src, work = new_dir("src"), new_dir("work")
    write_arrivals(groups[0], src, groups)
    messages = table_stream(spark, src, 1)
    events = weblogs.events_from_space_messages(messages, topic=None, keep=("msg_ts",))
    jobs.tumbling_counts_stream(events, f"{work}/w", f"{work}/t", f"{work}/cp")
    base = dt.datetime(2024, 1, 1)
    windows = {int((r.window_start - base).total_seconds()): r.cnt for r in
               jobs.read_appended(spark, f"{work}/w", jobs.WINDOW_SCHEMA).collect()}
    assert windows == {100: 3}  # 101, 102 and 103; 104 came after its window closed
    rows = spark.read.parquet(f"{work}/t").collect()
    assert sorted(r.value.decode() for r in rows) == ["(Mac,3)"]


def test_each_late_row_is_reported_across_restarts(spark):
    # Made-up messages: the window of 100 s is closed by the one at 120 s; three rows of it come later.
    schema = pa.schema([("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us")), ("key", pa.binary()),
                        ("value", pa.binary())])
    groups = [pa.Table.from_pylist([_message(s) for s in d], schema)
              for d in [[101, 102], [120], [102, 103, 104, 121], [100, 122]]]
    src, work = new_dir("src"), new_dir("work")

    def run():
        events = weblogs.events_from_space_messages(table_stream(spark, src, 1), topic=None, keep=("msg_ts",))
        jobs.on_time_counts_stream(events, f"{work}/w", f"{work}/late", f"{work}/cp")
        return {r.batch_id: (r.input_rows, r.dropped_rows) for r in jobs.read_late_rows(spark, f"{work}/late").collect()}

    write_arrivals(groups[0], src, groups[:3])
    assert run() == {0: (2, 0), 1: (1, 0), 2: (4, 3)}
    forget_last_commit(f"{work}/cp")
    write_arrivals(groups[0], src, groups[3:], start=3)
    assert run() == {0: (2, 0), 1: (1, 0), 2: (4, 3), 3: (2, 1)}
    base = dt.datetime(2024, 1, 1)
    assert {int((r.window_start - base).total_seconds()): r.cnt
            for r in jobs.read_on_time_counts(spark, f"{work}/w").collect()} == {100: 2, 120: 3}


def test_cells_rerun_changes_nothing(spark):
    work = new_dir("cells")
    first = log_jobs.hourly_event_counts(spark, data_dir("odd"))
    cells = keyed.to_cells(first, "hour_key", "url", "count", "event_count")
    keyed.merge_cells(cells, f"{work}/t")
    once = keyed.read_cells(spark, f"{work}/t").collect()
    keyed.merge_cells(cells, f"{work}/t")
    assert not diff(keyed.read_cells(spark, f"{work}/t").collect(), once)


def test_counters_accumulate(spark):
    work = new_dir("counters")
    table = f"{work}/c"
    first = log_jobs.event_counter_total(spark, data_dir("odd"), table=table).collect()[0].value
    second = log_jobs.event_counter_total(spark, data_dir("odd"), table=table).collect()[0].value
    assert second == 2 * first


def test_processing_time_counts_with_injected_clock(spark):
    from tests.conftest import duck
    messages = _table("log_messages", "odd")
    src, work = new_dir("src"), new_dir("work")
    write_arrivals(messages, src, [messages])
    stream = table_stream(spark, src, 1)
    # The message timestamp stands in for the processing clock, so windows are reproducible.
    jobs.proctime_counts_stream(stream, f"{work}/j", f"{work}/cp",
                                clock=F.col("timestamp").cast("timestamp"))
    rows = jobs.read_appended(spark, f"{work}/j", jobs.WINDOW_SCHEMA + ", json string")
    got = [(r.ua_os, r.window_end, r.cnt) for r in rows.collect()]
    sql = """SELECT ua_os, time_bucket(INTERVAL 5 SECOND, ts) + INTERVAL 5 SECOND, count(*)
      FROM (SELECT CASE WHEN json_valid(v) AND json_type(v, '$.uaOs') = 'VARCHAR'
                        THEN json_extract_string(v, '$.uaOs') END AS ua_os, ts
            FROM (SELECT decode(value) AS v, CAST("timestamp" AS TIMESTAMP) AS ts
                  FROM log_messages WHERE topic = 'weblogs-json')
            WHERE (CASE WHEN json_valid(v) THEN json_type(v) END) = 'OBJECT')
      WHERE ua_os IS NOT NULL GROUP BY 1, 2"""
    want = duck(data_dir("odd")).sql(sql).fetchall()
    assert not diff(got, want)
    assert all(r.json.startswith('{"uaOs":') for r in rows.collect())


def test_text_files_stream_each_line_once(spark):
    from logmill.streaming.sources import text_file_stream
    src, work = new_dir("text-src"), new_dir("work")
    # Made-up text files arriving in two drops.
    drops = [{"a.log": "one\n\ntwo words\n", "b.log": "x\ny"}, {"c.log": "late file\n" * 3}]
    stamp = 1_700_000_000
    for i, drop in enumerate(drops):
        for name, text in drop.items():
            path = os.path.join(src, name)
            with open(path, "w", encoding="utf-8") as fh:
                fh.write(text)
            os.utime(path, (stamp + i * 10, stamp + i * 10))
        jobs.text_lines_stream(text_file_stream(spark, src, "*.log", 1), src, f"{work}/t",
                               f"{work}/cp")
    got = sorted(tuple(r) for r in
                 jobs.read_appended(spark, f"{work}/t", jobs.TEXT_LINES_SCHEMA).collect())
    want = sorted((name, i + 1, line) for drop in drops for name, text in drop.items()
                  for i, line in enumerate(text.split("\n"))
                  if not (i == len(text.split("\n")) - 1 and line == ""))
    assert got == want


def test_counter_halves_add_up_to_the_whole(spark):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "log_lines.parquet"))
    halves = lines.randomSplit([0.5, 0.5], seed=3)
    table = os.path.join(new_dir("halves"), "c")
    for half in halves:
        delta = half.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit("counts").alias("name"), F.lit("total").alias("field"), "value")
        keyed.add_to_counters(delta, table)
    total = keyed.read_counters(spark, table).collect()
    assert [tuple(r) for r in total] == [("counts", "total", lines.count())]


def test_replayed_compaction_keeps_its_snapshot(spark):
    table = os.path.join(new_dir("compact"), "t")
    schema = "k string, v bigint"

    def merge(rows):
        return rows.groupBy("k").agg(F.sum("v").cast("bigint").alias("v"))

    def run_batch(batch_id):
        keyed.compacting(1, spark, table, schema, merge, batch_id)
        keyed.write_batch(spark.createDataFrame([("a", 1), ("b", batch_id)], schema), table,
                          batch_id)

    for batch_id in range(4):
        run_batch(batch_id)
    run_batch(3)  # replayed after a failure
    got = sorted(tuple(r) for r in merge(keyed.read_batches(spark, table, schema)).collect())
    assert got == [("a", 4), ("b", 0 + 1 + 2 + 3)]


def test_stream_job_reads_a_given_source(spark):
    from logmill.plans import stream_jobs
    from tests.conftest import duck
    messages = _table("log_messages")
    src = new_dir("topic")
    write_arrivals(messages, src, split_rows(messages, 4))
    got = stream_jobs.stream_partition_counts(spark, data_dir("sf0.01"),
                                              source=table_stream(spark, src, 1)).collect()
    want = duck(data_dir("sf0.01")).sql(stream_jobs.PARTITION_COUNTS_SQL).fetchall()
    assert not diff(got, want)
