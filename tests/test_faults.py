"""Input and programs that fail: nothing is lost, misread or hidden."""

from __future__ import annotations

import datetime as dt
import os
import sys

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from logmill.operators import weblogs
from logmill.operators.callbacks import pipe_map_reduce, reduce_by_key
from logmill.plans import log_jobs, stream_jobs, table_jobs
from logmill.sinks import tables as keyed
from logmill.sinks.topics import write_topic
from logmill.streaming.sources import topic_stream
from tests.conftest import data_dir
from tests.streams_util import new_dir

START = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)


def _topic(spark, topic: str, values: list[bytes]):
    rows = [(topic, 0, i, START, None, bytearray(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")


def test_space_messages_that_are_not_text_are_set_aside(spark):
    rows = weblogs.classify_space_messages(_topic(spark, "weblogs-text", [b"\xff\xfe", b"a b"])).collect()
    assert len(rows) == 2 and all(r["reason"] != "ok" for r in rows)


def test_partial_snapshot_is_not_trusted(spark):
    table = f"{new_dir('t')}/counters"
    for i in range(20):
        keyed.add_to_counters(spark.createDataFrame([("n", "total", 1)], keyed.COUNTER_SCHEMA), table, i)
    partial = f"{table}/{keyed.SNAPSHOTS}/upto={18:020d}"
    os.makedirs(partial)
    pq.write_table(pa.table({"name": ["n"], "field": ["total"], "value": [1]}), f"{partial}/part-0.parquet")
    assert keyed.read_counters(spark, table).collect()[0]["value"] == 20


@pytest.mark.parametrize("broken", ["mapper", "combiner", "reducer"])
def test_failing_program_fails_the_job(spark, broken):
    copy = [sys.executable, "-c", "import sys; sys.stdout.writelines(sys.stdin)"]
    crash = [sys.executable, "-c", "import sys; sys.stdin.read(); sys.exit(3)"]
    programs = {name: crash if name == broken else copy for name in ("mapper", "combiner", "reducer")}
    with pytest.raises(Exception, match="exit|code|status"):
        pipe_map_reduce(spark.createDataFrame([("a\t1",)], "value string"), **programs).collect()


def test_fold_with_more_keys_than_are_held_at_once(spark):
    rows = spark.range(1000).selectExpr("cast(id % 7 as string) as k", "id as v").coalesce(1)
    got = reduce_by_key(rows, "k", "v", lambda a, b: a + b, "bigint", held_keys=3).collect()
    assert {r["k"]: r["v"] for r in got} == {str(k): sum(range(k, 1000, 7)) for k in range(7)}


def test_late_file_counts_when_a_stream_starts_over_many_files(spark):
    src = new_dir("topic")
    line = "u 2024-03-05T00:00:00.000Z http://x user-1 US Chrome Mac 200 0.1"
    for i in range(2002):
        # The last message is older than all others.
        at = START + dt.timedelta(seconds=0 if i == 2001 else 10 + i)
        pq.write_table(pa.table({"topic": ["weblogs-text"], "partition": pa.array([0], pa.int32()), "offset": [i],
                                 "timestamp": pa.array([at], pa.timestamp("us", "UTC")), "key": pa.array([None], pa.binary()),
                                 "value": [line.encode()]}), f"{src}/{i:05d}.parquet")
    rows = stream_jobs.stream_os_tumbling_counts(spark, "", source=topic_stream(spark, src, "weblogs-text")).collect()
    assert min(r["window_start"] for r in rows).replace(tzinfo=None) == START.replace(tzinfo=None)


def test_published_topic_can_be_read_as_a_stream(spark):
    location = f"{new_dir('out')}/topic"
    sent = log_jobs.publish_log_files_to_topic(spark, data_dir("odd"), location).count()
    write_topic(spark.createDataFrame([(None, bytearray(b"later"))], "key binary, value binary"), location, "weblogs-text")
    stored = spark.read.parquet(location)
    assert stored.count() == sent + 1 == stored.select("partition", "offset").distinct().count()
    assert stored.orderBy("offset", ascending=False).first()["value"] == b"later"
    assert topic_stream(spark, location, "weblogs-text").columns == ["topic", "partition", "offset", "timestamp", "key", "value"]


def test_valid_and_set_aside_readings_hold_the_whole_input(spark):
    out = new_dir("readings")
    lines = spark.read.parquet(f"{data_dir('odd')}/reading_lines.parquet")
    table_jobs.ingest_reading_lines(spark, data_dir("odd"), out)
    stored = spark.read.parquet(f"{out}/readings")
    back = stored.where("reason != 'ok'").select("file_name", "line_no", "original")
    assert back.count() > 0 and back.exceptAll(lines.select("file_name", "line_no", "value")).isEmpty()
    assert stored.count() == lines.count()


def test_daily_maximum_is_exact(spark):
    folder = new_dir("tables")
    pq.write_table(pa.table({"file_name": ["f"], "line_no": [1], "value": ["u,2024-03-05T01:00:00.000Z,8.12345678"]}),
                   f"{folder}/reading_lines.parquet")
    assert table_jobs.daily_max_temperature_job(spark, folder).collect()[0]["max_temp"] == 8.12345678


def test_bulk_load_warns_of_rejected_lines(spark, tmp_path, caplog):
    values = ["2024-03-04 00:00:00,n1,1,2", "2024-03-04 00:00:00,n1,x,2", "short"]
    rows = spark.createDataFrame([("f", i, v) for i, v in enumerate(values)], "file_name string, line_no long, value string")
    rows.write.parquet(str(tmp_path / "traffic_lines.parquet"))
    assert table_jobs.traffic_bulk_load(spark, str(tmp_path)).count() == 1
    assert "2 traffic lines rejected" in caplog.text
