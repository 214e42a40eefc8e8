"""Topics that jobs publish: readable as streams, and unchanged by replays and restarts."""

from __future__ import annotations

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from logmill.plans import stream_jobs
from logmill.sinks.topics import read_topic, write_topic
from logmill.streaming.sinks import to_files, to_topic
from logmill.streaming.sources import table_stream, topic_stream
from tests.compare import diff
from tests.conftest import data_dir
from tests.streams_util import forget_last_commit, new_dir, split_rows, write_arrivals


def _messages(scale: str = "odd"):
    return pq.read_table(os.path.join(data_dir(scale), "log_messages.parquet"))


def test_replayed_batches_keep_their_messages_and_offsets(spark):
    table = _messages()
    parts = split_rows(table, 3)
    src, work = new_dir("src"), new_dir("work")

    def publish():
        to_topic(table_stream(spark, src, 1), f"{work}/topic", f"{work}/cp")
        return Counter((r.partition, r.offset, r.value) for r in read_topic(spark, f"{work}/topic").collect())

    write_arrivals(table, src, parts[:2])
    before = publish()
    forget_last_commit(f"{work}/cp")
    assert publish() == before
    write_arrivals(table, src, parts[2:], start=2)
    after = publish()
    assert not before - after and after.total() == table.num_rows
    assert len({(p, o) for p, o, _ in after}) == table.num_rows


def test_jobs_read_what_other_jobs_publish(spark):
    work = new_dir("work")
    upper = stream_jobs.stream_uppercase_messages(spark, data_dir("odd"), f"{work}/upper").collect()
    to_files(topic_stream(spark, f"{work}/upper/topic", "weblogs-text").unionByName(topic_stream(spark, f"{work}/upper/topic", "upper-case")),
             f"{work}/read", f"{work}/cp")
    assert Counter(r.value and r.value.decode() for r in spark.read.parquet(f"{work}/read").collect()) == Counter(r.value for r in upper)


def test_retries_go_in_any_order_and_across_restarts(spark):
    table = _messages()
    parts = split_rows(table, 4)
    results = []
    for order in (parts, parts[::-1]):
        src, work = new_dir("src"), new_dir("work")
        write_arrivals(table, src, order[:2])
        stream_jobs.stream_without_retries(spark, "", work, table_stream(spark, src, 1))
        forget_last_commit(f"{work}/_checkpoint")
        write_arrivals(table, src, order[2:], start=2)
        results.append(stream_jobs.stream_without_retries(spark, "", work, table_stream(spark, src, 1)).collect())
    again = stream_jobs.stream_without_retries(spark, "", new_dir("again"), topic_stream(spark, f"{work}/topic")).collect()
    distinct = {(r["topic"], r["value"].decode()) for r in table.to_pylist() if r["value"] is not None}
    for rows in (*results, again):
        assert Counter((r.topic, r.value) for r in rows) == Counter(distinct)


def test_replayed_logs_count_once_with_the_same_folder(spark):
    work = new_dir("work")
    first = stream_jobs.replay_logs_to_url_windows(spark, data_dir("odd"), work).collect()
    assert not diff(stream_jobs.replay_logs_to_url_windows(spark, data_dir("odd"), work).collect(), first)


def test_a_job_started_at_the_end_sees_new_messages_only(spark):
    location, work = f"{new_dir('t')}/topic", new_dir("work")

    def send(*values):
        write_topic(spark.createDataFrame([(v,) for v in values], "value string").coalesce(1), location, "t")

    def run():
        return {r.value for r in stream_jobs.copy_from_topic_end(spark, location, work).collect()}

    send("old", "older")
    assert run() == set()
    send("new")
    assert run() == {"new"}
    send("while stopped")
    write_topic(spark.createDataFrame([("other topic",)], "value string"), location, "u")
    assert run() == {"new", "while stopped", "other topic"}
    with pytest.raises(ValueError):
        topic_stream(spark, location, starting="latest")
