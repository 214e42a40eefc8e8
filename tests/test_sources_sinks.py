"""Sources and sinks really write and read back, in fresh temporary folders."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logmill.operators import aggregates as agg
from logmill.operators import ranking, weblogs, words
from logmill.plans import log_jobs, record_jobs, table_jobs, text_jobs
from logmill.sinks import tables as keyed
from logmill.sinks.text import tsv_line, tuple_line, write_lines
from logmill.sources.files import filter_glob, glob_regex, read_avro, read_text_lines, write_avro
from tests.compare import diff
from tests.conftest import data_dir
from tests.streams_util import new_dir


def test_text_lines_keep_file_and_line_numbers_across_splits(spark):
    root = new_dir("text")
    os.makedirs(os.path.join(root, "a"))
    # Made-up files: inner blank lines, a missing final newline, a long line.
    files = {"a/one.log": "x\n\ny y\n" * 400 + "last",
             "a/two.log": "z" * 5000 + "\nq\n",
             "skip.txt": "not read\n"}
    for name, text in files.items():
        with open(os.path.join(root, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        got = read_text_lines(spark, root, "a/*.log").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = [(name, i + 1, line) for name in ("a/one.log", "a/two.log")
            for i, line in enumerate(files[name].split("\n"))
            if not (i == len(files[name].split("\n")) - 1 and line == "")]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_glob_matches_whole_path():
    import re
    rx = re.compile(glob_regex("weblogs/dt=2024-03-1*/*.log"))
    assert rx.match("weblogs/dt=2024-03-10/node000-0.log")
    assert not rx.match("weblogs/dt=2024-03-04/node000-0.log")
    assert not rx.match("weblogs/dt=2024-03-10/sub/node.log")
    assert re.compile(glob_regex("a/[0-9]?.{log,txt}")).match("a/1x.txt")


def test_glob_filter_on_table(spark):
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "log_lines.parquet"))
    kept = filter_glob(lines, "weblogs/dt=2024-03-0[45]/*").select("file_name").distinct()
    assert {r.file_name[:21] for r in kept.collect()} == {"weblogs/dt=2024-03-04",
                                                          "weblogs/dt=2024-03-05"}


def test_avro_round_trip(spark):
    records = spark.read.parquet(os.path.join(data_dir("odd"), "log_records.parquet"))
    path = os.path.join(new_dir("avro"), "records.avro")
    write_avro(records, path)
    back = read_avro(spark, path)
    assert not diff(back.collect(), records.collect())
    folder = new_dir("avro-folder")
    write_avro(records, os.path.join(folder, "log_records.avro"))
    from logmill.sources.tables import read_export
    assert read_export(spark, os.path.join(folder, "log_records.avro")).count() == records.count()


def test_result_text_round_trip(spark):
    counts = log_jobs.hourly_event_counts(spark, data_dir("sf0.01"))
    out = new_dir("pairs")
    write_lines(counts, tsv_line("hour_key", "event_count"), f"{out}/tab")
    write_lines(counts, tuple_line("hour_key", "event_count"), f"{out}/tuple")
    write_lines(counts, tuple_line("hour_key", "event_count", "python"), f"{out}/python")
    for style in ("tab", "tuple", "python"):
        back = log_jobs.read_result_pairs(spark, f"{out}/{style}", style) \
            .select(F.col("key").alias("hour_key"), F.col("n").alias("event_count"))
        assert not diff(back.collect(), counts.collect())


def test_catalog_mapped_table_overwrites(spark):
    path = os.path.join(new_dir("catalog"), "t")
    cat = record_jobs.UNIQUE_URLS_CATALOG
    df = spark.createDataFrame([("2024-03-04 00", 3), ("2024-03-04 01", 5)],
                               "datetime_hour string, count_unique_url int")
    keyed.save_catalog_mapped(df, cat, path)
    keyed.save_catalog_mapped(df.limit(1), cat, path)
    assert [tuple(r) for r in keyed.load_catalog_mapped(spark, cat, path).collect()] == \
        [("2024-03-04 00", 3)]


def test_payments_table_recreated_twice(spark):
    location = new_dir("payments")
    first = table_jobs.payments_table_load(spark, data_dir("odd"), location=location,
                                           namespace="pay_twice").collect()
    second = table_jobs.payments_table_load(spark, data_dir("odd"), location=location + "/again",
                                            namespace="pay_twice").collect()
    assert not diff(first, second)
    assert len({(r.name, r.dt, r.uuid) for r in second}) == len(second)


def test_approx_distinct_within_bounds(spark):
    folder = data_dir("sf0.1")
    est = {r.hour_key: r.unique_urls_est
           for r in log_jobs.approx_unique_urls_per_hour(spark, folder).collect()}
    events = weblogs.events_from_lines(
        spark.read.parquet(os.path.join(folder, "log_lines.parquet")), keep=())
    exact = {r.hour_key: r.unique_urls for r in agg.unique_urls_per_hour(events).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[h] - exact[h]) / exact[h] for h in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03


def test_small_word_count(spark):
    lines = spark.createDataFrame([("red owl red tin owl red",)], "value string")
    got = {r.word: r["count"] for r in words.word_counts(lines).collect()}
    assert got == {"owl": 2, "red": 3, "tin": 1}


def test_token_rules(spark):
    # Made-up lines: double spaces, tabs, non-ASCII letters, an empty line.
    lines = spark.createDataFrame([("a  b\tc ",), ("",), ("Ünïcode ß_x-y",)], "value string")
    single = {r.word: r["count"] for r in words.word_counts(lines, "single_space").collect()}
    assert single == {"a": 1, "": 3, "b\tc": 1, "Ünïcode": 1, "ß_x-y": 1}
    norm = {r.word: r["count"] for r in words.word_counts(lines, "normalized").collect()}
    assert norm == {"a": 1, "b": 1, "c": 1, "n": 1, "code": 1, "_x": 1, "y": 1}


def test_top_k_ties_go_to_larger_key(spark):
    df = spark.createDataFrame([("034", 5), ("151", 5), ("200", 7), ("001", 1)],
                               "url string, hits bigint")
    got = [tuple(r) for r in ranking.top_k(df, 2, "hits", "url").collect()]
    assert got == [(1, "200", 7), (2, "151", 5)]
    assert ranking.first_n(df, 0, ["url"]).count() == 4


def test_sorted_word_counts_part_files_in_order(spark):
    out = os.path.join(new_dir("sorted"), "parts")
    result = text_jobs.sorted_word_counts(spark, data_dir("sf0.01"), out=out)
    rows = sorted(result.collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert [r.word for r in rows] == sorted(r.word for r in rows)
    files = sorted(f for f in os.listdir(out) if f.endswith(".parquet"))
    import pyarrow.parquet as pq
    seq = [w for f in files for w in pq.read_table(os.path.join(out, f))["word"].to_pylist()]
    assert seq == sorted(seq)


def test_uppercase_uses_full_case_mapping(spark):
    from logmill.plans import stream_jobs
    got = stream_jobs.stream_uppercase_messages(spark, data_dir("odd")).collect()
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "log_messages.parquet")).collect()
    want = [(None if r.value is None else bytes(r.value).decode("utf-8", "replace").upper(),)
            for r in raw]
    assert not diff([tuple(r) for r in got], want)


def test_quoted_csv_files_match_line_parser(spark):
    from logmill.operators import reviews
    from logmill.sources.files import read_quoted_csv
    lines = spark.read.parquet(os.path.join(data_dir("sf0.01"), "review_lines.parquet"))
    folder = new_dir("reviews")
    by_file = {}
    for r in lines.orderBy("file_name", "line_no").collect():
        by_file.setdefault(r.file_name, []).append(r.value)
    for i, (name, values) in enumerate(sorted(by_file.items())):
        with open(os.path.join(folder, f"r{i}.csv"), "w", encoding="utf-8") as fh:
            fh.write("\n".join(values) + "\n")
    from_files = read_quoted_csv(spark, folder, "review string, rating string")
    parsed = reviews.reviews_from_lines(lines)
    # Ratings that are exactly 1-5 read the same through both paths.
    ok = [str(i) for i in range(1, 6)]
    a = from_files.where(F.col("rating").isin(ok)).groupBy("rating").count().collect()
    b = parsed.where(F.col("rating").isin(ok)).groupBy("rating").count().collect()
    assert not diff(a, b)


def test_bulk_load_csv_with_time_format(spark):
    from logmill.sources.files import bulk_load_csv
    folder = new_dir("traffic")
    # Made-up traffic counters.
    with open(os.path.join(folder, "t.csv"), "w") as fh:
        fh.write("2024-03-04 00:17:52,n000-000,87544,850947\n"
                 "2024-03-04 01:25:16,core-gw-01,-1,216768\n")
    from logmill.operators.traffic import TRAFFIC_SCHEMA
    rows = bulk_load_csv(spark, folder, TRAFFIC_SCHEMA).orderBy("clock").collect()
    import datetime as dt
    assert [tuple(r) for r in rows] == [
        (dt.datetime(2024, 3, 4, 0, 17, 52), "n000-000", 87544, 850947),
        (dt.datetime(2024, 3, 4, 1, 25, 16), "core-gw-01", -1, 216768)]


def test_preview_takes_first_rows_in_order(spark):
    from logmill.sinks.text import preview
    lines = spark.read.parquet(os.path.join(data_dir("odd"), "log_lines.parquet"))
    got = preview(lines.select("file_name", "line_no"), 3, ["file_name", "line_no"]).collect()
    want = sorted((r.file_name, r.line_no) for r in lines.select("file_name", "line_no").collect())
    assert [tuple(r) for r in got] == want[:3]


def test_catalog_with_two_columns_round_trip(spark):
    path = os.path.join(new_dir("catalog2"), "t")
    cat = keyed.catalog("hour", {"events": ("data", "events", "bigint"),
                                 "urls": ("data", "urls", "int")})
    df = spark.createDataFrame([("h1", 10, 3), ("h2", 7, 7)], "hour string, events bigint, urls int")
    keyed.save_catalog_mapped(df, cat, path)
    back = keyed.load_catalog_mapped(spark, cat, path)
    assert back.columns == ["hour", "events", "urls"]
    assert sorted(tuple(r) for r in back.collect()) == [("h1", 10, 3), ("h2", 7, 7)]
