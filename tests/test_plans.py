"""Plan properties: native expressions, pruned scans, partition-independent results."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from logmill.operators import aggregates as agg
from logmill.operators import weblogs
from logmill.plans import log_jobs, record_jobs, table_jobs
from tests.compare import diff
from tests.conftest import data_dir
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark):
    lines = spark.read.parquet(data_dir("sf0.01") + "/log_lines.parquet")
    one = weblogs.events_from_lines(lines.coalesce(1), keep=())
    many = weblogs.events_from_lines(lines.repartition(13, F.rand(7)), keep=())
    assert not diff(agg.approx_unique_urls_per_hour(one).collect(),
                    agg.approx_unique_urls_per_hour(many).collect())
    assert not diff(agg.unique_urls_per_hour(one).collect(),
                    agg.unique_urls_per_hour(many).collect())


def test_hourly_counts_add_up_to_valid_lines(spark):
    folder = data_dir("sf0.01")
    total = sum(r.event_count for r in log_jobs.hourly_event_counts(spark, folder).collect())
    assert total == log_jobs.count_events(spark, folder).collect()[0].valid_events


def test_record_scan_reads_only_checked_and_used_fields(spark):
    from logmill.plans import record_jobs
    plan = _plan(record_jobs.hourly_unique_urls(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<timestamp:string,url:string,code:string,ttfb:string>" in plan \
        or "struct<timestamp:string,url:string,code:string,ttfb:string>" in plan


def test_parsing_runs_once_per_row(spark):
    plan = _plan(log_jobs.hourly_event_counts(spark, data_dir("sf0.001")))
    assert plan.count("gettimestamp") == 1


def test_first_n_zero_means_all_lines_in_order(spark):
    folder = data_dir("odd")
    rows = [(r.file_name, r.line_no) for r in log_jobs.first_n_events(spark, folder, n=0).collect()]
    everything = spark.read.parquet(folder + "/log_lines.parquet").count()
    assert len(rows) == everything and rows == sorted(rows)


def test_hourly_job_sets_aside_every_rejected_line_and_scans_once(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "hourly")
    counts = log_jobs.hourly_event_counts_job(spark, folder, out)
    classified = weblogs.classify_lines(spark.read.parquet(folder + "/log_lines.parquet"))
    expected = classified.where(F.col("reason") != "ok") \
        .select("file_name", "line_no", "value", "reason").collect()
    assert expected
    assert diff(spark.read.parquet(out + "/rejects").collect(), expected) == ""
    valid = agg.events_per_hour(classified.where(F.col("reason") == "ok"))
    assert diff(counts.collect(), valid.collect()) == ""
    plan = _plan(agg.hour_counts_and_rejects(classified, ["file_name", "line_no", "value",
                                                          "reason"]))
    assert plan.count("FileScan") == 1


def test_hour_counts_and_rejects_keeps_repeated_rejects(spark):
    # Made-up lines: one valid event twice, one short line twice, one empty line.
    good = "a1,2024-03-01T10:15:00.000Z,http://x/1,u1,US,Chrome,Linux,200,0.1"
    rows = [("f", 1, good), ("f", 1, good), ("f", 2, "bad,line"), ("f", 2, "bad,line"),
            ("g", 1, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    outcome = agg.hour_counts_and_rejects(weblogs.classify_lines(lines, columns=("event_ts",)),
                                          ["file_name", "line_no", "value", "reason"])
    got = [tuple(r) for r in outcome.orderBy("file_name", "value").collect()]
    hour = [r for r in got if r[5] is None]
    assert len(hour) == 1 and hour[0][1] == 2
    rejects = sorted(r[2:] for r in got if r[5] is not None)
    assert rejects == [("f", 2, "bad,line", "short"), ("f", 2, "bad,line", "short"),
                       ("g", 1, "", "empty")]


def test_csv_ingest_writes_events_and_quarantine_once(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "ingest")
    events = log_jobs.ingest_csv_log_lines(spark, folder, out)
    assert re.search(r"PartitionFilters: \[isnotnull\(reason#\d+\), \(reason#\d+ = ok\)\]",
                     _plan(events))
    classified = weblogs.classify_lines(spark.read.parquet(folder + "/log_lines.parquet"))
    stored = spark.read.parquet(out + "/lines")
    quarantine = stored.where(F.col("reason") != "ok").select("file_name", "line_no", "value",
                                                              "reason")
    expected = classified.where(F.col("reason") != "ok") \
        .select("file_name", "line_no", "value", "reason").collect()
    assert expected and diff(quarantine.collect(), expected) == ""
    assert stored.where(F.col("reason") != "ok").where(F.col("event_date").isNotNull()).count() == 0
    assert events.count() == classified.where(F.col("reason") == "ok").count()


def test_access_hits_scan_reads_only_the_line_text(spark):
    plan = _plan(table_jobs.access_hits_per_path(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<value:string>" in plan
