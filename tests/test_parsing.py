"""Parsing rules on small hand-written rows, odd ones included.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from logmill.operators import access, readings, reviews, traffic, weblogs

GOOD = "e1,2024-01-01T00:00:07.179Z,http://example.com/?url=069,user-008,GB,Chrome,IOS,500,0.0066"


def _lines(spark, values):
    return spark.createDataFrame([("f.log", i + 1, v) for i, v in enumerate(values)],
                                 "file_name string, line_no bigint, value string")


def test_log_line_reasons(spark):
    rows = [
        GOOD,
        "",
        "e2,2024-01-01T00:00:07Z,u,user,GB,Chrome,IOS,200",  # 8 fields
        GOOD + ",extra",  # 10 fields: extra ignored
        "e3,2024-01-01T00:00:07.179Z,u,user,GB,Chrome,IOS,200,",  # empty last field
        "e4,not-a-time,u,user,GB,Chrome,IOS,200,0.1",
        "e5,2024-02-30T00:00:07Z,u,user,GB,Chrome,IOS,200,0.1",
        "e6,1709510400,u,user,GB,Chrome,IOS,200,0.1",
        "e7,2024-01-01T00:00:07Z,u,user,GB,Chrome,IOS,2O0,0.1",
        "e8,2024-01-01T00:00:07Z,u,user,GB,Chrome,IOS,200,n/a",
        "e9,2024-01-01T00:00:07Z,u,user,GB,Chrome,IOS,200,0,1234",  # comma in ttfb: '0'
        "e10,2024-01-01T01:30:00.1234567+01:30,u,user,GB,Chrome,IOS,200,0.5",
        "e11,2024-01-01T00:00:07.123456789Z,u,user,GB,Chrome,IOS,200,NaN",
    ]
    got = {r.line_no: (r.reason, r.event_ts, r.ttfb)
           for r in weblogs.classify_lines(_lines(spark, rows)).collect()}
    assert got[1][0] == "ok" and got[1][1] == dt.datetime(2024, 1, 1, 0, 0, 7, 179000)
    assert got[2][0] == "empty"
    assert got[3][0] == "short"
    assert got[4][0] == "ok"
    assert got[5][0] == "bad_number"
    assert got[6][0] == "bad_time"
    assert got[7][0] == "bad_time"
    assert got[8][0] == "bad_time"
    assert got[9][0] == "bad_number"
    assert got[10][0] == "bad_number"
    assert got[11][0] == "ok" and got[11][2] == 0.0
    assert got[12][0] == "ok" and got[12][1] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456)
    assert got[13][0] == "bad_number"


def test_space_messages_accept_commas(spark):
    rows = [("weblogs-text", 0, 0, dt.datetime(2024, 1, 1), GOOD.replace(",", " ").encode()),
            ("weblogs-text", 0, 1, dt.datetime(2024, 1, 1), GOOD.encode()),
            ("weblogs-text", 0, 2, dt.datetime(2024, 1, 1), b"a b c d e f g")]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                     "timestamp timestamp, value binary")
    got = sorted((r.offset, r.reason) for r in weblogs.classify_space_messages(df).collect())
    assert got == [(0, "ok"), (1, "ok"), (2, "short")]


def test_record_reasons(spark):
    cols = "uuid string, timestamp string, url string, userid string, country string, " \
           "browser string, os string, code string, ttfb string"
    base = ["u", "2024-03-07T10:00:00.123Z", "http://x", "user", "US", "IE", "Mac", "200", "0.1"]
    variants = [base, base[:1] + ["2024-03-07 25:61:00"] + base[2:],
                base[:7] + ["99999999999", "0.1"], base[:7] + ["abc", "0.1"],
                base[:8] + ["NaN"], base[:8] + [""], base[:1] + [""] + base[2:]]
    df = spark.createDataFrame(variants, cols)
    got = [r.reason for r in weblogs.classify_records(df).collect()]
    assert got == ["ok", "bad_time", "bad_code", "bad_code", "bad_ttfb", "bad_ttfb", "bad_time"]


def test_readings(spark):
    rows = ["a,2022-02-12T10:00:00.000Z,15.9", "  b,2022-02-12T11:00:00Z,5.7  ", "", "   ",
            "c,2022-02-12T12:00:00Z", "d,2022-02-12 12:00:00Z,1.0", "e,2022-02-12T12:00:00Z,err",
            "f,2022-02-12T12:00:00Z,-273.1", "g,2022-02-12T12:00:00Z,12,5",
            "h, 2022-02-12T12:00:00Z,1.0", "i,2022-02-12T12:00:00Z, 1.0"]
    got = [(r.reason, r.temp) for r in readings.classify_readings(_lines(spark, rows)).collect()]
    assert [g[0] for g in got] == ["ok", "ok", "empty", "empty", "short", "bad_time", "bad_temp",
                                   "ok", "ok", "bad_time", "bad_temp"]
    assert got[7][1] == -273.1 and got[8][1] == 12.0


def test_review_fields(spark):
    rows = ['"review","rating"', '"a, ""b"" c",5', "plain text,4 ", "x,", "only one field",
            '"tab\there",N/A', '"ends with comma,",', 'unquoted "inner" quotes,five']
    got = [(r.review, r.rating) for r in
           reviews.reviews_from_lines(_lines(spark, rows)).orderBy("line_no").collect()]
    assert got == [('a, "b" c', "5"), ("plain text", "4 "), ("x", ""), ("only one field", None),
                   ("tab\there", "N/A"), ("ends with comma,", ""),
                   ('unquoted "inner" quotes', "five")]


def test_access_forms(spark):
    common = '192.0.2.1 - - [05/Mar/2024:13:07:55 +0000] "GET /?url=1 HTTP/1.1" 200 512'
    rows = [common,
            common + ' "http://r" "agent x"',
            common + ' "-" "agent" 100 200',
            '192.0.2.1 - bob [05/Mar/2024:13:07:55 +0100] "-" 408 -',
            common[:40],
            '192.0.2.1 - - [05/Mar/2024:13:07:55 +0000] "GET / HTTP/1.1" 204 -']
    got = {r.line_no: r for r in access.classify_access_lines(_lines(spark, rows)).collect()}
    assert got[1].fmt == "common" and got[1].bytes == 512 and got[1].referer is None
    assert got[2].fmt == "combined" and got[2].agent == "agent x"
    assert got[3].fmt == "combinedio" and got[3].referer is None and got[3].bytes_out == 200
    assert got[4].user_name == "bob" and got[4].ts == dt.datetime(2024, 3, 5, 12, 7, 55)
    assert got[4].bytes is None and got[4].request == "-"
    assert got[5].reason == "unmatched"
    paths = {r.path: (r.hits, r.total_bytes) for r in access.hits_per_path(
        access.access_from_lines(_lines(spark, rows))).collect()}
    assert paths == {"/?url=1": (3, 1536), "/": (1, None)}


def test_traffic_lines(spark):
    rows = ["2024-03-04 00:17:52,n000-000,87544,850947", "2024-03-04T00:17:52Z,n,1,2",
            "24-03-04 00:17:52,n,1,2", "2024-03-04 00:17:52,n,-1,2", "2024-03-04 00:17:52,n,,2",
            "2024-03-04 00:17:52,n,1.5e3,2", "2024-03-04 00:17:52,n,12k,2",
            "2024-03-04 00:17:52,n,1,99999999999999999999", "2024-03-04 00:17:52,n,1",
            "2024-03-04 25:17:52,n,1,2"]
    got = [r.loaded for r in traffic.classify_traffic(_lines(spark, rows)).collect()]
    assert got == [True, False, False, True, False, False, False, False, False, False]


def test_daily_maximum_keeps_faults_and_first_readings(spark):
    from logmill.operators import aggregates as agg
    # Made-up readings, out of order; the second day starts with its maximum, the third has only faults.
    rows = ["a,2024-06-02T00:00:00.001Z,11.25", "b,2024-06-01T17:20:00.000Z,-4.5", "c,2024-06-02T08:15:00.000Z,-273.1",
            "d,2024-06-01T03:40:00Z,-6.0", "e,2024-06-03T23:59:59.999999999Z,-273.1", "f,2024-06-02T21:00:00.000Z,9.75"]
    valid = readings.readings_from_lines(_lines(spark, rows), keep=())
    got = {r.day_key: r.max_temp for r in agg.max_per_day(valid).collect()}
    assert got == {"24-06-01": -4.5, "24-06-02": 11.25, "24-06-03": -273.1}


def test_on_error_choices(spark):
    import pytest
    lines = _lines(spark, [GOOD, "", "x,not-a-time,u,user,GB,IE,Mac,200,0.1"])
    assert weblogs.events_from_lines(lines).count() == 1
    kept = weblogs.events_from_lines(lines, on_error="keep").collect()
    assert sorted(r.reason for r in kept) == ["bad_time", "empty", "ok"]
    assert weblogs.events_from_lines(_lines(spark, [GOOD]), on_error="fail").count() == 1
    with pytest.raises(Exception, match="invalid line: (empty|bad_time)"):
        weblogs.events_from_lines(lines, on_error="fail").collect()


def test_line_ends_are_no_part_of_numbers_and_lines(spark):
    fields = ["u", "2024-03-05T00:00:00Z", "http://x", "user", "US", "IE", "Mac", "200", "0.5"]
    lines = [",".join(fields[:i] + [fields[i] + end] + fields[i + 1:]) for i in (1, 7, 8) for end in ("\n", "\r", "\r\n", " ")]
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate([*lines, ",".join(fields)])], "file_name string, line_no long, value string")
    assert [r.line_no for r in weblogs.events_from_lines(df).collect()] == [len(lines)]
    counters = spark.createDataFrame([("f", 1, "2024-03-05 00:00:00,n,1,2\r"), ("f", 2, "2024-03-05 00:00:00\n,n,1,2"), ("f", 3, "2024-03-05 00:00:00,n,1,2")],
                                     "file_name string, line_no long, value string")
    assert [r.line_no for r in traffic.classify_traffic(counters).where("loaded").collect()] == [3]
    access_line = '192.0.2.1 - - [05/Mar/2024:13:07:55 +0000] "GET / HTTP/1.1" 200 5'
    served = spark.createDataFrame([("f", i, access_line + end) for i, end in enumerate(["\r", "\n", ""])], "file_name string, line_no long, value string")
    assert [r.line_no for r in access.access_from_lines(served).collect()] == [2]
