"""Generated log lines: the Spark classification equals a plain-Python one.

Lines are built from valid and broken pieces (made up for the test): times
with 0-9 fraction digits, offsets, impossible dates, bad numbers, missing and
extra fields.
"""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from logmill.operators import weblogs

_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?"
                  r"(Z|[+-]\d{2}:\d{2})$")


def python_reason(line: str) -> str:
    if line == "":
        return "empty"
    f = line.split(",")
    if len(f) < 9:
        return "short"
    m = _ISO.match(f[1])
    if not m:
        return "bad_time"
    try:
        dt.datetime(*map(int, m.groups()[:6]))
    except ValueError:
        return "bad_time"
    if m.group(8) != "Z" and (int(m.group(8)[1:3]) > 18 or int(m.group(8)[4:6]) > 59):
        return "bad_time"
    code_ok = re.fullmatch(r"[+-]?\d+", f[7]) and -2**31 <= int(f[7]) < 2**31
    ttfb_ok = re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[8])
    return "ok" if code_ok and ttfb_ok else "bad_number"


dates = st.sampled_from(["2024-03-04", "2024-02-29", "2023-02-29", "2024-02-30", "2024-13-01",
                         "2024-3-04", "24-03-04"])
clocks = st.sampled_from(["00:00:00", "23:59:59", "24:00:00", "12:61:00", "7:00:00"])
fractions = st.one_of(st.just(""), st.text("0123456789", min_size=1, max_size=10)
                      .map(lambda d: "." + d), st.just("."))
zones = st.sampled_from(["Z", "+00:00", "-05:30", "+0100", "", "z", "+01"])
times = st.one_of(st.builds(lambda d, c, f, z: f"{d}T{c}{f}{z}", dates, clocks, fractions, zones),
                  st.sampled_from(["not-a-time", "1709510400", "", "2024-03-04 00:00:00Z"]))
codes = st.sampled_from(["200", "404", "-1", "+7", "2O0", "OK", "", "99999999999", "1.0"])
ttfbs = st.sampled_from(["0.1234", "0", ".5", "5.", "n/a", "", "NaN", "1e-3", "-0.25", " 0.1"])
lines = st.one_of(
    st.builds(lambda t, c, x, extra: ",".join(["u", t, "http://x/?url=1", "user-1", "US", "IE",
                                                "Mac", c, x] + extra),
              times, codes, ttfbs, st.lists(st.sampled_from(["", "x"]), max_size=2)),
    st.builds(lambda t, n: ",".join(["u", t] + ["f"] * n), times, st.integers(0, 6)),
    st.just(""))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(lines, min_size=50, max_size=200))
def test_classification_matches_python(spark, generated):
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(generated)],
                               "file_name string, line_no bigint, value string")
    got = {r.line_no: r.reason for r in weblogs.classify_lines(df, columns=()).collect()}
    want = {i + 1: python_reason(v) for i, v in enumerate(generated)}
    assert got == want, [(generated[k - 1], got[k], want[k]) for k in want if got[k] != want[k]][:5]


review_text = st.text(alphabet=st.sampled_from(list("ab ,\"'\tößñ.!?;:xyz")), max_size=40)
ratings = st.sampled_from(["1", "5", "", "N/A", "5.0", "4 ", "five", "\"quoted\""])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(review_text, ratings, st.booleans()), min_size=20, max_size=100))
def test_review_fields_round_trip_through_csv(spark, generated):
    import csv
    import io

    from logmill.operators import reviews

    def render(review, rating, quote_all):
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL,
                   lineterminator="").writerow([review, rating])
        return buf.getvalue()

    rows = [("f", 1, "review,rating")] + [("f", i + 2, render(*g)) for i, g in enumerate(generated)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {r.line_no: (r.review, r.rating) for r in reviews.reviews_from_lines(df).collect()}
    want = {i + 2: (g[0], g[1]) for i, g in enumerate(generated)}
    assert got == want


def python_reading_reason(line: str) -> str:
    stripped = line.strip(" \t\n\r\x0b\x0c")
    if stripped == "":
        return "empty"
    f = stripped.split(",")
    if len(f) < 3:
        return "short"
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.\d{1,9})?Z", f[1])
    if not m:
        return "bad_time"
    try:
        dt.datetime(*map(int, m.groups()))
    except ValueError:
        return "bad_time"
    return "ok" if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", f[2]) else "bad_temp"


reading_times = st.one_of(
    st.builds(lambda d, c, f, z: f"{d}T{c}{f}{z}", dates, clocks, fractions,
              st.sampled_from(["Z", "z", "", "+00:00"])),
    st.sampled_from(["2024-03-04 00:10:16Z", ""]))
temps = st.sampled_from(["8.5", "-273.1", "NaN", "err", "", "12,5", "--", " 3.0", "-150"])
pads = st.sampled_from(["", " ", "\t", "  "])
reading_lines = st.one_of(
    st.builds(lambda a, t, x, b: f"{a}id,{t},{x}{b}", pads, reading_times, temps, pads),
    st.builds(lambda t: f"id,{t}", reading_times), st.sampled_from(["", "   ", "\t"]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(reading_lines, min_size=50, max_size=200))
def test_reading_classification_matches_python(spark, generated):
    from logmill.operators import readings
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(generated)],
                               "file_name string, line_no bigint, value string")
    got = {r.line_no: r.reason for r in readings.classify_readings(df).collect()}
    want = {i + 1: python_reading_reason(v) for i, v in enumerate(generated)}
    assert got == want, [(generated[k - 1], got[k], want[k]) for k in want if got[k] != want[k]][:5]


def python_traffic_loads(line: str) -> bool:
    f = line.split(",")
    if len(f) != 4 or not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", f[0]):
        return False
    try:
        dt.datetime.strptime(f[0], "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return all(re.fullmatch(r"[+-]?\d+", x) and -2**63 <= int(x) < 2**63 for x in f[2:])


clock_texts = st.one_of(st.builds(lambda d, c: f"{d} {c}", dates, clocks),
                        st.sampled_from(["2024-03-04T00:17:52Z", "24-03-04 00:17:52", ""]))
counters = st.sampled_from(["87544", "-1", "", "1.5e3", "12k", "+5", "9223372036854775807",
                            "9223372036854775808", "-9223372036854775808"])
traffic_lines = st.one_of(
    st.builds(lambda c, a, b: f"{c},n000-001,{a},{b}", clock_texts, counters, counters),
    st.builds(lambda c, a: f"{c},core-gw-01,{a}", clock_texts, counters),
    st.builds(lambda c, a, b: f"{c},n,{a},{b},extra", clock_texts, counters, counters))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(traffic_lines, min_size=50, max_size=200))
def test_traffic_loading_matches_python(spark, generated):
    from logmill.operators import traffic
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(generated)],
                               "file_name string, line_no bigint, value string")
    got = {r.line_no: r.loaded for r in traffic.classify_traffic(df).collect()}
    want = {i + 1: bool(python_traffic_loads(v)) for i, v in enumerate(generated)}
    assert got == want, [(generated[k - 1], got[k], want[k]) for k in want if got[k] != want[k]][:5]


def python_access(line: str):
    """Hand tokenizer: (fmt, ts, status, bytes, referer, bytes_out) or None."""
    def word(s, i):
        j = s.find(" ", i)
        return (s[i:], len(s)) if j < 0 else (s[i:j], j + 1)

    def quoted(s, i):
        if i >= len(s) or s[i] != '"':
            return None, i
        j = s.find('"', i + 1)
        return (None, i) if j < 0 else (s[i + 1:j], j + 1)

    host, i = word(line, 0)
    ident, i = word(line, i)
    user, i = word(line, i)
    if not (host and ident and user) or i >= len(line) or line[i] != "[":
        return None
    j = line.find("] ", i)
    if j < 0:
        return None
    try:
        ts = dt.datetime.strptime(line[i + 1:j], "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    if not re.fullmatch(r"\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}", line[i + 1:j]):
        return None
    request, i = quoted(line, j + 2)
    if request is None or i >= len(line) or line[i] != " ":
        return None
    rest = line[i + 1:].split(" ", 2)
    if len(rest) < 2 or not re.fullmatch(r"[+-]?\d+", rest[0]) or not re.fullmatch(r"-|\d+", rest[1]):
        return None
    status, size = int(rest[0]), None if rest[1] == "-" else int(rest[1])
    utc = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if len(rest) == 2:
        return ("common", utc, status, size, None, None)
    tail = " " + rest[2]
    referer, k = quoted(tail, 1)
    if referer is None or k >= len(tail) or tail[k] != " ":
        return None
    agent, k = quoted(tail, k + 1)
    if agent is None:
        return None
    if k == len(tail):
        return ("combined", utc, status, size, None if referer == "-" else referer, None)
    io = tail[k:].split(" ")
    if len(io) != 3 or io[0] != "" or not all(re.fullmatch(r"-|\d+", x) for x in io[1:]):
        return None
    return ("combinedio", utc, status, size, None if referer == "-" else referer,
            None if io[2] == "-" else int(io[2]))


hosts = st.sampled_from(["192.0.2.1", "-", "198.51.100.7"])
stamps = st.sampled_from(["05/Mar/2024:13:07:55 +0000", "05/Mar/2024:13:07:55 +0100",
                          "31/Feb/2024:00:00:00 +0000", "05/Mar/2024 13:07:55", "5/Mar/2024:1:2:3 +0000"])
requests = st.sampled_from(["GET /?url=1 HTTP/1.1", "-", "POST /a b", ""])
statuses = st.sampled_from(["200", "408", "-1", "OK"])
sizes = st.sampled_from(["512", "-", "x"])
tails = st.sampled_from(["", ' "-" "agent x"', ' "http://r" "a" 100 200', ' "r" "a" - 7', ' "r"',
                         ' "r" "a" 1', " extra"])
access_lines = st.builds(lambda h, t, r, s, b, tail: f'{h} - - [{t}] "{r}" {s} {b}{tail}',
                         hosts, stamps, requests, statuses, sizes, tails)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(access_lines, min_size=30, max_size=120))
def test_access_parsing_matches_hand_tokenizer(spark, generated):
    from logmill.operators import access
    df = spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(generated)],
                               "file_name string, line_no bigint, value string")
    got = {}
    for r in access.classify_access_lines(df).collect():
        got[r.line_no] = None if r.reason != "ok" else (
            r.fmt, r.ts, r.status, r.bytes, r.referer, r.bytes_out)
    want = {i + 1: python_access(v) for i, v in enumerate(generated)}
    assert got == want, [(generated[k - 1], got[k], want[k]) for k in want if got[k] != want[k]][:5]


def python_typed_json(raw: bytes):
    """The typed event of a JSON message, or None when it is set aside."""
    import json
    try:
        obj = json.loads(raw.decode("utf-8"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    t = obj.get("eventTimestamp")
    ts = None
    if isinstance(t, str):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", t):
            try:
                ts = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S")
            except ValueError:
                ts = None
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})\.(\d{1,9})Z", t)
        if m:
            try:
                ts = dt.datetime.strptime(m.group(1), "%Y-%m-%dT%H:%M:%S").replace(
                    microsecond=int(m.group(2)[:6].ljust(6, "0")))
            except ValueError:
                ts = None
    if ts is None:
        return None

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    code = obj.get("responseCode")
    code = code if isinstance(code, int) and not isinstance(code, bool) \
        and -2**31 <= code < 2**31 else None
    ttfb = obj.get("ttfb")
    ttfb = float(ttfb) if isinstance(ttfb, (int, float)) and not isinstance(ttfb, bool) else None
    return (text("uuid"), ts, text("url"), text("userId"), text("country"), text("uaBrowser"),
            text("uaOs"), code, ttfb)


json_times = st.sampled_from(["2024-03-04 00:50:24", "2024-03-04T00:06:29.740916000Z",
                              "2024-03-04T00:06:29Z", "2024-02-30 00:00:00", "2024-03-04t00:06:29.5z",
                              "2024-03-04T00:06:29.1Z", None, 1709510400])
json_values = st.sampled_from(["x", None, 5, "200", 0.184, True])
json_codes = st.sampled_from([200, "200", None, 3000000000, 4.5, -1])


@st.composite
def json_messages(draw):
    import json
    doc = {"uuid": draw(json_values), "eventTimestamp": draw(json_times),
           draw(st.sampled_from(["userId", "userid"])): draw(json_values),
           "uaOs": draw(json_values), "responseCode": draw(json_codes),
           "ttfb": draw(st.sampled_from([0.1226, "0.5", None, 1, 1e-5]))}
    if draw(st.booleans()):
        doc.pop("url", None)
    else:
        doc["url"] = draw(json_values)
    text = json.dumps(doc, separators=(draw(st.sampled_from([",", ", "])), ":"))
    shape = draw(st.sampled_from(["whole", "whole", "cut", "array", "spaced"]))
    if shape == "cut":
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif shape == "array":
        text = f"[{text}]"
    elif shape == "spaced":
        text = f" \n{text}  "
    return text.encode()


word_chars = st.sampled_from(list("abcXYZ019_ .,;'\t\x0b\x0c\r") + ["ß", "ö", "Ñ", "İ", "K", "Σ",
                                                                     "ﬁ", " ", " ", "é"])
text_lines = st.text(alphabet=word_chars, max_size=30)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(text_lines, min_size=20, max_size=100))
def test_word_counts_match_python(spark, generated):
    from collections import Counter

    from logmill.operators import words
    df = spark.createDataFrame([(v,) for v in generated], "value string")
    whitespace = Counter(w for v in generated for w in re.split(r"[ \t\n\x0b\x0c\r]+", v) if w)
    single = Counter(w for v in generated for w in v.split(" "))
    normalized = Counter(w for v in generated for w in re.split(r"[^A-Za-z0-9_]+", v.lower()) if w)
    for tokenizer, want in (("whitespace", whitespace), ("single_space", single),
                            ("normalized", normalized)):
        got = {r.word: r["count"] for r in words.word_counts(df, tokenizer).collect()}
        assert got == dict(want), tokenizer


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(lines, st.booleans()), min_size=30, max_size=120))
def test_space_messages_match_python(spark, generated):
    # Each generated line is sent with spaces (or, for some, as it is): both forms pass.
    values = [(line.replace(",", " ") if spaced else line) for line, spaced in generated]
    rows = [("weblogs-text", 0, i, dt.datetime(2024, 1, 1), v.encode())
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, "
                                     "timestamp timestamp, value binary")
    got = {r.offset: r.reason for r in weblogs.classify_space_messages(df, columns=()).collect()}
    want = {i: python_reason(v.replace(" ", ",")) for i, v in enumerate(values)}
    assert got == want, [(values[k], got[k], want[k]) for k in want if got[k] != want[k]][:5]


path_parts = st.sampled_from(["weblogs", "dt=2024-03-10", "dt=2024-03-04", "node000-0.log", "a.txt",
                              "x", "sub"])
glob_parts = st.sampled_from(["weblogs", "dt=2024-03-1*", "*", "node???-0.log", "*.log", "[ax]*",
                              "dt=2024-03-0[45]", "?", "sub"])


@settings(max_examples=300, deadline=None)
@given(st.lists(path_parts, min_size=1, max_size=4), st.lists(glob_parts, min_size=1, max_size=4))
def test_glob_regex_matches_python_paths(path, pattern):
    from pathlib import PurePosixPath

    from logmill.sources.files import glob_regex
    text, glob = "/".join(path), "/".join(pattern)
    assert bool(re.match(glob_regex(glob), text)) == PurePosixPath(text).full_match(glob)


file_lines = st.lists(st.text(alphabet=st.sampled_from(list("ab é\t,.")), max_size=60), min_size=0,
                      max_size=40)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(file_lines, st.booleans()), min_size=1, max_size=4),
       st.integers(64, 300))
def test_line_numbers_exact_across_splits(spark, files, split_bytes):
    import os
    import tempfile

    from logmill.sources.files import read_text_lines
    root = tempfile.mkdtemp(prefix="logmill-lines-")
    want = []
    for i, (lines_, final_newline) in enumerate(files):
        text = "\n".join(lines_) + ("\n" if final_newline and lines_ else "")
        with open(os.path.join(root, f"f{i}.log"), "w", encoding="utf-8") as fh:
            fh.write(text)
        parts = text.split("\n")
        if parts and parts[-1] == "" and (text.endswith("\n") or text == ""):
            parts = parts[:-1]
        want += [(f"f{i}.log", n + 1, v) for n, v in enumerate(parts)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_bytes))
    try:
        got = sorted(tuple(r) for r in read_text_lines(spark, root, "*.log").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == sorted(want)
