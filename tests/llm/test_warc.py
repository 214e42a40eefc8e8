"""WARC archives: exact round trips, revisits, foreign and damaged archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os

from logmill.llm import jobs, warc

PAGES = "page_id long, url string, html string"


def expected(pages):
    """``id, bytes, digest, type, refers_to`` of each page, by comparing all payloads."""
    first = {}
    for i, _, html in pages:
        if i is not None:
            first[html or ""] = max(i, first.get(html or "", i))
    rows = []
    for i, _, html in pages:
        to = first.get(html or "")
        data = (html or "").encode()
        rows.append((i, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     *(("response", None) if to is None or to == i else ("revisit", to))))
    return sorted(rows, key=str)


def test_pages_come_back_from_their_archives(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>one</p>"), (2, None, None), (3, "http://b.example/ x\r\nWARC-Type: y", ""), (4, "", "<p>one</p>"),
             (None, "http://c.example/", "<p>one</p>"), (None, None, "only here"), (5, "u", "WARC/1.1\r\n\r\nschön\r\n\r\n"), (6, "u", "x" * 3_000_000),
             (7, "u", "twice"), (7, "u", "twice")] + [(i, "u", "same") for i in range(100, 160)]
    spark.createDataFrame(pages, PAGES).repartition(4).write.parquet(str(tmp_path / "pages.parquet"))
    got = jobs.page_archives(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == expected(pages)


def test_archives_have_a_member_per_record_and_an_index(spark, tmp_path):
    pages = [(i, f"http://example.com/{i}", f"page {i} " * i) for i in range(50)]
    archives = warc.written(spark.createDataFrame(pages, PAGES).coalesce(1), str(tmp_path / "in"))
    (source,) = archives.collect()
    index = warc.normalised(archives, str(tmp_path / "out")).collect()
    with gzip.open(source.archive) as one:
        stream = one.read()
    with open(index[0].archive, "rb") as f:
        whole = f.read()
    assert source.records == 50 and gzip.decompress(whole) == stream
    assert b"".join(gzip.decompress(whole[r.offset:r.offset + r.length]) for r in index) == stream
    with open(index[0].archive + ".idx") as f:
        lines = [json.loads(line) for line in f]
    assert [(x["offset"], x["length"], x["id"], x["type"]) for x in lines] == [(r.offset, r.length, r.record_id, r.record_type) for r in index]
    read = warc.records(spark.createDataFrame(index, warc.INDEX)).collect()
    assert {(r.target_uri, r.payload.decode(), r.intact) for r in read} == {(u, t, True) for _, u, t in pages}


def test_damaged_archives_keep_what_can_be_read(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    files = {"cut": gzip.compress(record * 3)[:-9], "short": gzip.compress(record + record[:-9]), "other": gzip.compress(record + b"no record\n"),
             "members": gzip.compress(record) * 2, "none": b"", "plain": b"not compressed"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    paths = spark.createDataFrame([(str(tmp_path / name),) for name in files], "archive string")
    index = warc.normalised(paths, str(tmp_path / "out")).collect()
    told = {os.path.basename(r.damage.partition(": ")[0]) for r in index if r.damage}
    assert told == {"cut", "short", "other", "plain"}
    whole = [r for r in index if r.offset is not None]
    assert len(whole) >= 4 and {r.record_type for r in whole} == {"warcinfo"}


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.page_archives(spark, str(tmp_path)).collect() == []


def test_small_payloads_are_no_revisits_below_the_limit(spark, tmp_path):
    pages = spark.createDataFrame([(1, "a", "ab"), (2, "b", "ab"), (3, "c", "abc"), (4, "d", "abc")], PAGES)
    index = warc.normalised(warc.written(pages, str(tmp_path / "in"), revisit_min_bytes=3), str(tmp_path / "out"))
    assert {(r.record_id, r.record_type) for r in index.collect()} == {
        ("urn:page:1", "response"), ("urn:page:2", "response"), ("urn:page:3", "revisit"), ("urn:page:4", "response")}
