"""Web pages as WARC archives: writing, normalising and reading by offset.

A WARC file that is compressed as one gzip stream can only be read from its
start.  ``normalised`` inflates such a stream once, writes every record as a gzip
member of its own, and lists where each member lies, in a sidecar file beside
the archive and in the table it returns.  Readers then open single records, and
a large archive is read by many tasks.

Archives lie on shared storage.  A task that is repeated writes to a new file, so
only the archives that the returned tables name are complete.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.storage import stored

ARCHIVE_BYTES = 64_000_000
BATCH_BYTES = 16_000_000
#: Payloads held by more than one record in so many are few enough to broadcast.
HOT_SHARE = 1000
RECORD_ID = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

INDEX = "archive string, offset long, length long, record_id string, record_type string, damage string"
RECORDS = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
           "payload_digest string, intact boolean, payload binary")


def _opened(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style location, and the path there."""
    local = re.fullmatch(r"(?:file:)?(?://)?(/.*)", location)
    return (fs.LocalFileSystem(), local[1]) if local else fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))


def _record(kind: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header only."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if kind == "response" else http
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{RECORD_ID}{page_id}"
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{name}>", "WARC-Date": date,
              # A line end or space would break the header.
              "WARC-Target-URI": re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or None,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
              "WARC-Profile": SAME_PAYLOAD if kind == "revisit" else None,
              "WARC-Refers-To": None if refers_to is None else f"<{RECORD_ID}{refers_to}>",
              "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    """Write the rows of each task to archives of bounded size, each one gzip stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row is not None:
            name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
            with system.open_output_stream(f"{root}/{name}", compression=None) as out, gzip.GzipFile("", "wb", 4, out) as stream:
                while row is not None and size < ARCHIVE_BYTES:
                    page_id, url, payload, refers_to = row
                    record = _record("response" if refers_to is None else "revisit", page_id, url, payload or b"", refers_to, date)
                    stream.write(record)
                    size, count, row = size + len(record), count + 1, next(rows, None)
            yield pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [count]})
    return run


def _with_first(rows: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``: for a payload that other rows hold too, the largest id among them, unless it is the row's own.

    Payloads in more than one of ``HOT_SHARE`` rows are looked up by broadcast,
    so that their rows stay where they are.
    """
    digest = F.sha1(F.coalesce("payload", F.lit(b"")))
    rows = rows.withColumn("digest", digest)
    seen = stored(rows.where(F.octet_length(F.coalesce("payload", F.lit(b""))) >= min_bytes).groupBy("digest")
                  .agg(F.max("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null"), "warc_payloads")
    total = rows.count()
    hot = seen.where(F.col("n") * HOT_SHARE > total).select("digest", F.col("first").alias("hot_first"))
    rest = seen.where(F.col("n") * HOT_SHARE <= total).select(F.col("digest").alias("key"), "first")
    found = rows.join(F.broadcast(hot), "digest", "left")
    # Rows already looked up are spread by their ids; no digest equals such a key.
    key = F.when(F.col("hot_first").isNull(), F.col("digest")).otherwise(F.xxhash64("id", "url").cast("string"))
    first = F.coalesce("hot_first", "first")
    return found.withColumn("key", key).join(rest, "key", "left") \
        .select("id", "url", "payload", F.when(~F.col("id").eqNullSafe(first), first).alias("refers_to"))


def written(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
            revisit_min_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` to archives in ``folder``; returns ``archive, records``.

    Of rows whose payloads are equal and have ``revisit_min_bytes`` at least, the
    one with the largest id is written as a response and the others as revisits
    that refer to it.  Null payloads count as empty.  Rows without an id get a
    record id of their own; if no equal row has an id, all are responses.  Each
    repeated row gives a record.  Other columns are ignored.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(payload_col).cast("binary").alias("payload"))
    system, root = _opened(folder)
    system.create_dir(root, recursive=True)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(_with_first(rows, revisit_min_bytes).mapInArrow(_writer(folder, date), "archive string, records long"), "warc_written")


def _head(stream) -> dict[str, str]:
    """Header fields up to the empty line, by lower-case name."""
    fields = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n"):
        if not line:
            raise EOFError("the archive ends inside a record")
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and bytes of each record of an inflated archive."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        kept = _Kept(stream, line)
        fields = _head(kept)
        length = int(fields["content-length"])
        block = stream.read(length)
        if len(block) < length:
            raise EOFError("the archive ends inside a record")
        yield fields, b"".join([*kept.lines, block, b"\r\n\r\n"])


class _Kept:
    """Lines of a stream, remembered as they are read."""
    def __init__(self, stream, first: bytes):
        self.stream, self.lines = stream, [first]

    def readline(self) -> bytes:
        self.lines.append(self.stream.readline())
        return self.lines[-1]


def _normaliser(folder: str):
    """Rewrite whole archives, each by one task, as gzip has no other place to start from."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        for source in (a for batch in batches for a in batch.column(0).to_pylist()):
            name, offset, index, damage = f"{uuid.uuid4().hex}.warc.gz", 0, [], None
            target = f"{folder}/{name}"
            where, path = _opened(source)
            with where.open_input_stream(path, compression=None) as packed, gzip.GzipFile("", "rb", fileobj=packed) as stream, \
                    system.open_output_stream(f"{root}/{name}", compression=None) as out:
                try:
                    for fields, record in _records(stream):
                        member = gzip.compress(record, 4, mtime=0)
                        out.write(member)
                        index.append((target, offset, len(member), fields.get("warc-record-id", "").strip("<>"), fields.get("warc-type"), None))
                        offset += len(member)
                except (EOFError, ValueError, KeyError, gzip.BadGzipFile, zlib.error) as error:
                    damage = f"{source}: {error!r}"
            with system.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
                for _, at, length, record_id, kind, _ in index:
                    out.write(json.dumps({"offset": at, "length": length, "id": record_id, "type": kind}).encode() + b"\n")
            rows = index + [(target, None, None, None, None, damage)] * (damage is not None)
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 6, kinds)],
                                             names=["archive", "offset", "length", "record_id", "record_type", "damage"])
    return run


def normalised(archives: DataFrame, folder: str, path_col: str = "archive") -> DataFrame:
    """Rewrite ``archives`` into ``folder`` with a gzip member per record; returns the index of their records.

    Index rows hold ``archive, offset, length, record_id, record_type``; the same
    lines stand in ``<archive>.idx``.  Records keep their bytes.  Where an archive
    can't be read to its end, its records up to there are kept and one more row
    says in ``damage`` what was wrong.  A record is held in memory at a time.
    """
    system, root = _opened(folder)
    system.create_dir(root, recursive=True)
    paths = archives.select(F.col(path_col).alias("archive"))
    return stored(paths.repartition(max(1, min(paths.count(), 10_000))).mapInArrow(_normaliser(folder), INDEX), "warc_index")


def _reader(with_payload: bool):
    """Open single records by their place; rows of one archive follow one another."""
    names = [c.split()[0] for c in RECORDS.split(", ")]
    kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.bool_(), pa.binary())

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, source, rows, size = None, None, [], 0
        for archive, offset, length in (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))):
            if archive != now:
                system, path = _opened(archive)
                if source:
                    source.close()
                now, source = archive, system.open_input_file(path)
            source.seek(offset)
            record = gzip.decompress(source.read(length))
            head, _, block = record.partition(b"\r\n\r\n")
            own = _head(io.BytesIO(head.partition(b"\n")[2] + b"\r\n\r\n"))
            http, _, payload = block[:int(own["content-length"])].partition(b"\r\n\r\n")
            kind, digest = own["warc-type"], own.get("warc-payload-digest", "").removeprefix("sha1:") or None
            told = re.search(rb"(?im)^content-length:[ \t]*([0-9]+)", http)
            whole = kind != "revisit"
            rows.append((own["warc-record-id"].strip("<>"), kind, own.get("warc-target-uri"), own.get("warc-refers-to", "").strip("<>") or None,
                         len(payload) if whole else told and int(told[1]), digest,
                         base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest if whole else None,
                         payload if whole and with_payload else None))
            size += len(payload) if with_payload else 100
            if size > BATCH_BYTES:
                yield batch(rows)
                rows, size = [], 0
        yield batch(rows)
        if source:
            source.close()
    return run


def records(index: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` (from ``normalised``) lists, one row each, with the columns of ``RECORDS``.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, base32) are those of the full
    payload, also for revisits, which hold none.  ``intact`` tells whether a
    payload has the digest that its record states.
    """
    places = index.where("offset is not null").select("archive", "offset", "length")
    size = places.agg(F.sum("length")).first()[0] or 0
    return places.repartitionByRange(1 + size // ARCHIVE_BYTES, "archive", "offset").sortWithinPartitions("archive", "offset") \
        .mapInArrow(_reader(with_payload), RECORDS)


def page_number(record_id: str) -> Column:
    """The id of the row that a record was written from; null for other records."""
    return F.when(F.col(record_id).startswith(RECORD_ID), F.substring(record_id, len(RECORD_ID) + 1, 20).cast("long"))
