"""Remove passages that occur more than once, by a distributed suffix sort.

Every 200-byte string that repeats has to go.  Sorting the suffixes of all
texts would find them, but most suffixes match nothing.  So each string is
represented by an anchor, the 32-byte run with the least hash in it: equal
strings have equal anchors at the same place.  About one byte in 85 is an
anchor, and only anchors whose run occurs again go on.

An anchor stands for a few neighbouring strings, together its stretch.  Where
the whole stretch occurs again, all of its strings are repeats, however many
copies there are.  The other stretches meet one copy of each stretch with the
same anchor run; there, suffix sorts to the right and to the left of the anchors tell
which strings are equal.  Runs that very many different stretches share are
spread over all tasks by a hash of each string instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.storage import stored
from logmill.llm.suffix_sort import BASE, Suffixes, powers, prefix_hashes

SIZE = 200
RUN = 32
PLACES = SIZE - RUN + 1
GROUP_STRETCHES = 256
#: Hashes and windows take some hundred bytes of memory for each byte looked at together.
BYTES_AT_ONCE = 250_000
STRETCHES_AT_ONCE = 20_000

# Strings per part of a stretch, from one level of narrowing to the next.
WIDTHS = (43, 11, 3, 1)

_U = np.uint64
_INVERSE = _U(pow(int(BASE), -1, 2 ** 64))
_POSITION_BITS = 24


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


def _parts(keys: list[int], texts: pa.Array) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts joined to buffers of bounded length: text keys, offsets in the text, starts and bytes.

    Long texts are cut so that each string of ``SIZE`` bytes lies in one part.
    """
    held, size = [], 0
    for key, text in zip(keys, texts):
        data = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        for at in range(0, max(0, len(data) - SIZE + 1), BYTES_AT_ONCE):
            part = data[at:at + BYTES_AT_ONCE + SIZE - 1]
            if held and size + len(part) > 2 * BYTES_AT_ONCE:
                yield _joined(held)
                held, size = [], 0
            held.append((key, at, part))
            size += len(part)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, ...]:
    key, at, parts = zip(*held)
    return np.array(key), np.array(at), np.cumsum([0, *map(len, parts)]), np.concatenate(parts)


def anchors(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, first and last string of each stretch, and hashes of its run and of all of it.

    ``starts`` are the edges of the texts in ``data``; no string crosses one.
    """
    n = len(data)
    sums, back = prefix_hashes(data), powers(n, _INVERSE)
    runs = _mix((sums[RUN:] - sums[:-RUN]) * back[:n - RUN + 1])
    least = (runs >> _U(_POSITION_BITS) << _U(_POSITION_BITS)) | np.arange(len(runs), dtype=np.uint64)
    width = 1
    while width < PLACES:  # least run of ever wider windows
        step = min(width, PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.zeros(n + 1, np.int64)
    ends = starts[1:]
    np.add.at(inside, starts[:-1], 1)
    np.add.at(inside, np.maximum(starts[:-1], ends - SIZE + 1), -1)
    string = np.flatnonzero(np.cumsum(inside)[:len(least)] > 0)
    at = (least[string] & _U(2 ** _POSITION_BITS - 1)).astype(np.int64)
    text = np.searchsorted(starts, string, "right")
    new = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    first, last, at = string[new], string[np.append(new[1:], len(string)) - 1], at[new]
    whole = _mix((sums[last + SIZE] - sums[first]) * back[first] + (last - first).astype(np.uint64))
    return at, first, last, runs[at], whole


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, offset, starts, data in _parts(batch.column(0).to_pylist(), batch.column(1)):
            at, first, last, run, whole = anchors(data, starts)
            text = np.searchsorted(starts, first, "right") - 1
            shift = offset[text] - starts[text]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (run.view(np.int64), whole.view(np.int64), key[text], at + shift, first + shift, last + shift)],
                names=["run", "whole", "doc", "at", "first", "last"])


_STRETCH = "run long, doc long, open boolean, members long, at long, first long, bytes binary"
_LEVEL = ("run", "doc", "open", "at", "first", "bytes", "low", "high")
_NARROW = "run long, doc long, open boolean, at long, first long, bytes binary, low long, high long, near long, far long, core long, part long"
_PARTS = pa.schema([(name, {"boolean": pa.bool_(), "binary": pa.binary()}.get(kind, pa.int64()))
                    for name, kind in (c.split() for c in _NARROW.split(", "))])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches that are asked of each text."""
    for batch in batches:
        for doc, packed, asked in zip(*(c.to_pylist() for c in batch.columns)):
            text = zstandard.decompress(packed)
            rows = [(a["run"], doc, a["open"], a["members"], a["at"], a["first"], text[a["first"]:a["last"] + SIZE]) for a in asked]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                names=["run", "doc", "open", "members", "at", "first", "bytes"])


def equal_strings(group: np.ndarray, pieces: list[bytes], at: np.ndarray) -> np.ndarray:
    """``[i, k]``: whether the string of piece ``i`` that begins ``k`` bytes before its anchor is in another piece.

    ``at`` is the anchor's place in the piece; pieces are compared within ``group``.
    """
    data = np.frombuffer(b"".join(pieces), np.uint8)
    size = np.array([len(p) for p in pieces])
    end = np.cumsum(size)
    anchor = end - size + at
    right = Suffixes(data, anchor, np.minimum(SIZE, size - at), group).sorted()
    left = Suffixes(np.ascontiguousarray(data[::-1]), len(data) - anchor, np.minimum(SIZE, at), group).sorted()

    def classes(order: np.ndarray, shared: np.ndarray, n: int) -> np.ndarray:
        """Equal numbers for stretches that share their next ``n`` bytes."""
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(shared < n)
        return out

    found = np.zeros((len(pieces), PLACES), bool)
    for k in range(PLACES):
        i = np.flatnonzero((k <= at) & (at - k + SIZE <= size))
        if len(i) > 1:
            both = classes(*right, SIZE - k)[i] * (len(pieces) + 1) + classes(*left, k)[i]
            _, inverse, count = np.unique(both, return_inverse=True, return_counts=True)
            found[i, k] = count[inverse] > 1
    return found


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of repeated strings in open stretches; rows with the same run follow one another."""
    held: list[pa.Table] = []

    def spans(table: pa.Table) -> pa.RecordBatch:
        run, doc, at, first = (table[c].to_numpy() for c in ("run", "doc", "at", "first"))
        found = equal_strings(np.cumsum(np.diff(run, prepend=run[0]) != 0), table["bytes"].to_pylist(), at - first)
        found &= table["open"].to_numpy()[:, None]
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return _spans(doc[row], at[row] - far + 1, at[row] - near + SIZE)

    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        if sum(t.num_rows for t in held) < STRETCHES_AT_ONCE:
            continue
        table = pa.concat_tables(held).combine_chunks()
        run = table["run"].to_numpy()
        complete = int(np.searchsorted(run, run[-1]))
        if complete:
            yield spans(table.slice(0, complete))
        held = [table.slice(complete)]
    if table := pa.concat_tables(held) if held else None:
        yield spans(table.combine_chunks())


def _spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in (doc, start, end)], names=["doc", "start", "end"])


def _narrower(width: int):
    """Parts of each stretch: the strings that begin ``low`` to ``low + width - 1`` bytes before the anchor.

    ``part`` is a hash of all bytes of these strings and ``core`` one of the
    bytes that all of them contain.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                raw, anchor = r["bytes"], r["at"] - r["first"]
                for low in range(r["low"], min(r["high"] + 1, PLACES), width):
                    near, far = max(low, anchor - len(raw) + SIZE), min(low + width - 1, r["high"], anchor)
                    if near <= far:
                        core = raw[anchor - low:anchor + SIZE - min(low + width - 1, r["high"])]
                        rows.append(r | {"low": low, "high": min(low + width - 1, r["high"]), "near": near, "far": far,
                                         "core": xxhash.xxh3_64_intdigest(core) - 2 ** 63,
                                         "part": xxhash.xxh3_64_intdigest(raw[anchor - far:anchor - near + SIZE], far * SIZE + near) - 2 ** 63})
            yield pa.RecordBatch.from_pylist(rows, schema=_PARTS)
    return run


def _narrowed(stretches: DataFrame) -> DataFrame:
    """Spans of repeated strings in open stretches of runs with very many of them.

    A part that occurs twice consists of repeats, and a core that occurs once
    has none.  What is left is split into narrower parts, down to single strings.
    """
    key, found = ["run", "low", "core"], None
    level = stretches.withColumn("low", F.lit(0).cast("long")).withColumn("high", F.lit(PLACES - 1).cast("long"))
    for width in WIDTHS:
        if level.isEmpty():
            break
        parts = stored(level.select(*_LEVEL).mapInArrow(_narrower(width), _NARROW), "suffix_parts")
        kinds = parts.groupBy(*key, "part").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first")).alias("one"))
        cores = kinds.groupBy(*key).agg(F.count("*").alias("kinds"), F.min("n").alias("least"), F.sum("n").alias("all")).where("all > 1")
        known = stored(parts.join(kinds.join(cores, key), [*key, "part"]), "suffix_narrowed")
        spans = known.where("open and n > 1").select("doc", (F.col("at") - F.col("far")).alias("start"),
                                                     (F.col("at") - F.col("near") + SIZE).alias("end"))
        found = spans if found is None else found.unionByName(spans)
        level = known.where("kinds > 1 and least = 1 and (n = 1 or one = struct(doc, first))") \
            .withColumn("open", F.col("open") & (F.col("n") == 1))
    return found


def _removed(names: list[str], as_text: bool):
    """Cut the spans out of each text."""
    left = (lambda x: pa.array([b.decode("utf-8", "ignore") for b in x], pa.string())) if as_text else \
        (lambda x: pa.array(x, pa.binary()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, gone, count = [], [], [], []
            for packed, spans in zip(batch.column("packed").to_pylist(), batch.column("spans").to_pylist()):
                text = zstandard.decompress(packed)
                parts, at, runs = [], 0, 0
                last = -1
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    runs += start > last
                    if start > at:
                        parts.append(text[at:start])
                    at, last = max(at, end), max(last, end)
                kept.append(b"".join([*parts, text[at:]]))
                sizes.append(len(text)), gone.append(len(text) - len(kept[-1])), count.append(runs)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *(pa.array(x, pa.int64()) for x in (sizes, gone, count)),
                                              left(kept)], names=[*names, "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts compressed, as two joins move them."""
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        at = batch.schema.get_field_index("text")
        texts = pa.array([pack.compress(t or b"") for t in batch.column(at).to_pylist()], pa.binary())
        yield pa.RecordBatch.from_arrays([texts if i == at else c for i, c in enumerate(batch.columns)],
                                         names=["packed" if i == at else f.name for i, f in enumerate(batch.schema)])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``doc, start, end`` of bytes to remove from ``(doc, text)``; spans may overlap."""
    found = stored(texts.select("doc", "text").mapInArrow(_anchors, "run long, whole long, doc long, at long, first long, last long"),
                   "suffix_found")
    again = found.groupBy("run").count().where("count > 1").select("run")
    live = stored(found.join(again, "run", "left_semi"), "suffix_anchors")
    kinds = stored(live.groupBy("run", "whole").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at", "first", "last")).alias("one")),
                   "suffix_stretches")
    copied = live.join(kinds.where("n > 1").select("run", "whole"), ["run", "whole"], "left_semi") \
        .select("doc", F.col("first").alias("start"), (F.col("last") + SIZE).alias("end"))

    mixed = kinds.groupBy("run").agg(F.count("*").alias("members"), F.min("n").alias("least")).where("members > 1 and least = 1")
    asked = kinds.join(mixed, "run").select(F.col("one.doc").alias("doc"), F.struct(
        "run", (F.col("n") == 1).alias("open"), "members", "one.at", "one.first", "one.last").alias("asked")) \
        .groupBy("doc").agg(F.collect_list("asked").alias("asked"))
    stretches = stored(_pack(texts).join(asked, "doc").select("doc", "packed", "asked").mapInArrow(_cut, _STRETCH), "suffix_bytes")
    few = F.col("members") <= GROUP_STRETCHES
    sorted_ = stretches.where(few).repartition("run").sortWithinPartitions("run").mapInArrow(_repeated, "doc long, start long, end long")
    spread = _narrowed(stretches.where(~few))
    return copied.unionByName(sorted_) if spread is None else copied.unionByName(sorted_).unionByName(spread)


def _pack(texts: DataFrame) -> DataFrame:
    schema = ", ".join(f"`{'packed' if f.name == 'text' else f.name}` {f.dataType.simpleString()}" for f in texts.schema)
    return texts.mapInArrow(_packed, schema)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_columns: tuple[str, ...] = (),
                    as_text: bool = False) -> DataFrame:
    """Every row of ``docs`` without the bytes of strings that begin anywhere else too.

    Returns ``doc_id, n_bytes, n_removed, n_spans`` (removed runs), ``kept``
    (the bytes left; with ``as_text`` a string, without characters that were cut
    in two) and ``keep_columns``.  Texts are UTF-8 bytes, strings are
    ``SIZE`` bytes long and don't cross texts, and repeats are judged on the
    texts as given.  So both copies of a passage go, and a repeated row loses
    all strings.  Null counts as empty.  Texts under ``SIZE`` bytes stay whole.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep_columns, F.xxhash64(id_col, text_col).alias("doc"),
                       F.col(text_col).cast("binary").alias("text"))
    spans = repeated_spans(rows.select("doc", "text")).groupBy("doc").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    names = ["doc_id", *keep_columns]
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in names), "n_bytes long, n_removed long, n_spans long", "kept " + ("string" if as_text else "binary")])
    return _pack(rows).join(spans, "doc", "left").mapInArrow(_removed(names, as_text), schema)
