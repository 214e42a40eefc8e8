"""Periodic runs of words: one phrase repeated over and over.

A run is a stretch of at least ``MIN_LENGTH`` words and ``PERIODS`` periods that
can't be extended on either side.  If its period is q, then the suffixes that
begin at its first word and q words later agree for all of its other words, and
differ in the word after these and in the word to their left: they are a maximal
pair.  So no stretch has to be found first and extended then.

Suffixes are sorted by doubling, and the intervals of their common beginnings
(LCP) are joined bottom up, as the tree of these intervals has them.  Each node
lists its suffixes by place in the text, classed by the word to their left.
Where two nodes join, a suffix of the smaller one forms a pair with its
neighbours in the other if their classes differ and the pair lies close enough
for its length.  Neighbours suffice: a suffix in between would mean a shorter
period.  Only suffixes whose first ``WINDOW`` words occur again in the text take
part, as shorter agreements can't make a run.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_LENGTH = 6
PERIODS = 4
#: The least number of words that the two suffixes of a run share: MIN_LENGTH - 1 at period 1, more at others.
WINDOW = 5
WORDS_AT_ONCE = 200_000

_ODD = np.random.default_rng(5).integers(1, 2 ** 62, WINDOW + 1) * 2 + 1


def _numbered(codes: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Number the distinct pairs of both arrays, in their order."""
    return np.unique(codes * (int(more.max(initial=0)) + 1) + more, return_inverse=True)[1]


def _repeated(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places where ``WINDOW`` words begin that seem to occur again in the same text, by their hashes."""
    last = len(words) - WINDOW + 1
    if last < 2:
        return np.zeros(0, np.int64)
    hashed = text[:last] * _ODD[WINDOW]
    for k in range(WINDOW):
        hashed += words[k:last + k] * _ODD[k]
    order = np.argsort(hashed, kind="stable")
    same = np.diff(hashed[order]) == 0
    at = order[np.append(same, False) | np.insert(same, 0, False)]
    return at[text[at] == text[at + WINDOW - 1]]


def sorted_suffixes(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order, and how many words each shares with the one before, 0 if fewer than ``WINDOW``.

    Those with a repeated window are there, and those up to ``WINDOW`` words
    further on, which the order of the others depends on.
    """
    n = len(words)
    near = np.zeros(n + WINDOW + 1, bool)
    repeated = _repeated(words, text)
    for k in range(WINDOW + 1):
        near[repeated + k] = True
    at = np.flatnonzero(near[:n])
    place = np.full(n + 1, -1)
    place[at] = np.arange(len(at))
    padded, whose = np.append(words, -1), np.append(text, -1)

    def further(start: np.ndarray, shift) -> tuple[np.ndarray, np.ndarray]:
        """The place ``shift`` words on, and whether it is in the same text."""
        to = np.minimum(start + shift, n)
        return to, whose[to] == whose[start]

    number = np.unique(text[at], return_inverse=True)[1]
    for k in range(WINDOW):
        to, inside = further(at, k)
        number = _numbered(number, np.where(inside, padded[to] + 1, 0))
    levels, width = [number], WINDOW
    while number.max(initial=-1) + 1 < len(at):
        to, inside = further(at, width)
        number = _numbered(number, np.where(inside & (place[to] >= 0), number[place[to]] + 1, 0))
        levels.append(number)
        width *= 2
    at = at[np.argsort(number)]
    x, y = at[:-1], at[1:]
    shared = np.zeros(len(x), np.int64)
    for k, number in reversed(list(enumerate(levels))):
        (a, inside), (b, also) = further(x, shared), further(y, shared)
        same = inside & also & (place[a] >= 0) & (place[b] >= 0) & (number[place[a]] == number[place[b]])
        shared += np.where(same, WINDOW * 2 ** k, 0)
    going = shared > 0
    for _ in range(WINDOW - 1):
        (a, inside), (b, also) = further(x, shared), further(y, shared)
        going &= inside & also & (padded[a] == padded[b])
        shared += going
    return at, np.concatenate([np.zeros(min(len(at), 1), np.int64), shared])


def _worthwhile(at: np.ndarray, shared: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the groups of suffixes that lie close enough together, for what they share, to hold a run."""
    starts = np.flatnonzero(shared == 0)
    if not len(starts):
        return []
    group = np.cumsum(shared == 0)
    order = np.lexsort((at, group))
    gap = np.where(np.diff(group, prepend=0) == 0, np.diff(at[order], prepend=0), len(at) + at.max() + 1)
    near, most = np.minimum.reduceat(gap, starts), np.maximum.reduceat(shared, starts)
    hold = (most >= (PERIODS - 1) * near) & (most + near >= MIN_LENGTH)
    return list(zip(starts[hold].tolist(), np.append(starts[1:], len(at))[hold].tolist()))


def _maximal_pairs(at: list[int], shared: list[int], left: np.ndarray, found: dict[tuple[int, int], int]) -> None:
    """Add the runs among sorted suffixes to ``found``: first word and end, with the period."""
    nodes: list[tuple[list[int], int]] = []

    def join(upto: int) -> None:
        while len(nodes) > 1 and nodes[-1][1] >= upto:
            (one, length), (other, above) = nodes.pop(), nodes.pop()
            few, many = (one, other) if len(one) < len(other) else (other, one)
            for suffix in few:
                i = bisect_left(many, suffix)
                for a, b in (*((before, suffix) for before in many[max(i - 1, 0):i]), *((suffix, after) for after in many[i:i + 1])):
                    period = b - a
                    if (PERIODS - 1) * period <= length and length + period >= MIN_LENGTH and left[a] != left[b]:
                        stretch = a, b + length
                        found[stretch] = min(period, found.get(stretch, period))
            for suffix in few:
                insort(many, suffix)
            nodes.append((many, above))

    for suffix, length in zip(at, shared):
        join(length)
        nodes.append(([suffix], length))
    join(0)


def runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Rows ``first word, length, period`` of all runs, in this order; ``text`` numbers the text of each word."""
    at, shared = sorted_suffixes(words, text)
    left = np.where(np.diff(text, prepend=-1) == 0, np.insert(words[:-1], 0, -1), -1) if len(words) else words
    found: dict[tuple[int, int], int] = {}
    for low, high in _worthwhile(at, shared):
        _maximal_pairs(at[low:high].tolist(), shared[low:high].tolist(), left, found)
    return np.array(sorted((a, b - a, period) for (a, b), period in found.items()), np.int64).reshape(-1, 3)


def _examined(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text, and its words without what the runs repeat."""
    sizes = np.array([len(t) for t in texts])
    flat = [word for t in texts for word in t]
    words = pa.array(flat, pa.binary()).dictionary_encode().indices.to_numpy().astype(np.int64)
    found = runs(words, np.repeat(np.arange(len(texts)), sizes))
    edges = np.concatenate([[0], np.cumsum(sizes)])
    bounds = np.searchsorted(found[:, 0], edges)
    dropped = np.zeros(len(flat) + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(dropped) == 0
    for i, t in enumerate(texts):
        own = found[bounds[i]:bounds[i + 1]] - [edges[i], 0, 0]
        yield own, b" ".join(compress(t, kept[edges[i]:edges[i + 1]].tolist()) if len(own) else t)


def _batch(batch: pa.RecordBatch, done: list[tuple[np.ndarray, bytes]]) -> pa.RecordBatch:
    stacked = np.concatenate([found for found, _ in done])
    offsets = np.cumsum([0, *(len(found) for found, _ in done)])
    spans = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(stacked[:, k])) for k in range(3)], names=["start", "length", "period"])
    return pa.RecordBatch.from_arrays(
        [*batch.columns[:-1], pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
         pa.array([left for _, left in done], pa.binary()).cast(pa.string())],
        names=[*batch.schema.names[:-1], "runs", "collapsed"])


def _collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        held, size, first, done = [], 0, 0, []
        for i, text in enumerate(batch.column(batch.num_columns - 1)):
            held.append(text.as_buffer().to_pybytes().split() if text.is_valid else [])
            size += len(held[-1])
            if size >= WORDS_AT_ONCE or i == batch.num_rows - 1:
                done = list(_examined(held))
                yield _batch(batch.slice(first, len(held)), done)
                held, size, first = [], 0, i + 1


def collapsed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Every row of ``docs`` with its periodic runs, and its words with each run cut down to one period.

    Returns ``doc_id``, ``keep_columns``, ``runs`` (``start, length, period`` in
    words, by start and then period) and ``collapsed``, the words left, joined by
    single spaces.  ASCII white space parts words, and words compare exactly.  Of
    overlapping runs, each drops what it repeats.  Null and blank texts have no
    words and no runs.  Rows are judged one by one, so repeated rows and rows
    without an id give a row each.  A text is examined whole, however long.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), *keep_columns, F.col(text_col).cast("binary").alias("_text"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInArrow(_collapsed, f"{kinds}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
