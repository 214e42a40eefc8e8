"""The trie of conversation openings: which ones begin alike, and what sharing them saves.

Every distinct sequence of first turns is a node.  Conversations are sorted by
the digests of their turns, so that a subtree is a range of them, and cut into
shards.  Each shard writes its part of the trie as balanced parentheses: a node
opens where its first conversation comes and closes after its last one.  The
excess of open over closed parentheses, with its minimum for each block and for
ranges of blocks, finds where a node closes.  That delimits its subtree, in which
the rank of leaf pairs ``()`` counts leaves and cumulative sums give the savings.

A node that goes on in the next shard lies on the spine, the path to the last
conversation of one shard and to the first of the next.  Only such nodes are
merged.  Each shard knows how much of its spines it shares with its neighbours, so
a node counts as opened, or as a leaf, in one shard only, and all figures add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.storage import stored

SHARD_TURNS = 100_000
BLOCK = 64
#: Conversations per row where those that end at a spine node are listed for its digest.
IDS_AT_ONCE = 1_000
DIGEST = 16

_SHARDS = ("shard long, node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
           "n_leaves long, saved_tokens long, ends string")
_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def closing(excess: np.ndarray, opened: np.ndarray) -> np.ndarray:
    """Where each parenthesis at ``opened`` closes: the next place with less excess than before it opened."""
    target = excess[opened] - 1
    blocks = -(-len(excess) // BLOCK)
    size = 1 << (blocks - 1).bit_length()
    padded = np.full(size * BLOCK, len(excess) + 1)
    padded[:len(excess)] = excess
    least = [padded.reshape(size, BLOCK).min(axis=1)]
    while len(least[-1]) > 1:
        least.append(least[-1].reshape(-1, 2).min(axis=1))

    out = np.full(len(opened), -1)

    def scan(who: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Look from ``at`` to the end of its block; returns those not found there."""
        missed = []
        while len(who):
            hit = padded[at] == target[who]
            out[who[hit]] = at[hit]
            who, at = who[~hit], at[~hit] + 1
            ends = at % BLOCK == 0
            missed.append(who[ends])
            who, at = who[~ends], at[~ends]
        return np.concatenate(missed) if missed else who

    edge = (opened + 1) % BLOCK == 0
    far = np.concatenate([np.flatnonzero(edge), scan(np.flatnonzero(~edge), opened[~edge] + 1)])
    # Up the ranges of blocks to the first one that falls low enough, then down to its first such block.
    node, level = opened[far] // BLOCK + 1, np.full(len(far), -1)
    for k, minima in enumerate(least):
        seeking = level < 0
        odd = seeking & ((node & 1 == 1) | (k == len(least) - 1))
        found = odd & (minima[np.minimum(node, len(minima) - 1)] <= target[far])
        level[found] = k
        node = np.where(seeking & ~found, (node + 1) >> 1, node)
    for k in range(len(least) - 2, -1, -1):
        down = level > k
        left = 2 * node
        node = np.where(down, left + (least[k][np.where(down, left, 0)] > target[far]), node)
    scan(far, node * BLOCK)
    return out


def _common(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    n = min(len(a), len(b)) // DIGEST
    x, y = (np.frombuffer(p, np.uint64, 2 * n).reshape(n, 2) for p in (a, b))
    differ = np.flatnonzero((x != y).any(axis=1))
    return int(differ[0]) if len(differ) else n


def _names(path: bytes, upto: int) -> list[bytes]:
    """A name for each node on ``path``, from the root to depth ``upto``."""
    so_far = hashlib.sha256()
    names = [so_far.digest()[:DIGEST]]
    for k in range(upto):
        so_far.update(path[k * DIGEST:(k + 1) * DIGEST])
        names.append(so_far.copy().digest()[:DIGEST])
    return names


def _encoded(shard: int, paths: list[bytes], ids: list[int], sizes: list[list[int]], before: int, after: int) -> pa.RecordBatch:
    """The nodes of one shard.

    Nodes down to depth ``before`` have opened earlier, those on the last path
    down to depth ``after`` go on later; -1 means not even the root does.
    """
    n = len(paths)
    length = np.array([len(p) // DIGEST for p in paths])
    common = np.array([-1, *map(_common, paths[:-1], paths[1:])])
    opens = length - common
    counts = np.zeros(2 * n + 1, np.int64)
    counts[1::2], counts[2:-1:2], counts[-1] = opens, length[:-1] - common[1:], length[-1] + 1
    bits = np.repeat(np.where(np.arange(2 * n + 1) % 2, 1, -1), counts)
    excess = np.cumsum(bits)
    opened = np.flatnonzero(bits == 1)
    closed = closing(excess, opened)

    node, nodes = np.arange(len(opened)), len(opened)
    depth, end = excess[opened] - 1, node + (closed - opened + 1) // 2
    first = np.repeat(np.arange(n), opens)
    behind = np.searchsorted(np.cumsum(counts)[1::2], closed, "right")
    members = behind - first
    smallest = np.minimum.reduceat(np.array([*ids, 0]), np.column_stack([first, behind]).ravel())[::2]
    key = np.sort(depth * nodes + node)
    parent = np.where(depth > 0, key[np.searchsorted(key, (depth - 1) * nodes + node) - 1] % nodes, -1)

    continued = (first == 0) & (depth <= before)
    going_on = (behind == n) & (depth <= after)
    spine = continued | going_on
    offsets = np.cumsum(length) - length
    chars = np.where(depth > 0, np.array([0, *(c for s in sizes for c in s)])[np.where(depth > 0, offsets[first] + depth, 0)], 0)
    within = lambda values: np.diff(np.append(0, np.cumsum(values))[np.column_stack([node, end])])[:, 0]
    leaves = within((closed == opened + 1) & ~going_on)
    saved = within((members - ~continued) * chars)
    children = np.bincount(parent[~continued & (parent >= 0)], minlength=nodes)

    names = dict(zip(np.flatnonzero(first == 0).tolist(), _names(paths[0], before))) if before >= 0 else {}
    if after >= 0:
        on_last = np.flatnonzero(behind == n)
        names |= dict(zip(on_last[np.argsort(depth[on_last])].tolist(), _names(paths[-1], after)))
    names = {k: v for k, v in names.items() if spine[k]}

    ended: dict[int, list[int]] = {}
    for conv_id, at in zip(ids, (np.cumsum(opens) - 1).tolist()):
        ended.setdefault(at, []).append(conv_id)
    columns = [np.full(nodes, shard).tolist(), [names.get(k) for k in range(nodes)], [names.get(k) for k in parent.tolist()],
               smallest.tolist(), depth.tolist(), [None if p < 0 or spine[p] else int(smallest[p]) for p in parent],
               members.tolist(), children.tolist(), leaves.tolist(), saved.tolist(),
               [None if k in names else hashlib.sha256(",".join(map(str, ended.get(k, ()))).encode()).hexdigest() for k in range(nodes)]]
    # Ids that end at a spine node: rows without a depth, in order of their smallest id.
    for k, name in names.items():
        own = ended.get(k, [])
        for i in range(0, len(own), IDS_AT_ONCE):
            row = [shard, name, None, own[i], None, None, None, None, None, None, ",".join(map(str, own[i:i + IDS_AT_ONCE]))]
            for column, value in zip(columns, row):
                column.append(value)
    kinds = {"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [f.split() for f in _SHARDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields)], names=[name for name, _ in fields])


def _shards(turns: int):
    """Cut the sorted conversations of each part into shards of about ``turns`` turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths, ids, sizes, size = [], [], [], 0
        now, shard, before, last = None, 0, -1, -1
        for batch in batches:
            for part, path, conv_id, chars, shared_before, shared_after in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now:
                    if paths:
                        yield _encoded(shard, paths, ids, sizes, before, last)
                    paths, ids, sizes, size = [], [], [], 0
                    now, shard, before, last = part, part << 32, shared_before, shared_after
                elif size >= turns:
                    common = _common(paths[-1], path)
                    yield _encoded(shard, paths, ids, sizes, before, common)
                    paths, ids, sizes, size = [], [], [], 0
                    shard, before = shard + 1, common
                paths.append(path), ids.append(conv_id), sizes.append(chars)
                size += len(chars) + 1
        if paths:
            yield _encoded(shard, paths, ids, sizes, before, last)
    return run


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns each part shares with the one before and the one after; -1 if there is none."""
    for batch in batches:
        part, first, last, earlier, later = (c.to_pylist() for c in batch.columns)
        both = lambda x, y: [-1 if a is None or b is None else _common(a, b) for a, b in zip(x, y)]
        yield pa.RecordBatch.from_pydict({"part": part, "before": both(earlier, first), "after": both(last, later)})


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node over its rows of ids, which follow one another in order."""
    now, digest = None, None
    for batch in batches:
        done = []
        for node, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if node == now:
                digest.update(b",")
            else:
                done += [(now, digest.hexdigest())] if digest else []
                now, digest = node, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends"])


def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``part, path, conv_id, chars`` of each conversation; parts are ranges of paths."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    told = turns.where("conv_id is not null").select("conv_id", F.struct(
        "turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"), F.length(text).cast("long").alias("chars")).alias("t"))
    if conversations is not None:
        told = told.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(None).cast(told.schema["t"].dataType).alias("t")))
    told = told.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")) \
        .select(F.unhex(F.concat_ws("", "t.digest")).alias("path"), "conv_id", F.col("t.chars").alias("chars"))
    return stored(told.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .select(F.spark_partition_id().cast("long").alias("part"), "path", "conv_id", "chars"), "trie_paths")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """A row per distinct opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id`` (the smallest one that begins so), ``depth`` (turns),
    ``parent_conv_id`` (null for the root, the empty opening), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in the subtree, itself
    included), ``saved_tokens`` (characters that are stored once instead of once per
    conversation, over the subtree) and ``ends_sha256`` (digest of the ids of the
    conversations that end here, in order and joined by commas).

    Turns are ordered by ``turn``, null first; equal ones, repeated rows among
    them, by what they say, and each counts.  Null roles and texts count as empty.
    Rows without a conversation are left out.  ``conversations`` names those that may
    have no turns; they end at the root.  Without any conversation there is no node.
    The digests of one conversation's turns, 24 bytes each, meet in one task.
    """
    paths = _sorted_paths(turns, conversations)
    # One row per part, so a single task can link them.
    by_part = Window.orderBy("part")
    edges = paths.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last")) \
        .select("part", "first", "last", F.lag("last").over(by_part).alias("earlier"), F.lead("first").over(by_part).alias("later")) \
        .mapInArrow(_edges, "part long, before long, after long")
    found = stored(paths.join(F.broadcast(edges), "part").select("part", "path", "conv_id", "chars", "before", "after")
                   .repartition("part").sortWithinPartitions("part", "path", "conv_id").mapInArrow(_shards(shard_turns), _SHARDS), "trie_shards")

    pieces = found.where("node is not null and depth is null").select("node", "conv_id", "ends").repartition("node") \
        .sortWithinPartitions("node", "conv_id").select("node", "ends").mapInArrow(_digests, "node binary, ends string")
    spine = found.where("node is not null and depth is not null")
    merged = stored(spine.groupBy("node").agg(
        F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))), "trie_spine")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    shared = merged.join(above, "parent", "left").join(pieces, "node", "left") \
        .withColumn("ends_sha256", F.coalesce("ends", F.sha2(F.lit(""), 256)))
    # A spine node may have very many children, so they look it up within their shard.
    tops = spine.select("shard", "node").join(merged.select("node", "conv_id"), "node") \
        .select("shard", F.col("node").alias("parent"), F.col("conv_id").alias("top"))
    inner = found.where("node is null").withColumnRenamed("ends", "ends_sha256")
    below = inner.where("parent is not null").drop("parent_conv_id").join(tops, ["shard", "parent"]).withColumnRenamed("top", "parent_conv_id")
    return inner.where("parent is null").select(*_COLUMNS).unionByName(below.select(*_COLUMNS)).unionByName(shared.select(*_COLUMNS))
