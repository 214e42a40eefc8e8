"""Near-duplicate groups by a chosen-path similarity join.

Documents are sets of word shingles.  Each of ``TREES`` independent trees sends
a document to the node of its minwise token; similar sets share tokens and so
meet in a node.  Nodes with few documents are compared exhaustively, nodes with
many branch again by further minwise tokens.  Documents with equal sets are one
member.

Only a sketch of each set travels through the nodes: ``SKETCH`` bytes that agree as
often as the sets overlap, and a few minwise tokens to branch by.  Members whose
sketches agree in half of the bytes and whose sizes allow a link are compared on
their full sets.  Two sets at a similarity of 0.8 fail this with probability
0.00004, so texts move only for documents that have a likely partner, once for
all nodes that find the same group.

A passage that many documents share would lead all of them to the same next
node again.  So a node branches by the tokens that are not common in it.  Members
with few such tokens stay together in a child of their own.  Of two linked
sets, either both do, or their other tokens overlap by 0.44 or more, and one of
four branches brings them together with probability 0.9.

Large nodes are looked through in blocks.  If most members of the blocks are alike,
as in a group of near copies, the node doesn't branch.  Its members that are still
apart from the largest component after all comparisons are then compared with all
others, once for all nodes that hold this component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.components import components
from logmill.llm.storage import stored

TREES = 8
BRANCHES = 4
BRANCHINGS = 2
NODE_MEMBERS = 256
PERCENT = 80
#: Common tokens of a node are those that at least so many percent of its members have.
COMMON_PERCENT = 25
#: Members with at most so many percent of tokens that aren't common stay together; those with at least so many branch.
STAY_PERCENT, BRANCH_PERCENT = 50, 10
SKETCH = 32
#: Minwise tokens to branch by: the least ones in each of several orders.
ORDERS, TOKENS = 8, 4
#: Stands for the missing tokens of sets with fewer than ``TOKENS`` shingles.
NO_TOKEN = 2 ** 32 - 1
#: Sets in more than one of so many documents are few enough to broadcast.
HOT_SHARE = 1000
HASHES_AT_ONCE = 10_000
MAX_CACHED_WORDS = 500_000

_U = np.uint64
_FLIP, _TIMES = np.random.default_rng(13).integers(1, 2 ** 63, (2, SKETCH + ORDERS, 1), dtype=np.uint64) * _U(2) + _U(1)
_ODD = np.random.default_rng(11).integers(1, 2 ** 63, 64, dtype=np.uint64) * _U(2) + _U(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(31))) * _U(0x9E3779B97F4A7C15)
    return (x ^ (x >> _U(29))) * _U(0xBF58476D1CE4E5B9)


class _Hashes(dict):
    """64-bit hash of each word seen; starts anew when it gets large."""
    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = _Hashes()


def shingles(text: bytes | None, n: int) -> np.ndarray:
    """Sorted hashes of a text's distinct ``n``-word shingles.

    A-Z count as lower case and ASCII white space parts words, which is what
    ``bytes.lower`` and ``bytes.split`` do.  Fewer words than ``n`` are one
    shingle; no words, none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))
    n = min(n, len(words))
    total = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        total += hashes[k:len(words) - n + 1 + k] * _ODD[k]
    return np.unique(_mix(total))


def _child(hashes: np.ndarray, *path: int) -> int:
    """The node that a set's minwise token leads to; each path orders the tokens in its own way."""
    order = xxhash.xxh3_64_intdigest(np.array(path, np.uint64).tobytes())
    token = int(((hashes ^ _U(order >> 7)) * _U(order | 1)).min())
    return xxhash.xxh3_64_intdigest(np.array([*path, token], np.uint64).tobytes()) - 2 ** 63


def sketch(hashes: np.ndarray) -> tuple[bytes, bytes]:
    """``SKETCH`` bytes that two sets share as often as they overlap, and the least tokens in each of ``ORDERS`` orders."""
    least = np.full((SKETCH + ORDERS, TOKENS), 2 ** 64 - 1, np.uint64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        placed = (hashes[i:i + HASHES_AT_ONCE] ^ _FLIP) * _TIMES
        least[:SKETCH, 0] = np.minimum(least[:SKETCH, 0], placed[:SKETCH].min(axis=1))
        both = np.concatenate([least[SKETCH:], placed[SKETCH:]], axis=1)
        least[SKETCH:] = np.sort(np.partition(both, TOKENS - 1, axis=1)[:, :TOKENS], axis=1)
    return least[:SKETCH, 0].astype(np.uint8).tobytes(), least[SKETCH:].astype(np.uint32).tobytes()


def _sketches(n: int):
    """Per document: size and digest of its set, its node in each tree, and its sketch and tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                hashes = shingles(text.as_buffer().to_pybytes() if text.is_valid else None, n)
                rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), [_child(hashes, k) for k in range(TREES)], *sketch(hashes))
                            if len(hashes) else (0, None, [], None, None))
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, kinds))],
                                             names=["doc_id", "n_shingles", "digest", "nodes", "sketch", "tokens"])
    return run


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens that ``COMMON_PERCENT`` of the members in a node's block have; a block's rows follow one another."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (node, _), members in groupby(rows, key=itemgetter(0, 1)):
        sets = [tokens for _, _, tokens in members]
        values, count = np.unique(np.frombuffer(b"".join(sets), np.uint32), return_counts=True)
        often = [v.tobytes() for v in values[(100 * count >= COMMON_PERCENT * len(sets)) & (values != NO_TOKEN)]]
        yield pa.RecordBatch.from_arrays([pa.array([node] * len(often), pa.int64()), pa.array(often, pa.binary())], names=["node", "token"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many of a batch's members have each of the tokens that may be common in their node."""
    for batch in batches:
        found = []
        for (node, size, among), members in groupby(zip(*(c.to_pylist() for c in batch.columns)), key=itemgetter(0, 1, 2)):
            values, count = np.unique(np.frombuffer(b"".join(tokens for *_, tokens in members), np.uint32), return_counts=True)
            asked = np.isin(values, np.frombuffer(bytes.fromhex(among), np.uint32))
            found += [(node, size, v.tobytes(), n) for v, n in zip(values[asked], count[asked].tolist())]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], t) for k, t in enumerate(kinds)],
                                         names=["node", "members", "token", "count"])


def _branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send the members of large nodes to the nodes of their next tokens."""
    for batch in batches:
        nodes, ids = [], []
        for node, i, packed, common in zip(*(c.to_pylist() for c in batch.columns)):
            tokens = np.frombuffer(packed, np.uint32).reshape(ORDERS, TOKENS)
            own = ~np.isin(tokens, np.frombuffer(common or b"", np.uint32))
            to = []
            if 100 * own.mean() >= BRANCH_PERCENT:
                for order in ((node + k) % ORDERS for k in range(BRANCHES)):
                    if own[order].any():
                        token = int(tokens[order, own[order].argmax()])
                        to.append(xxhash.xxh3_64_intdigest(np.array([node, order, token], np.int64).tobytes()) - 2 ** 63)
            if 100 * own.mean() <= STAY_PERCENT:
                to.append(xxhash.xxh3_64_intdigest(np.array([node], np.int64).tobytes()) - 2 ** 63)
            nodes += to
            ids += [i] * len(to)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(ids, pa.int64())], names=["node", "id"])


def alike(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The group of each member, as the position of one in it: members join those that they may be linked with."""
    agree = np.zeros((len(sizes), len(sizes)), np.uint8)
    for column in sketches.T:
        agree += column[:, None] == column
    fit = 100 * np.minimum(sizes[:, None], sizes) >= PERCENT * np.maximum(sizes[:, None], sizes)
    near = (2 * agree >= SKETCH) & fit
    group = np.arange(len(sizes))
    while True:
        least = np.where(near, group, len(group)).min(axis=1, initial=len(group))
        if (least == group).all():
            return group
        group = least


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of likely partners in each block of a node; a block's rows follow one another."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (node, block), members in groupby(rows, key=itemgetter(0, 1)):
        _, _, ids, sizes, sketches = zip(*members)
        if len(ids) > 1:
            group = alike(np.frombuffer(b"".join(sketches), np.uint8).reshape(-1, SKETCH), np.array(sizes))
            of = np.flatnonzero(np.bincount(group)[group] > 1)
            if len(of):
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (
                    np.full(len(of), node), np.full(len(of), block), group[of], np.array(ids)[of])], names=["node", "block", "part", "id"])


def link(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """The component of each set, as the position of one of its members.

    A member is compared with all others at once.  Not every member needs
    that: if two sets are linked, and one of them is linked to a compared set,
    then the other overlaps that set by at least ``2 * percent - 100``.  So only
    members that come so near to a set of another component are compared too.
    """
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    values, inverse, count = np.unique(flat, return_inverse=True, return_counts=True)
    shared = count[inverse] > 1
    # Without enough shared shingles a set can't be linked; shingles of one set alone never count.
    able = 100 * np.bincount(owner[shared], minlength=len(sets)) >= percent * sizes
    use = shared & able[owner]
    flat, owner = inverse[use], owner[use]
    starts = np.searchsorted(owner, np.arange(len(sets) + 1))
    root = np.arange(len(sets))
    present = np.zeros(len(values), bool)
    compared, near = np.zeros(len(sets), bool), np.zeros((len(sets), len(sets)), bool)
    linked = ~able

    def compare(i: int) -> None:
        nonlocal root
        own = flat[starts[i]:starts[i + 1]]
        present[own] = True
        both = np.bincount(owner[present[flat]], minlength=len(sets))
        present[own] = False
        either = sizes + sizes[i] - both
        to = (100 * both >= percent * either) & able
        root[np.isin(root, root[to])] = root[i]
        linked[to] = compared[i] = True
        near[i] = (100 * both >= (2 * percent - 100) * either) & able

    for i in range(len(sets)):
        if not linked[i]:
            compare(i)
    while True:
        apart = (near[compared] & (root[compared][:, None] != root)).any(axis=0) & ~compared
        if not apart.any():
            return root
        compare(int(apart.argmax()))


def _compare(n: int):
    """Links within each node; a node's rows follow one another."""
    def links(members: dict[int, bytes]) -> list[tuple[int, int]]:
        ids = list(members)
        if len(ids) < 2:
            return []
        least: dict[int, int] = {}
        root = link([shingles(zstandard.decompress(text), n) for text in members.values()]).tolist()
        for i, r in zip(ids, root):
            least[r] = min(i, least.get(r, i))
        return [(i, least[r]) for i, r in zip(ids, root) if i != least[r]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, members, found = None, {}, []
        for batch in batches:
            for node, i, text in zip(*(c.to_pylist() for c in batch.columns)):
                if node != now:
                    found += links(members)
                    now, members = node, {}
                members[i] = text
            yield _pairs(found)
            found = []
        yield _pairs(found + links(members))
    return run


def _pairs(found: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _live(entries: DataFrame) -> DataFrame:
    """``node, id, members`` of nodes with company, once for nodes with equal members."""
    nodes = entries.groupBy("node").agg(F.count("*").alias("members"), F.bit_xor(F.xxhash64("id")).alias("who")) \
        .where("members > 1").groupBy("members", "who").agg(F.min("node").alias("node"))
    return stored(entries.join(nodes.select("node", "members"), "node"), "near_dup_nodes")


def _likely_groups(tasks: DataFrame, signs: DataFrame) -> DataFrame:
    """``node, block, part, id`` of members with a likely partner in their block of ``tasks`` (``node, block, id``)."""
    rows = tasks.join(signs, "id").select("node", "block", "id", "size", "sketch")
    return stored(rows.repartition("node", "block").sortWithinPartitions("node", "block")
                  .mapInArrow(_likely, "node long, block long, part long, id long"), "near_dup_likely")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([pack.compress(t or b"") for t in batch.column(1).to_pylist()], pa.binary())],
                                         names=["id", "text"])


def _linked(groups: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """Compare the full sets of each of ``groups``."""
    tasks = _live(groups.select(F.xxhash64("node", "block", "part").alias("node"), "id"))
    texts = docs.join(tasks.select(F.col("id").alias("doc_id")), "doc_id", "left_semi") \
        .select(F.col("doc_id").alias("id"), F.col("text").cast("binary").alias("text")).mapInArrow(_packed, "id long, text binary")
    rows = tasks.join(texts, "id").select("node", "id", "text")
    return stored(rows.repartition("node").sortWithinPartitions("node").mapInArrow(_compare(n), "a long, b long"),
                  "near_dup_links")


def _block(what: str, of: str):
    """A member's block, of at most about ``NODE_MEMBERS`` among ``of`` members."""
    return F.pmod(F.xxhash64("id", "node", F.lit(what)), F.ceil(F.col(of) / NODE_MEMBERS)).cast("int")


def _parted(large: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of large nodes with several components: their ``root``, the node's largest one and the ``others``."""
    labelled = large.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    main = labelled.groupBy("node", "members", "root").count().groupBy("node", "members") \
        .agg(F.max(F.struct("count", "root")).alias("main")) \
        .select("node", F.col("main.root").alias("most"), (F.col("members") - F.col("main.count")).alias("others"))
    return stored(labelled.join(main.where("others > 0"), "node"), "near_dup_parted")


def _apart(parted: DataFrame) -> DataFrame:
    """Tasks that compare members outside a node's largest component with all members.

    Most trees gather the same group of near copies, so nodes with the same
    largest component count as one.
    """
    merged = stored(parted.select(F.col("most").alias("node"), "id", "root", "most").distinct(), "near_dup_merged")
    sizes = merged.groupBy("node").agg(F.count("*").alias("members"), F.count_if(F.col("root") != F.col("most")).alias("others"))
    rows = merged.join(sizes, "node").withColumn("i", _block("all", "members")).withColumn("j", _block("others", "others"))
    upto = lambda of: F.sequence(F.lit(0), (F.ceil(F.col(of) / NODE_MEMBERS) - 1).cast("int"))
    every = rows.select("node", "id", "i", F.explode(upto("others")).alias("j"))
    others = rows.where("root != most").select("node", "id", F.explode(upto("members")).alias("i"), "j")
    return every.unionByName(others).select("node", F.xxhash64("i", "j").alias("block"), "id").distinct()


def _common(rows: DataFrame) -> DataFrame:
    """``node, common``: the tokens that ``COMMON_PERCENT`` of all ``members`` of a node have, one after another.

    Such a token is as common in one of the node's blocks at least.  So only
    tokens that are common in some block are counted in all of them, and the many
    tokens that few members have never leave their block.
    """
    some = rows.select("node", "block", "tokens").mapInArrow(_frequent, "node long, token binary") \
        .groupBy("node").agg(F.array_join(F.collect_set(F.hex("token")), "").alias("among"))
    return rows.join(stored(some, "near_dup_frequent"), "node").select("node", "members", "among", "tokens") \
        .mapInArrow(_counted, "node long, members long, token binary, count long") \
        .groupBy("node", "members", "token").agg(F.sum("count").alias("count")) \
        .where(100 * F.col("count") >= COMMON_PERCENT * F.col("members")) \
        .groupBy("node").agg(F.listagg("token").alias("common"))


def _branched(loose: DataFrame, signs: DataFrame) -> DataFrame:
    """``node, id`` of the next level for the members of nodes to branch."""
    rows = stored(loose.join(signs.select("id", "tokens"), "id").withColumn("block", _block("all", "members"))
                  .repartition("node", "block").sortWithinPartitions("node", "block"), "near_dup_loose")
    return rows.join(stored(_common(rows), "near_dup_common"), "node", "left").select("node", "id", "tokens", "common") \
        .mapInArrow(_branch, "node long, id long").distinct()


def _with_first(known: DataFrame) -> DataFrame:
    """Add ``first``, the smallest id with the same set.

    Sets in more than one of ``HOT_SHARE`` documents are looked up by broadcast,
    so that their documents stay where they are.
    """
    same = stored(known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "near_dup_same")
    hot = F.col("n") * HOT_SHARE > known.count()
    rows = known.join(F.broadcast(same.where(hot).select("digest", F.col("first").alias("hot_first"))), "digest", "left") \
        .withColumn("key", F.when(F.col("hot_first").isNull(), F.col("digest")).otherwise(F.col("doc_id").cast("string").cast("binary")))
    return rows.join(same.where(~hot).select(F.col("digest").alias("key"), "first"), "key", "left") \
        .withColumn("first", F.coalesce("hot_first", "first", "doc_id")).drop("key", "hot_first")


def grouped(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their shingle sets overlap by 80 % or more of their
    union; ``component_id`` is the smallest id that links lead to, and the
    document with that id is ``kept``.  Null and empty texts are linked with
    nothing.  Ids are whole numbers that name a document: rows with the same
    one are the same document.  Rows without an id are linked with nothing and
    not kept.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sets = stored(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        _sketches(shingle_words), "doc_id long, n_shingles long, digest binary, nodes array<long>, sketch binary, tokens binary"), "near_dup_sets")
    copies = stored(_with_first(sets.where("doc_id is not null and digest is not null")).drop("digest"), "near_dup_copies")
    members = copies.where("doc_id = first").dropDuplicates(["doc_id"])
    signs = members.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch", "tokens")

    level = _live(members.select(F.explode("nodes").alias("node"), F.col("doc_id").alias("id")).distinct())
    groups = crowded = None
    for depth in range(BRANCHINGS + 1):
        # A node with few members is one block.
        found = _likely_groups(level.select("node", _block("all", "members").cast("long").alias("block"), "id"), signs)
        groups = found if groups is None else groups.unionByName(found)
        large = level.where(F.col("members") > NODE_MEMBERS)
        if large.isEmpty():
            break
        together = found.groupBy("node", "block", "part").count().groupBy("node", "block").agg(F.max("count").alias("most")) \
            .groupBy("node").agg(F.sum("most").alias("together"))
        full = F.lit(True) if depth == BRANCHINGS else 2 * F.coalesce("together", F.lit(0)) >= F.col("members")
        judged = stored(large.join(together, "node", "left").withColumn("crowded", full), "near_dup_large")
        crowded = judged.where("crowded") if crowded is None else crowded.unionByName(judged.where("crowded"))
        loose = judged.where("not crowded").select("node", "id", "members")
        if loose.isEmpty():
            break
        level = _live(_branched(loose, signs))

    links = _linked(groups, docs, shingle_words)
    roots = components(links)
    if crowded is not None and not crowded.isEmpty():
        parted = _parted(crowded.select("node", "id", "members"), roots)
        if not parted.isEmpty():
            links = links.unionByName(_linked(_likely_groups(_apart(parted), signs), docs, shingle_words))
            roots = components(links)

    # Copies follow their first document; roots are the smallest ids of their components.
    ids = copies.select("doc_id", "first").distinct().join(roots.withColumnRenamed("id", "first"), "first", "left") \
        .select("doc_id", F.coalesce("root", "first").alias("component_id"))
    return sets.select("doc_id", "n_shingles").join(ids, "doc_id", "left") \
        .withColumn("component_id", F.coalesce("component_id", "doc_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
