"""Mix sources to target weights with balanced sampling (the cube method).

A source's target over its size is how often its documents appear on average.
The whole part of that number is taken as it is; the fraction becomes every
document's chance of one more copy.  Drawing those copies independently would
miss the target by chance.  The cube method instead moves the chances through
directions that keep both the expected words and the expected documents
unchanged, until every chance but two has become 0 or 1.

Documents are dealt to chunks of bounded size, the few that stay open in each
chunk form new chunks, and only the last two per source are drawn freely.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
DOCS_PER_CHUNK = 1024
SEPARATORS = " \t\n\x0b\f\r"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    spaced = F.translate(text, SEPARATORS, " " * len(SEPARATORS))
    return F.coalesce(F.size(F.array_remove(F.split(spaced, " "), "")), F.lit(0)).cast("long")


def targets(sizes: DataFrame) -> DataFrame:
    """Words to take per source, from ``(source, source_size)`` with one row per source.

    Sources in code-point order (null last) weigh 5, 2, 1, repeating, and share
    the total size.  A source gives at most ``MAX_COPIES`` times its size; what
    it can't give is shared among the others by weight.  Sources reach their
    limit in the order of limit over weight, so one sorted pass finds the
    share per weight that is left for those below their limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    weighed = sizes.withColumn("weight", F.element_at(
        weights, ((F.row_number().over(by_name) - 1) % len(WEIGHTS) + 1).cast("int"))) \
        .withColumn("most", (MAX_COPIES * F.col("source_size")).cast("double"))
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.partitionBy()
    share = (F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) \
        / F.sum("weight").over(after)
    return weighed.withColumn("share", share) \
        .withColumn("share", F.max(F.when(F.col("share") * F.col("weight") <= F.col("most"), F.col("share")))
                    .over(everywhere)) \
        .select("source", "source_size",
                F.least("most", F.coalesce(F.col("share") * F.col("weight"), F.col("most"))).alias("target"))


def _direction(size_a: float, size_b: float, size_c: float) -> tuple[float, float, float]:
    """Changes of three chances that keep expected words and documents as they are."""
    return size_b - size_c, size_c - size_a, size_a - size_b


def flight(chance: np.ndarray, size: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move ``chance`` to 0 or 1 for all but at most two documents, in place.

    Expected words and the expected number of documents stay as they were.
    """
    draws = random.random(len(chance) + 1)
    held: list[int] = []
    for i in np.flatnonzero((chance > 0) & (chance < 1)):
        held.append(int(i))
        if len(held) < 3:
            continue
        step = _direction(*(float(size[j]) for j in held))
        if step == (0.0, 0.0, 0.0):
            step = (1.0, -1.0, 0.0)
        values = [float(chance[j]) for j in held]
        up = min((1 - v) / s if s > 0 else -v / s for v, s in zip(values, step) if s)
        down = min(v / s if s > 0 else (v - 1) / s for v, s in zip(values, step) if s)
        move = up if draws[i] * (up + down) < down else -down
        for j, v, s in zip(held, values, step):
            v += move * s
            chance[j] = 0.0 if v < 1e-9 else 1.0 if v > 1 - 1e-9 else v
        held = [j for j in held if 0 < chance[j] < 1]
    return chance


def _seed(*parts) -> int:
    return int.from_bytes(hashlib.blake2b(repr(parts).encode(), digest_size=8).digest(), "little")


def _settle(last: bool):
    """Run the flight over one chunk; in the last chunk also draw what stays open."""
    def run(key: tuple, part: pa.Table) -> pa.Table:
        part = part.sort_by([("doc_id", "ascending"), ("size", "ascending"), ("copy", "ascending")])
        random = np.random.default_rng(_seed(*(x.as_py() for x in key)))
        at = part.column_names.index("chance")
        chance = flight(part["chance"].to_numpy().copy(), part["size"].to_numpy().astype(float), random)
        if last:
            open_ = (chance > 0) & (chance < 1)
            chance[open_] = random.random(open_.sum()) < chance[open_]
        return part.set_column(at, "chance", pa.array(chance))
    return run


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """How often the mix takes each document: one row per input row.

    Returns ``doc_id, size, source_size, target, taken, copies, source``: the
    document's words, its source's words, its source's target, the words that
    the mix takes of the document with repeats, and how often it appears.
    Documents without words are never repeated and appear once, as they weigh
    nothing.  Null is a source of its own.  Repeated rows are documents of
    their own.  The same input gives the same mix.  Other columns are ignored.
    """
    sized = stored(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                               word_count(F.col(text_col)).alias("size")), "mix_sizes")
    aims = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    aimed = sized.alias("d").join(aims.alias("t"),
                                  F.col("d.source").eqNullSafe(F.col("t.source"))) \
        .select("d.doc_id", "d.source", "d.size", "source_size", "target") \
        .withColumn("ratio", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)) \
        .withColumn("whole", F.when(F.col("size") == 0, 1).otherwise(F.floor("ratio")).cast("long")) \
        .withColumn("chance", F.when(F.col("size") == 0, 0.0).otherwise(F.col("ratio") - F.col("whole")))
    by_row = Window.partitionBy("source", "doc_id", "size").orderBy(F.lit(0))
    level = aimed.withColumn("copy", F.row_number().over(by_row))
    schema = level.withColumn("chunk", F.lit(0).cast("long")).schema
    largest = aimed.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    settled = None
    while True:
        chunks = -(-largest // DOCS_PER_CHUNK)
        at = F.pmod(F.xxhash64("doc_id", "size", "copy", F.lit(largest)), F.lit(max(1, chunks)))
        level = stored(level.withColumn("chunk", at).groupBy("source", "chunk")
                       .applyInArrow(_settle(chunks <= 1), schema), "mix_level")
        whole = F.col("chance").isin(0.0, 1.0)
        settled = level.where(whole) if settled is None else settled.unionByName(level.where(whole))
        if chunks <= 1:
            break
        level = level.where(~whole).drop("chunk")
        largest = 2 * chunks
    copies = F.col("whole") + F.col("chance").cast("long")
    return settled.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"),
                          copies.alias("copies"), "source")
