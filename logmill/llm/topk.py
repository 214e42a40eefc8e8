"""Exact nearest-neighbour search by distributed histogram selection.

Every query is scored against every vector.  Instead of sorting the scores,
each task counts them in a histogram per query; the summed histograms tell in
which bin a query's k-th best score lies, and the next pass splits only that
bin.  Once few scores lie at or above the bin, one last pass returns them and
ties go to the smaller id.  A task holds one batch of vectors, one block of
queries and their histograms; no score list is ever gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.storage import stored

QUERIES_PER_BLOCK = 1024
BINS = 256
SCALE = 1024.0
RESULT = "query_id long, vec_id long, score long"


def usable_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a vector of finite numbers, as ``id`` and ``vector``."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")) \
        .where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)


def _by_length(ids: np.ndarray, vectors: pa.ListArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Integer vectors by their length: ``{length: (ids, matrix)}``."""
    offsets = vectors.offsets.to_numpy()
    flat = np.floor(SCALE * vectors.values.to_numpy(zero_copy_only=False))
    lengths = np.diff(offsets)
    return {int(n): (ids[lengths == n],
                     flat[(offsets[:-1][lengths == n, None] + np.arange(n)).astype(np.int64)])
            for n in np.unique(lengths)}


def _scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of every row and query, exact as long as they fit a long."""
    most = max(1, queries.shape[1]) * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0)
    if most < 2 ** 53:
        return (rows @ queries.T).astype(np.int64)
    return rows.astype(np.int64) @ queries.T.astype(np.int64)


def _scored(batches: Iterator[pa.RecordBatch], block: dict) -> Iterator[tuple]:
    """(positions of the queries, their ids, row ids, score matrix) for each batch and length."""
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            part = batch.slice(start, 4096)
            ids = part.column(0).to_numpy()
            vectors = pa.concat_arrays([part.column(1)])
            for length, (row_ids, rows) in _by_length(ids, vectors).items():
                if length in block:
                    at, query_ids, queries = block[length]
                    yield at, query_ids, row_ids, _scores(queries, rows)


def _ranges(block: dict):
    """Per task and query: the least and greatest score and the number of scores."""
    def run(batches):
        n = sum(len(x[0]) for x in block.values())
        least, most = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
        count = np.zeros(n, np.int64)
        for at, query_ids, row_ids, scores in _scored(batches, block):
            other = row_ids[:, None] != query_ids[None, :]
            least[at] = np.minimum(least[at], np.where(other, scores, least[at]).min(axis=0))
            most[at] = np.maximum(most[at], np.where(other, scores, most[at]).max(axis=0))
            count[at] += other.sum(axis=0)
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(x[seen]) for x in (np.arange(n), least, most, count)],
                                         names=["q", "low", "high", "n"])
    return run


def _histograms(block: dict, low: np.ndarray, high: np.ndarray, width: np.ndarray):
    """Per task and query: how many scores from ``low`` to ``high`` fall into each of the bins.

    The last bins can reach past ``high``; scores there were counted before.
    """
    def run(batches):
        counts = np.zeros(len(low) * BINS, np.int64)
        for at, query_ids, row_ids, scores in _scored(batches, block):
            bins = (scores - low[at]) // width[at]
            inside = (scores >= low[at]) & (scores <= high[at]) & (row_ids[:, None] != query_ids[None, :])
            counts += np.bincount((at[None, :] * BINS + bins)[inside], minlength=len(counts))
        full = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (full // BINS, full % BINS, counts[full])],
                                         names=["q", "bin", "n"])
    return run


def _best_in_task(block: dict, floor: np.ndarray, k: int):
    """Per task and query: its k best rows among those that score ``floor`` or more."""
    def best(q, ids, rows, scores):
        order = np.lexsort((rows, -scores, q))
        q = q[order]
        first = np.searchsorted(q, q)
        keep = order[np.arange(len(q)) - first < k]
        return [ids[keep], rows[keep], scores[keep]], keep

    def run(batches):
        empty = np.zeros(0, np.int64)
        held, held_q = [empty, empty, empty], empty
        for at, query_ids, row_ids, scores in _scored(batches, block):
            r, c = np.nonzero((scores >= floor[at]) & (row_ids[:, None] != query_ids[None, :]))
            found = (query_ids[c], row_ids[r], scores[r, c])
            q = np.concatenate([held_q, at[c]])
            held, keep = best(q, *(np.concatenate(x) for x in zip(held, found)))
            held_q = q[keep]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], names=["query_id", "vec_id", "score"])
    return run


def _select(rows: DataFrame, block: dict, n: int, k: int) -> DataFrame:
    """The k best rows of one block of queries."""
    low, high, need = np.zeros(n, np.int64), np.full(n, -1, np.int64), np.zeros(n, np.int64)
    ranges = rows.mapInArrow(_ranges(block), "q long, low long, high long, n long").groupBy("q") \
        .agg(F.min("low"), F.max("high"), F.sum("n"))
    for q, least, most, count in ranges.collect():
        low[q], high[q], need[q] = least, most, min(k, count)
    open_ = np.flatnonzero(high > low)
    while len(open_):
        width = np.maximum(1, -((low - high - 1) // BINS))
        counts = rows.mapInArrow(_histograms(block, low, high, width), "q long, bin long, n long") \
            .groupBy("q", "bin").agg(F.sum("n").alias("n"))
        above = F.sum("n").over(Window.partitionBy("q").orderBy(F.desc("bin")))
        wanted = F.element_at(F.lit([int(x) for x in need]), (F.col("q") + 1).cast("int"))
        found = counts.withColumn("upto", above) \
            .where((F.col("upto") >= wanted) & (F.col("upto") - F.col("n") < wanted)).collect()
        again = []
        for q, at, count, upto in found:
            if high[q] <= low[q]:
                continue
            high[q] = min(high[q], low[q] + (at + 1) * width[q] - 1)
            low[q] += at * width[q]
            need[q] -= upto - count
            if high[q] > low[q] and count > 4 * k:
                again.append(q)
            else:
                high[q] = low[q]
        open_ = np.array(again, np.int64)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(_best_in_task(block, low, k), RESULT) \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id",
                vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest-scoring rows of ``vectors`` for each row of ``queries``.

    Components count as ``floor(1024 * x)`` and the score is their integer
    inner product.  Vectors that are null or hold null or non-finite numbers
    take no part, vectors of another length than the query's are no
    candidates, and neither is a row with the query's own id.  Equal scores go
    to the smaller id; a query with fewer than ``k`` candidates gets them all,
    and without queries the result is empty.  Other columns are ignored.

    Queries are read in blocks of ``QUERIES_PER_BLOCK``, the bound of what is
    sent to every task; each block's result is written to shared storage.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"]).toLocalIterator()
    done = None
    while part := list(islice(asked, QUERIES_PER_BLOCK)):
        ids = np.array([r[0] for r in part], np.int64)
        block, start = {}, 0
        for length, (query_ids, matrix) in _by_length(ids, pa.array([r[1] for r in part],
                                                                   pa.list_(pa.float64()))).items():
            block[length] = (np.arange(start, start + len(query_ids)), query_ids, matrix)
            start += len(query_ids)
        found = stored(_select(rows, block, len(ids), k), "top_k")
        done = found if done is None else done.unionByName(found)
    if done is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return done
