"""User callbacks: map, flat-map, keyed fold and external programs.

These are the ways user code enters a job.  Functions run on executors over
Arrow batches (``pandas_udf`` / ``mapInPandas``), never on the driver.  The
keyed fold combines inside each partition first, so a key holding a third of
all rows reaches the shuffle as one partial value per partition.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def map_records(df: DataFrame, col: str, fn: Callable, return_type: str,
                name: str) -> DataFrame:
    """Add column ``name`` = ``fn(value)`` of column ``col`` (one-to-one)."""

    @F.pandas_udf(return_type)
    def _apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else fn(v))

    return df.withColumn(name, _apply(F.col(col)))


def flat_map_records(df: DataFrame, fn: Callable[[dict], Iterable[dict]],
                     schema: StructType | str, chunk_rows: int = 50_000) -> DataFrame:
    """Rows ``fn(row)`` for each input row; ``fn`` may emit any number of rows.

    Output leaves in chunks of at most ``chunk_rows`` rows, so a line that
    emits many rows never holds a whole batch's output in memory.
    """
    spark_schema = schema
    if isinstance(schema, str):
        spark_schema = StructType.fromDDL(schema)
    names = [f.name for f in spark_schema.fields]

    def _apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[dict] = []
        for pdf in batches:
            for rec in pdf.to_dict("records"):
                for row in fn(rec):
                    out.append(row)
                    if len(out) >= chunk_rows:
                        yield pd.DataFrame(out, columns=names)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(_apply, spark_schema)


def reduce_by_key(df: DataFrame, key: str, value: str, fn: Callable, value_type: str,
                  held_keys: int = 100_000) -> DataFrame:
    """Fold each key's values with an associative ``fn``, combining early.

    Step 1 folds within each partition (the combiner), step 2 shuffles the
    partials and folds those of each key (the reducer).  The combiner passes its
    partials on whenever it holds ``held_keys`` keys, so memory stays bounded.
    """
    schema = f"{key} string, {value} {value_type}"

    def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict = {}
        for pdf in batches:
            for k, v in zip(pdf[key], pdf[value]):
                acc[k] = fn(acc[k], v) if k in acc else v
            if len(acc) >= held_keys:
                yield pd.DataFrame({key: list(acc.keys()), value: list(acc.values())})
                acc = {}
        if acc:
            yield pd.DataFrame({key: list(acc.keys()), value: list(acc.values())})

    def _reduce(pdf: pd.DataFrame) -> pd.DataFrame:
        folded = functools.reduce(fn, pdf[value].tolist())
        return pd.DataFrame({key: [pdf[key].iloc[0]], value: [folded]})

    partials = df.select(F.col(key).cast("string"), value).mapInPandas(_combine, schema)
    return partials.groupBy(key).applyInPandas(_reduce, schema)


def pipe_map_reduce(lines: DataFrame, mapper: list[str], reducer: list[str],
                    value: str = "value", partitions: int | None = None,
                    env: dict[str, str] | None = None,
                    combiner: list[str] | None = None) -> DataFrame:
    """Run external mapper and reducer programs over stdin/stdout.

    The mapper gets one input line per record and writes ``key<TAB>value``
    lines.  Its output is hash-partitioned by key and sorted within each
    partition, so every reducer process sees each key's lines together and
    in key order, then writes ``key<TAB>result`` lines.  An optional
    ``combiner`` program (often the reducer itself) runs first on each
    mapper partition's sorted output, so a key that holds a large share of
    all records reaches the shuffle as one line per partition.  The programs
    must exist on every executor, unless the command carries their text (as with
    ``python -c``); ``env`` defaults to the caller's PATH.  A
    program that ends with an error fails the job.
    """
    import os
    import shlex

    env = env if env is not None else {"PATH": os.environ.get("PATH", "")}

    def to_pairs(rdd):
        return rdd.map(lambda s: tuple(s.split("\t", 1)) if "\t" in s else (s, "")) \
            .toDF("key string, value string")

    mapped = lines.select(value).rdd.map(lambda r: r[0]).pipe(shlex.join(mapper), env=env, checkCode=True)
    pairs = to_pairs(mapped)
    if combiner:
        combined = pairs.sortWithinPartitions("key").rdd.map(lambda r: f"{r[0]}\t{r[1]}") \
            .pipe(shlex.join(combiner), env=env, checkCode=True)
        pairs = to_pairs(combined)
    shuffled = (pairs.repartition(partitions, "key") if partitions else pairs.repartition("key")) \
        .sortWithinPartitions("key")
    reduced = shuffled.rdd.map(lambda r: f"{r[0]}\t{r[1]}").pipe(shlex.join(reducer), env=env, checkCode=True)
    return to_pairs(reduced)
