"""Keyed tables on plain Parquet files: wide-column cells, catalog-mapped
results, shared counters and upserted primary-key tables.

Without a transactional table format, a keyed table is a folder of write
batches, ``<table>/batch=<id>``.  Each batch is written with ``overwrite`` to
its own folder, so a retried batch replaces itself instead of adding twice.
Reading merges the batches: the latest value per key wins (cells, upserts) or
the deltas add up (counters).  The merge is an ordinary grouped aggregate, so
it partitions by key and never gathers a table in one task.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch"


def new_batch_id() -> int:
    """A batch id that orders batches written one after another."""
    return time.time_ns()


def write_batch(df: DataFrame, table: str, batch_id: int) -> str:
    """Write ``df`` as batch ``batch_id`` of ``table``; a rerun replaces it."""
    path = f"{table.rstrip('/')}/{BATCH_COL}={batch_id:020d}"
    df.write.mode("overwrite").parquet(path)
    return path


SNAPSHOTS = "_snapshots"


def latest_snapshot(spark: SparkSession, table: str, upto: int | None = None) -> int | None:
    """Id of the newest complete snapshot of ``table`` taken at or before batch ``upto``.

    A snapshot counts once its writer has left ``_SUCCESS`` in its folder, so
    one that was cut short never stands in for the batches it should cover.
    """
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{SNAPSHOTS}/upto=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    ids = [int(f.getPath().getParent().getName().removeprefix("upto=")) for f in found]
    return max((i for i in ids if upto is None or i <= upto), default=None)


def read_batches(spark: SparkSession, table: str, schema: str | None = None,
                 upto: int | None = None) -> DataFrame:
    """The rows of ``table`` with their ``batch`` id, as of batch ``upto`` (default: all).

    The newest snapshot stands in for every batch it covers (its rows carry
    the snapshot's batch id); later batches follow.  Empty when nothing exists.
    """
    root = table.rstrip("/")
    snap = latest_snapshot(spark, root, upto)
    try:
        batches = spark.read.option("basePath", root).parquet(f"{root}/{BATCH_COL}=*") \
            .withColumn(BATCH_COL, F.col(BATCH_COL).cast("bigint"))
    except AnalysisException:
        if schema is None:
            raise
        batches = spark.createDataFrame([], f"{schema}, {BATCH_COL} bigint")
    if upto is not None:
        batches = batches.where(F.col(BATCH_COL) <= upto)
    if snap is None:
        return batches
    later = batches.where(F.col(BATCH_COL) > snap)
    rows = spark.read.parquet(f"{root}/{SNAPSHOTS}/upto={snap:020d}") \
        .withColumn(BATCH_COL, F.lit(snap).cast("bigint"))
    return rows.unionByName(later)


def compact(spark: SparkSession, table: str, schema: str, merge, upto: int) -> str:
    """Write the merged state of ``table`` as of batch ``upto`` as a snapshot.

    ``merge`` turns the rows of ``read_batches`` into the table's current rows
    (same columns, no batch id).  Later reads start from the snapshot, so they
    no longer grow with the number of batches.  A snapshot that already
    exists (a replayed batch) is kept as it is: it holds the same rows.
    """
    path = f"{table.rstrip('/')}/{SNAPSHOTS}/upto={upto:020d}"
    if latest_snapshot(spark, table, upto) == upto:
        return path
    merge(read_batches(spark, table, schema, upto)).write.mode("overwrite").parquet(path)
    return path


def compacting(every: int | None, spark: SparkSession, table: str, schema: str, merge,
               batch_id: int) -> None:
    """Compact ``table`` up to the previous batch when ``batch_id`` is a multiple of ``every``.

    Called at the start of a micro-batch, so a replayed batch sees the same
    snapshot as its first run.
    """
    if every and batch_id > 0 and batch_id % every == 0:
        compact(spark, table, schema, merge, batch_id - 1)


def latest_by_key(df: DataFrame, keys: list[str], values: list[str],
                  order: list[Column | str]) -> DataFrame:
    """One row per key holding ``values`` from the row greatest in ``order``.

    ``max_by`` is a partial aggregate: each partition keeps one candidate per
    key before the shuffle, so repeated writes of a hot key shrink early.  A
    single value ordered by a single column is aggregated as it is, which
    keeps fixed-width values (numbers, decimals up to 18 digits) in hash
    aggregation instead of a sort.
    """
    if len(values) == 1 and len(order) == 1:
        o = F.col(order[0]) if isinstance(order[0], str) else order[0]
        return df.groupBy(*keys).agg(F.max_by(F.col(values[0]), o).alias(values[0]))
    ordering = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), ordering).alias("_latest"))
    return picked.select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


# ---- wide-column cells ---------------------------------------------------

CELL_KEYS = ["row_key", "family", "qualifier"]
CELL_SCHEMA = "row_key string, family string, qualifier string, value string"


def to_cells(df: DataFrame, row_key: Column | str, family: str, qualifier: str,
             value: Column | str) -> DataFrame:
    """Project rows to cells ``(row_key, family, qualifier, value)``; value as text."""
    rk = F.col(row_key) if isinstance(row_key, str) else row_key
    v = F.col(value) if isinstance(value, str) else value
    return df.select(rk.cast("string").alias("row_key"), F.lit(family).alias("family"),
                     F.lit(qualifier).alias("qualifier"), v.cast("string").alias("value"))


def merge_cells(cells: DataFrame, table: str, batch_id: int | None = None) -> str:
    """Put cells into a cell table; a later put of the same cell wins."""
    return write_batch(cells.select("row_key", "family", "qualifier", "value"), table,
                       new_batch_id() if batch_id is None else batch_id)


def read_cells(spark: SparkSession, table: str) -> DataFrame:
    """The current cell table: the latest value of each (row_key, family, qualifier)."""
    return latest_by_key(read_batches(spark, table, CELL_SCHEMA), CELL_KEYS, ["value"],
                         [BATCH_COL])


# ---- catalog-mapped tables -----------------------------------------------

def catalog(row_key: str, columns: dict[str, tuple[str, str, str]]) -> dict:
    """A column catalog: the row-key column and ``{column: (family, qualifier, type)}``."""
    return {"rowkey": row_key, "columns": dict(columns)}


def save_catalog_mapped(df: DataFrame, cat: dict, path: str) -> str:
    """Map each non-key column to a (family, qualifier) cell and save, replacing the table."""
    key = cat["rowkey"]
    parts = [to_cells(df, key, fam, qual, F.col(col))
             for col, (fam, qual, _type) in cat["columns"].items()]
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    cells.write.mode("overwrite").parquet(path)
    return path


def load_catalog_mapped(spark: SparkSession, cat: dict, path: str) -> DataFrame:
    """Read a catalog-mapped table back into typed columns, one row per row key."""
    cells = spark.read.parquet(path)
    key = cat["rowkey"]
    if len(cat["columns"]) == 1:
        # One mapped column: one cell per row key, no pivot needed.
        (col, (fam, qual, typ)), = cat["columns"].items()
        return cells.where((F.col("family") == fam) & (F.col("qualifier") == qual)) \
            .select(F.col("row_key").alias(key), F.col("value").cast(typ).alias(col))
    cols = [F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == qual),
                         F.col("value"))).cast(typ).alias(col)
            for col, (fam, qual, typ) in cat["columns"].items()]
    return cells.groupBy(F.col("row_key").alias(key)).agg(*cols)


# ---- shared counters -----------------------------------------------------

COUNTER_SCHEMA = "name string, field string, value bigint"


def add_to_counters(deltas: DataFrame, table: str, batch_id: int | None = None) -> str:
    """Add ``(name, field, value)`` deltas; a missing counter starts at zero."""
    return write_batch(deltas.select("name", "field", F.col("value").cast("bigint")), table,
                       new_batch_id() if batch_id is None else batch_id)


def read_counters(spark: SparkSession, table: str) -> DataFrame:
    """Current counter values: every delta ever added, summed per (name, field)."""
    return read_batches(spark, table, COUNTER_SCHEMA).groupBy("name", "field") \
        .agg(F.sum("value").cast("bigint").alias("value"))


# ---- primary-key tables --------------------------------------------------

def upsert_latest(writes: DataFrame, keys: list[str], values: list[str], seq: str) -> DataFrame:
    """Apply keyed inserts: per key, the row with the greatest ``seq`` remains."""
    return latest_by_key(writes, keys, values, [seq])


def recreate_table(spark: SparkSession, namespace: str, table: str, schema: str,
                   location: str) -> str:
    """Drop ``namespace`` if present, create it, and create a typed Parquet table.

    The table is external, stored at ``<location>/<table>``, so dropping the
    namespace later removes catalog entries, never data written elsewhere.
    Before an existing namespace is dropped it is pointed at an empty folder
    of this run, because dropping a namespace removes its folder.
    """
    for db in spark.catalog.listDatabases():
        if db.name == namespace:
            spark.sql(f"ALTER DATABASE `{namespace}` SET LOCATION '{location}/_dropped.db'")
            spark.sql(f"DROP DATABASE IF EXISTS `{namespace}` CASCADE")
    spark.sql(f"CREATE DATABASE `{namespace}` LOCATION '{location}/{namespace}.db'")
    spark.sql(f"CREATE TABLE `{namespace}`.`{table}` ({schema}) USING parquet "
              f"LOCATION '{location}/{table}'")
    return f"{namespace}.{table}"
