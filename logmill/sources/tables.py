"""Reading the input tables by name from a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder`` (``<folder>/<name>.parquet``)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; Parquet pushes filters and prunes columns."""
    return spark.read.parquet(table_path(folder, name))


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a log export by its file type: Avro (``.avro``) or Parquet."""
    if path.rstrip("/").endswith(".avro"):
        from logmill.sources.files import read_avro
        return read_avro(spark, path)
    return spark.read.parquet(path)


def split_table_path(path: str) -> tuple[str, str]:
    """(folder, file name) of a table path, for file-stream sources."""
    path = path.rstrip("/")
    return os.path.dirname(path), os.path.basename(path)
