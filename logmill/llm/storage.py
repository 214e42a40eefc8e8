"""Intermediate tables on shared storage.

Steps that are read more than once are written as Parquet under the folder
named by ``spark.checkpoint.dir``, so a lost executor costs only its own
running tasks and never an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from logmill.session import run_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back."""
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
