"""Connected components of a link table, by alternating star contractions.

Links are moved towards the smallest id in reach until every id points at the
smallest one of its component.  Each step is a partial minimum per id and a
join, so an id with very many links is no bottleneck, and the number of steps
grows with the logarithm of the number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.storage import stored


def _star(links: DataFrame, keep) -> DataFrame:
    """Point the neighbours that ``keep`` selects at the least id around ``a``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return links.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")


def components(links: DataFrame) -> DataFrame:
    """``id, root`` for every id of ``links`` (``a, b``) that isn't the smallest of its component."""
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        down = _star(both, F.col("b") > F.col("a")).distinct()
        # An id's smaller neighbours, and the id itself, now point at the least of them.
        own = down.groupBy("a").agg(F.min("b").alias("b"))
        links = stored(_star(down, F.lit(True)).unionByName(own).distinct(), "components")
        # Done once no id has two links down, or one down and another that leads to it.
        ends = links.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")) \
            .unionByName(links.select(F.col("b").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
        if ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up")).where("down + up > 1").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
