"""Which pages readers end up on, from the clicks between pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How often a reader follows a click instead of going to any page.
FOLLOW = 0.85
#: Steps between two stored tables of weights.
STEPS = 5
#: Largest relative change of a page's weight within ``STEPS`` steps at which ranks are final.
TOLERANCE = 1e-6


def clicks_between_pages(access: DataFrame, site: str) -> DataFrame:
    """``origin, target`` of every access line with a referer and a path, which is one of ``site``."""
    words = F.split("request", " ", -1)
    return access.where((F.col("referer") != "") & (F.size(words) >= 2)) \
        .select(F.col("referer").alias("origin"), F.concat(F.lit(site), F.get(words, F.lit(1))).alias("target"))


def click_rank(clicks: DataFrame, work: str, follow: float = FOLLOW) -> DataFrame:
    """``url, clicks_in, rank`` of every page that clicks lead from or to.

    ``rank`` is the page's share of all steps of a reader who follows one of the
    page's clicks with probability ``follow`` and otherwise, or without any, goes
    to any page.  Ranks add up to 1.

    Clicks are first counted per pair of pages.  Then weights flow along them,
    each page starting anew with 1, until they no longer change.  Weights are
    stored under the folder ``work`` every few steps, so a lost executor repeats
    only those; the sums of a table are all that reaches the driver.
    """
    spark = clicks.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{name}")

    links = stored(clicks.groupBy("origin", "target").agg(F.count("*").alias("clicks")), "links")
    none = F.lit(0).cast("bigint")
    ends = links.select(F.col("origin").alias("url"), none.alias("clicks_in"), F.col("clicks").alias("clicks_out")) \
        .unionByName(links.select(F.col("target").alias("url"), F.col("clicks").alias("clicks_in"), none.alias("clicks_out")))
    pages = stored(ends.groupBy("url").agg(F.sum("clicks_in").alias("clicks_in"), F.sum("clicks_out").alias("clicks_out"))
                   .withColumn("page", F.monotonically_increasing_id()), "pages")
    origins = pages.select(F.col("url").alias("origin"), F.col("page").alias("from_page"), "clicks_out")
    targets = pages.select(F.col("url").alias("target"), F.col("page").alias("to_page"))
    flows = stored(links.join(origins, "origin").join(targets, "target")
                   .select("from_page", "to_page", (F.lit(follow) * F.col("clicks") / F.col("clicks_out")).alias("share")), "flows")

    def step(weights: DataFrame) -> DataFrame:
        moved = flows.join(weights, F.col("from_page") == F.col("page")) \
            .select(F.col("to_page").alias("page"), (F.col("share") * F.col("weight")).alias("weight"))
        return moved.unionByName(pages.select("page", F.lit(1.0).alias("weight"))).groupBy("page").agg(F.sum("weight").alias("weight"))

    weights = pages.select("page", (F.col("clicks_out") > 0).alias("leads_on"), F.lit(1 / (1 - follow)).alias("weight"))
    change, rounds = F.max(F.abs(F.col("weight") - F.col("before")) / F.col("weight")), 0
    while True:
        after = weights.select("page", "weight")
        for _ in range(STEPS):
            after = step(after)
        weights = stored(after.join(weights.withColumnRenamed("weight", "before"), "page"), f"weights_{rounds}")
        sums = weights.agg(F.count("*").alias("pages"), F.sum("weight").alias("total"),
                           F.sum(F.when(F.col("leads_on"), F.col("weight")).otherwise(0.0)).alias("led_on"), change.alias("change")).first()
        if not sums["pages"] or sums["change"] <= TOLERANCE:
            break
        # In the end, all weights together are one per page plus what flows on; start the next steps from there.
        scale = sums["pages"] / (sums["total"] - follow * sums["led_on"])
        weights = weights.select("page", "leads_on", (F.col("weight") * scale).alias("weight"))
        rounds += 1
    return pages.join(weights, "page").select("url", "clicks_in", (F.col("weight") / F.lit(sums["total"])).alias("rank"))
