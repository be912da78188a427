"""Connected components of a link table by rounds of joins and aggregates.

Each round hangs every node's larger neighbours, then its smaller ones, on the smallest
node in reach. The graph turns into stars in a number of rounds that grows with the
logarithm of the longest path. No links reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.llm.tables import hot_lookup, stored


def _hang(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's neighbours (the larger ones, or the smaller ones and itself) to the least."""
    if larger:
        near = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
    least = least.select("a", F.least("a", "low").alias("low"), "n")
    found = hot_lookup(near, least, "a", "n", links.count())
    if larger:
        kept = found.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        kept = found.select("b", "low").union(least.select("a", "low")).toDF("a", "b")
    return kept.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links (a, b)``; the component is its least node."""
    links = stored(links.select("a", "b").where(F.col("a") != F.col("b")).distinct(), "links")
    before = None
    while True:
        links = stored(_hang(stored(_hang(links, True), "stars"), False), "stars")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )
