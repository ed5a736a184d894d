"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from benchmart.llm.storage import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for links ``a``, ``b``.

    Every round hangs each node's neighbours under the smallest of them, first the larger
    ones, then the smaller ones, until all components are stars.  That takes few rounds even
    for long chains, and each round only moves links.  Smallest nodes themselves and nodes
    without a link are not listed.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(smaller.unionByName(least.withColumnRenamed("m", "v")).distinct(), "links")
        state = links.agg(F.count("u"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
