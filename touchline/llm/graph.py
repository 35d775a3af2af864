"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import materialise


def components(links: DataFrame) -> DataFrame:
    """`links` has two long columns, a and b.  Returns (node, root) for every
    node that has a link, the root being the smallest node of its component.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest node near it; the number of rounds follows the logarithm of
    the longest chain.  Minima are partly aggregated before the shuffle and the
    joins are plain inner joins, so a node with very many links can be split.
    """
    stars = materialise(_pairs(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while True:
        after = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before or not after[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(stars.select("b", "b").distinct())
        before = after
        both = stars.union(stars.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        outward = _pairs(both.join(nearest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        nearest = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = materialise(_pairs(inward.union(nearest)))


def _pairs(links: DataFrame) -> DataFrame:
    return links.filter("a != b").distinct()
