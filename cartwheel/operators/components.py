"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.sources.staging import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every linked node.

    ``links`` has two columns of whole numbers, ``a`` and ``b``.  Each round hangs every
    node's larger neighbours, then its smaller ones, under the smallest node it knows
    (large-star and small-star steps), so that the depth of the trees shrinks
    geometrically.  A node with very many links is reduced to its minimum before rows move.
    """
    edges = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct())
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(least.where("low < a").select("a", F.col("low").alias("b"))).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionAll(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct())
        edges = staged(small)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.unionAll(roots.select("root", "root").distinct())
        before = now
