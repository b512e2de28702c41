"""Connected components of a graph that is held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (a, b), the smallest node that it is connected with: (node, component).

    Alternates two steps until nothing changes.  The first hangs each node's
    larger neighbours on the node's smallest neighbour; the second hangs its
    smaller ones there.  What is left are stars around the smallest nodes.  A
    node's neighbours are only ever reduced to their minimum and joined back,
    never gathered in one place.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = (small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        after = stored(small, "links")
        if _digest(after) == _digest(links):
            return after.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node").union(
                after.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = after


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
