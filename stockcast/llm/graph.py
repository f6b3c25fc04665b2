"""Connected components of an undirected graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.llm.stored import stored


def _with_least(links: DataFrame) -> DataFrame:
    """The distinct links with the smallest ``b`` of their ``a``, from one shuffle."""
    return links.repartition("a").distinct().withColumn("least", F.min("b").over(Window.partitionBy("a")))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))


def connected(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``root`` for every node with a link to another: the smallest
    node that links lead to.

    Every round hangs the larger neighbours of each node, then the smaller
    ones, on the smallest of them, which halves paths rather than walking them.
    It ends when every node has either one neighbour, a smaller one, or larger
    ones only.  Each half of a round is one shuffle, and no round makes more links
    than it was given.
    """
    now, unfinished = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b"), True
    while unfinished:
        large = _with_least(_both_ways(now)).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        small = _with_least(large).select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        now = stored(small, "links")
        nodes = _both_ways(now).groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"))
        unfinished = nodes.where("least < a AND least != most").count()
    return nodes.select(F.col("a").alias("node"), F.least("least", "a").alias("root"))
