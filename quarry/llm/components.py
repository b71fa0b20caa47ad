"""Connected components of a graph of links that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.corpus import materialise


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours to its smallest
    neighbour, then its smaller ones. Trees turn into stars in a number of steps that grows with the
    logarithm of their size. Each step is written to the shared checkpoint folder. Self-links and
    repeated links are harmless.
    """
    larger = lambda df: df.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialise(larger(links))
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        outward = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        outward = materialise(larger(outward))
        least = outward.groupBy("a").agg(F.min("b").alias("low"))
        inward = outward.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialise(larger(inward.union(least)))
    nodes = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
