"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadflow.llm.tables import written


def _to_smallest(edges: DataFrame, smaller: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest node around it.

    With `smaller`, only neighbours below the node move, and the node with
    them; otherwise only those above it.  Both keep what is connected.
    """
    both = edges if smaller else edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = both.join(least, "u")
    if smaller:
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    else:
        out = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where("u > v").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node with a smaller neighbour has only that one, which has no smaller neighbour itself."""
    end = lambda node, smaller: F.struct(F.col(node).alias("node"), F.lit(smaller).alias("smaller"))
    ends = edges.select(F.inline(F.array(end("u", 1), end("v", 0))))
    return ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.min("smaller").alias("least")) \
        .where("smaller > 1 or smaller = 1 and least = 0").isEmpty()


def components(links: DataFrame, most: int | None = None) -> DataFrame:
    """The smallest node reachable from each linked node: node, component.

    `links` has columns u and v, in any order, repeated or not; nodes without a
    link to another node are not in the result.  `most` tells how many links there
    are at most, if that is known.  Alternating star contractions
    end in one star per component after a number of steps that grows with the
    logarithm of its size; links that are stars already need none.  Every step
    is written, and hub nodes are pre-aggregated, so no group of neighbours is
    collected.
    """
    edges = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u > v").distinct()
    edges = written(edges, "links", most)
    while not _are_stars(edges):
        edges = written(_to_smallest(_to_smallest(edges, smaller=False), smaller=True), "links", edges.count())
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
