"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.workspace import write_table


def component_ids(links: DataFrame, left: str, right: str) -> DataFrame:
    """``id`` and ``component_id``, the smallest id that its links reach.

    Has a row for every linked id but the smallest of each component.  Large
    and small stars alternate: each node's neighbours are tied to the smallest
    of them, first those above the node, then those below it, until every link
    leads to the smallest id of its component.  Neighbours are never gathered:
    each step is a minimum per node and a join, and links are written after
    each round.  Rounds end when every node has one link, to a node that has none.
    """
    edges = write_table(
        links.where(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .distinct(),
        "component-edges",
    )
    while not _only_stars(edges):
        turned = edges.select(F.col("low").alias("high"), F.col("high").alias("low"))
        ties = edges.unionByName(turned)
        least = ties.groupBy("high").agg(F.min("low").alias("least"))
        large = (
            ties.join(least, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("least", "high").alias("low"))
            .distinct()
        )
        large = write_table(large, "component-large-stars")
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        edges = write_table(small.unionByName(least.toDF("high", "low")).distinct(), "component-small-stars")
    return edges.toDF("id", "component_id")


def _only_stars(edges: DataFrame) -> bool:
    """Whether each node is tied to one smaller node at most, which is tied to no smaller one."""
    above = edges.select(F.col("low").alias("node"), F.lit(0).alias("links")).distinct()
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("links")).unionByName(above)
    linked = ends.groupBy("node").agg(F.sum("links").alias("links"), F.count("*").alias("ends"))
    return linked.where("links > 0 AND ends > 1").isEmpty()
