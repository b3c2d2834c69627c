"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemap.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """node, component: the largest node that each linked node can reach.

    Each step points every node at the largest node seen next to it and then re-links the
    graph through those (alternating large and small stars, Kiveris et al. 2014), so long
    chains shrink by half or more per step and no component is gathered in one place.
    Nodes without a link are absent; null ends are ignored.
    """
    edges = cut_lineage(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .distinct()
    )
    while True:
        # Large star: every smaller neighbour's link moves to the node's largest neighbour.
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        both = both.select(F.col("high").alias("node"), F.col("low").alias("next"))
        top = both.groupBy("node").agg(F.greatest(F.max("next"), F.col("node")).alias("top"))
        large = (
            both.where("next <= node")
            .join(top, "node")
            .select(F.col("top").alias("high"), F.col("next").alias("low"))
            .unionByName(top.select(F.col("top").alias("high"), F.col("node").alias("low")))
            .where("high > low")
            .distinct()
        )
        # Small star: a node keeps one link, to its largest neighbour, and passes the rest on.
        top = large.groupBy("low").agg(F.max("high").alias("top"))
        small = cut_lineage(
            large.join(top, "low")
            .select(
                F.col("top").alias("high"),
                F.when(F.col("high") == F.col("top"), F.col("low")).otherwise(F.col("high")).alias("low"),
            )
            .distinct()
        )
        same = small.count() == edges.count() and small.join(edges, ["high", "low"], "left_anti").isEmpty()
        edges = small
        if same:
            break
    roots = edges.select("high").distinct()
    return edges.select(F.col("low").alias("node"), F.col("high").alias("component")).unionByName(
        roots.select(F.col("high").alias("node"), F.col("high").alias("component"))
    )
