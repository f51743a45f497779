"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlytics.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``component``.

    ``links`` has two columns of one type; direction does not matter.  Nodes that only link to
    themselves are left out.  Each round first points the larger neighbours of a node to its
    smallest one, then the node and its smaller neighbours as well, until every component is a
    star around its smallest node.  The number of rounds grows with the logarithm of a
    component's size.  Neighbours are never gathered: a round is two joins with one minimum per
    node, so a node with many links is split like any other large key.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                   .where("high > low").distinct(), "component-links")
    state = None
    while True:
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
            edges.select("low", "high"))
        lowest = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("lowest"))
        stars = (both.where("other > node").join(lowest, "node")
                 .select(F.col("other").alias("high"), F.col("lowest").alias("low"))
                 .where("high > low").distinct())
        lowest = stars.groupBy("high").agg(F.min("low").alias("lowest"))
        pairs = stars.join(lowest, "high")
        edges = stored(pairs.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                       .union(lowest.select("high", "lowest")).where("high > low").distinct(),
                       "component-links")
        # Links only ever move to smaller nodes, so equal sums mean that nothing moved.
        before, state = state, edges.select(
            F.count("*"), F.sum(F.col("high").cast("decimal(38,0)")),
            F.sum(F.col("low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
