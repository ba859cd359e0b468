"""Connected components of a large link graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.llm.columns import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do
    not matter. Nodes without a link do not appear. Every pass gives each node
    the smallest label among its neighbours, then the label of that label, so
    the number of passes grows with the logarithm of the longest path.
    """
    links = links.where("a <> b")
    both = saved(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = saved(both.groupBy(F.col("a").alias("node"))
                   .agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        offered = (both.join(labels, both["b"] == labels["node"])
                   .select(F.col("a").alias("node"), "component"))
        lowest = labels.union(offered).groupBy("node").agg(F.min("component").alias("component"))
        # the label of the label: a chain of nodes folds to half its length
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("beyond"))
        moved = saved(lowest.join(jump, "component", "left")
                      .select("node", F.least("component", "beyond").alias("component")))
        changed = moved.join(labels, ["node", "component"], "left_anti").limit(1).count()
        labels = moved
        if not changed:
            return labels
