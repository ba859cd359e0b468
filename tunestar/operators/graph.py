"""PageRank over a weighted edge DataFrame, by power iteration.

Nodes are numbered, and the links are stored once in a table distributed by
their source. Each iteration is one join of the links with the current ranks,
which moves only the ranks, and one aggregation by destination. Every node also
contributes a zero to itself, so nodes that nothing leads to stay without a
second join. Ranks are checkpointed to the session's reliable
checkpoint folder after every iteration: the next plan then starts from stored
ranks (the ranks are read twice per iteration, so an uncut plan would double
in size each time), and a lost executor only recomputes one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestar.operators.keys import with_dense_ids
from tunestar.operators.warehouse import Warehouse
from tunestar.session import checkpoint_root
from tunestar.specs import TableSpec

LINKS = TableSpec(name="links", ddl="src bigint, dst bigint, weight double", distribute_by="src", sort_by="src")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-7,
             max_iterations: int = 300, check_every: int = 5) -> DataFrame:
    """Stationary ranks of ``edges`` (src, dst, weight); returns (node, rank).

    r(b) = (1 - d)/N + d * (sum_a r(a) w(a,b) / W(a) + D/N), where W(a) is the
    out-weight of a and D the total rank of nodes without out-edges. Stops when
    no rank changes by more than ``tolerance`` relative to its value between
    checks, and raises ``ArithmeticError`` if that takes over ``max_iterations``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight")).checkpoint(eager=True)
    nodes = with_dense_ids(edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct(), "id")
    n = nodes.count()
    if not n:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    wh = Warehouse.fresh(spark, "pagerank")
    wh.append(edges.join(nodes.select(F.col("node").alias("src"), F.col("id").alias("_a")), "src")
              .join(nodes.select(F.col("node").alias("dst"), F.col("id").alias("_b")), "dst")
              .select(F.col("_a").alias("src"), F.col("_b").alias("dst"), "weight"), LINKS)
    links = wh.table(LINKS)
    # Each node's out-weight, 0 where no link leaves it.
    out = (links.select(F.col("src").alias("id"), "weight").union(nodes.select("id", F.lit(0.0)))
           .groupBy("id").agg(F.sum("weight").alias("out")).checkpoint(eager=True))
    ranks = out.withColumn("rank", F.lit(1.0 / n))
    base = (1.0 - damping) / n
    own = out.withColumn("_in", F.lit(0.0))
    for i in range(1, max_iterations + 1):
        previous = ranks
        # Total rank of nodes without out-edges, as a scalar subquery.
        dangling = ranks.where(F.col("out") == 0).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        flow = (links.join(ranks.select(F.col("id").alias("src"), "rank", F.col("out").alias("_out")), "src")
                .select(F.col("dst").alias("id"), F.lit(0.0).alias("out"),
                        (F.col("weight") / F.col("_out") * F.col("rank")).alias("_in")))
        ranks = (flow.union(own).groupBy("id").agg(F.max("out").alias("out"), F.sum("_in").alias("_in"))
                 .select("id", "out",
                         (F.lit(base) + F.lit(damping) * (F.col("_in") + dangling / F.lit(n))).alias("rank")))
        ranks = ranks.checkpoint(eager=True)
        if i % check_every == 0:
            change = (ranks.join(previous.select("id", F.col("rank").alias("_prev")), "id")
                      .agg(F.max(F.abs(F.col("rank") - F.col("_prev")) / F.col("rank")).alias("c")).first()["c"])
            if change is None or change < tolerance:
                return nodes.join(ranks, "id").select("node", "rank")
    raise ArithmeticError(f"ranks still change after {max_iterations} iterations")
