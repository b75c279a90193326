"""Graph algorithms over zone-to-zone trip flows, as iterative DataFrame jobs.

The graphs have one node per zone id, so their size is bounded by the zone
lookup, not by the trips: building the edge list is the distributed part
(one aggregation over all trips), and each iteration is a small join and
aggregate. Each step reads the previous state twice (to spread it and to
compare with it), so without a cut the plan would double every step; the
state (one row per zone) is therefore written to the shared checkpoint
folder after every step. That keeps plans short and lets a lost executor
recompute one step, not the whole history. Convergence is checked with a
one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.session import shared_root


def _cut(df: DataFrame) -> DataFrame:
    """Write one step's state (one row per zone) to the checkpoint folder, cutting the lineage."""
    return df.checkpoint(eager=True)


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 1000) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, weight)``; returns ``(node, rank)``.

    A node passes its rank to successors in proportion to edge weight; nodes
    without out-edges spread theirs evenly over all nodes; ranks sum to 1.
    Iterates until no rank moves by more than ``tol``.
    """
    shared_root(spark)
    nodes = edges.selectExpr("src AS node").union(edges.selectExpr("dst AS node")).distinct()
    nodes = nodes.checkpoint(eager=True)
    n = nodes.count()
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    probs = (edges.join(out_w, "src").selectExpr("src", "dst", "CAST(weight AS DOUBLE) / out_w AS p")
             .checkpoint(eager=True))
    has_out = out_w.select(F.col("src").alias("node")).withColumn("has_out", F.lit(True))
    nodes = nodes.join(has_out, "node", "left").selectExpr("node", "coalesce(has_out, false) AS has_out").checkpoint(eager=True)
    ranks = nodes.selectExpr("node", "has_out", f"1.0D / {n} AS rank")
    dangling = ranks.filter("NOT has_out").agg(F.coalesce(F.sum("rank"), F.lit(0.0)).alias("d")).first().d
    base = (1.0 - damping) / n
    for _ in range(max_iter):
        flow = probs.join(ranks.selectExpr("node AS src", "rank"), "src").groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("p")).alias("inflow"))
        spread = base + damping * dangling / n
        new = (ranks.selectExpr("node", "has_out", "rank AS old")
               .join(flow.withColumnRenamed("dst", "node"), "node", "left")
               .selectExpr("node", "has_out", "old", f"{spread!r}D + {damping!r}D * coalesce(inflow, 0D) AS rank"))
        new = _cut(new)
        # One small action per step: the largest change and the rank held by nodes without out-edges.
        stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0)).alias("dangling")).first()
        ranks = new.select("node", "has_out", "rank")
        dangling = stats.dangling
        if stats.delta is None or stats.delta <= tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {max_iter} steps")
    return ranks.select("node", "rank")


def connected_components(spark: SparkSession, links: DataFrame, nodes: DataFrame, max_iter: int = 1000) -> DataFrame:
    """Smallest node id reachable from each node over undirected ``links (a, b)``.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label, which roughly halves the remaining distance per round.
    """
    shared_root(spark)
    both = links.selectExpr("a AS u", "b AS v").union(links.selectExpr("b AS u", "a AS v")).distinct().checkpoint(eager=True)
    labels = nodes.selectExpr("node", "node AS label").checkpoint(eager=True)
    for _ in range(max_iter):
        via = both.join(labels.selectExpr("node AS v", "label AS nl"), "v").groupBy("u").agg(F.min("nl").alias("nl"))
        stepped = (labels.join(via.withColumnRenamed("u", "node"), "node", "left")
                   .selectExpr("node", "label AS old", "least(label, coalesce(nl, label)) AS label"))
        jumped = (stepped.join(stepped.selectExpr("node AS label", "label AS ll"), "label", "left")
                  .selectExpr("node", "old", "least(label, coalesce(ll, label)) AS label"))
        jumped = _cut(jumped)
        changed = jumped.filter("label <> old").limit(1).count()
        labels = jumped.select("node", "label")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still grow after {max_iter} steps")
    return labels.selectExpr("node", "label AS component")
