"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekcast.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the undirected edges (a, b); nodes of one component share a root.

    Each round every node joins the neighbour of lowest rank, and the edges are
    carried over to the groups so formed until none is left.  Ranks are drawn
    anew each round, so at least a fixed share of the nodes of any graph, long
    chains too, is expected to go per round.  All steps are aggregations and
    equi-joins against unique keys, which spread a node with very many edges.
    Null ends and loops are ignored; an empty table gives no rows.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.select("a", "b").where("a <> b").distinct().checkpoint()
    labels, turn = None, 0
    while not edges.isEmpty():
        rank = (lambda x: F.struct(F.lit(0).alias("r"), x.alias("n"))) if not turn else (
            lambda x, turn=turn: F.struct(F.xxhash64(x, F.lit(turn)).alias("r"), x.alias("n")))
        both = edges.union(edges.select("b", "a")).toDF("node", "next")
        parents = both.groupBy("node").agg(F.min(rank(F.col("next"))).alias("least")).select(
            "node", F.least(F.col("least"), rank(F.col("node"))).n.alias("parent")).checkpoint()
        labels = parents.toDF("node", "root") if labels is None else labels.join(
            parents.toDF("root", "parent"), "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        left, right = parents.toDF("a", "pa"), parents.toDF("b", "pb")
        edges = edges.join(left, "a").join(right, "b").where("pa <> pb").select(
            F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b")).distinct().checkpoint()
        turn += 1
    return labels if labels is not None else edges.toDF("node", "root")
