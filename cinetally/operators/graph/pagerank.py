"""PageRank by power iteration, with no extra job between iterations to sum the dangling mass.

Score that is distributed to all nodes, from teleportation and from dangling nodes (those without
outgoing edges), flows through one virtual node. The virtual node has an edge to every node, and
each edge into a dangling node is duplicated into the virtual node, so it always holds the dangling
nodes' total score. An iteration is then one join and one aggregation, and several iterations run
as a single plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.operators.partitioning import broadcast_if_small
from cinetally.storage.scratch import checkpoint, checkpoint_with_count

_VIRTUAL_NODE_ID = -(2**63)
_ITERATIONS_PER_CHECKPOINT = 7


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node_id, score`` after exactly ``iterations`` iterations from a uniform start.

    Scores sum to 1. A node distributes its score evenly over its outgoing edges, including
    duplicates and self-loops, or over all nodes if it has none.
    """
    outflow_expr = (
        f"{damping}D * score + if(node_id = {_VIRTUAL_NODE_ID}, {1 - damping}D, 0)"
    )
    # With all score on the virtual node, one extra iteration produces the uniform initial scores.
    scores = _virtual_node_df(edges).selectExpr("id AS node_id", "1D AS score")
    with PartitionedEdges(_build_weighted_edges(edges)) as graph:
        for remaining_iterations in reversed(range(iterations + 1)):
            scores = (
                graph.send(scores.selectExpr("node_id", f"{outflow_expr} AS amount"))
                .groupBy(col("dst").alias("node_id"))
                .agg(expr("sum(amount * weight) AS score"))
            )
            if remaining_iterations % _ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpoint(scores)
    return scores.filter(col("node_id") != _VIRTUAL_NODE_ID)


def _virtual_node_df(edges: DataFrame) -> DataFrame:
    return edges.sparkSession.range(
        _VIRTUAL_NODE_ID, _VIRTUAL_NODE_ID + 1, numPartitions=1
    )


def _build_weighted_edges(edges: DataFrame) -> DataFrame:
    """Add the virtual node's edges and set ``weight`` to each edge's share of its source's score."""
    nodes, node_count = checkpoint_with_count(
        edges.selectExpr(
            "stack(2, src, int(dst IS NOT NULL), dst, 0) AS (node_id, leaving)"
        )
        .filter("node_id IS NOT NULL")
        .groupBy("node_id")
        .agg(F.sum("leaving"))
    )
    degrees = broadcast_if_small(nodes, node_count)
    real_edges = edges.join(degrees.toDF("src", "fan_out"), "src").selectExpr(
        "src", "dst", "1 / fan_out"
    )
    virtual_edges = nodes.select(
        lit(_VIRTUAL_NODE_ID), "node_id", lit(1 / max(node_count, 1))
    )
    weighted_edges = (
        real_edges.union(virtual_edges)
        .toDF("src", "dst", "weight")
        .join(degrees.toDF("dst", "fan_out"), "dst")
        .withColumn(
            "dst",
            expr(
                f"explode(if(fan_out = 0, array(dst, {_VIRTUAL_NODE_ID}), array(dst)))"
            ),
        )
        .select("src", "dst", "weight")
    )
    # A zero-weight self-loop preserves the virtual node's row in a graph without dangling nodes.
    return checkpoint(
        weighted_edges.union(_virtual_node_df(edges).selectExpr("id", "id", "0D"))
    )
