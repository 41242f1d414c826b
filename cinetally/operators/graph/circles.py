"""Triangle counting and community detection.

Both ignore edge direction, duplicate edges and self-loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, expr, try_divide

from cinetally.operators.graph.degrees import to_undirected_edges, distinct_nodes
from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.operators.pairs import generate_pairs
from cinetally.operators.partitioning import join_dimension
from cinetally.storage.scratch import checkpoint, store

_ROUNDS_PER_CHECKPOINT = 5


def count_triangles(edges: DataFrame) -> DataFrame:
    """Return ``node_id, neighbour_count, triangle_count, clustering`` for every node.

    Each edge is oriented towards its higher-degree endpoint, so each triangle is found exactly
    once, from the node that points to the other two (Suri and Vassilvitskii, "Counting triangles
    and the curse of the last reducer", 2011). With m edges, this bounds every out-degree by
    sqrt(2m) and leaves hubs with very few outgoing edges.
    """
    undirected_edges = store(to_undirected_edges(edges))
    endpoints = undirected_edges.select(explode(array("src", "dst")).alias("node_id"))
    degrees = store(
        endpoints.groupBy("node_id").agg(count("*").alias("neighbour_count"))
    )
    edges_with_degrees = undirected_edges
    for endpoint in ("src", "dst"):
        edges_with_degrees = join_dimension(
            edges_with_degrees, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint
        )
    oriented_edges = store(
        edges_with_degrees.selectExpr(
            "if(src_degree <= dst_degree, src, dst) AS low",
            "if(src_degree <= dst_degree, dst, src) AS high",
        )
    )
    wedges = generate_pairs(oriented_edges, "low", "high").selectExpr(
        "low", "high_a AS src", "high_b AS dst"
    )
    triangle_nodes = join_dimension(
        wedges, undirected_edges, ["src", "dst"], "left_semi"
    ).select(explode(array("low", "src", "dst")).alias("node_id"))
    triangle_counts = triangle_nodes.groupBy("node_id").agg(
        count("*").alias("triangle_count")
    )
    max_triangles = expr("neighbour_count * (neighbour_count - 1D) / 2")
    return (
        distinct_nodes(edges)
        .join(degrees, "node_id", "left")
        .join(triangle_counts, "node_id", "left")
        .withColumn("clustering", try_divide("triangle_count", max_triangles))
        .fillna(0)
    )


def detect_communities(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Return ``node_id, community_id, community_size`` after ``rounds`` of label propagation.

    Each node's initial label is its id. In each round, all nodes synchronously adopt the most
    frequent label among themselves and their neighbours, breaking ties by the largest label.
    """
    message_edges = edges.selectExpr(
        "stack(4, src, dst, dst, src, src, src, dst, dst) AS (src, dst)"
    )
    with PartitionedEdges(message_edges.dropna()) as partitioned_edges:
        labels = partitioned_edges.out_degrees.selectExpr(
            "node_id", "node_id AS community_id"
        )
        for rounds_left in reversed(range(rounds)):
            labels = (
                partitioned_edges.send(labels)
                .groupBy("dst", "community_id")
                .count()
                .groupBy(col("dst").alias("node_id"))
                .agg(
                    expr(
                        "max(struct(count, community_id)).community_id AS community_id"
                    )
                )
            )
            if rounds_left % _ROUNDS_PER_CHECKPOINT == 0:
                labels = checkpoint(labels)
    community_sizes = labels.groupBy("community_id").agg(
        count("*").alias("community_size")
    )
    return join_dimension(labels, community_sizes, "community_id").select(
        "node_id", *community_sizes.columns
    )
