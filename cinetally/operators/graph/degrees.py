"""Single-pass edge list operations: distinct nodes, degrees and unreciprocated edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, greatest, least


def distinct_nodes(edges: DataFrame) -> DataFrame:
    """Return the distinct ``node_id`` values that appear as a source or destination."""
    endpoints = edges.select(explode(array("src", "dst")).alias("node_id"))
    return endpoints.filter("node_id IS NOT NULL").distinct()


def out_degrees(edges: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``node_id, out_edges`` and any ``extra_aggs`` for nodes with outgoing edges."""
    by_source = edges.filter("dst IS NOT NULL").groupBy(col("src").alias("node_id"))
    return by_source.agg(count("*").alias("out_edges"), *extra_aggs)


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Return deduplicated undirected edges with ``src < dst``, dropping self-loops."""
    canonical_edges = edges.filter("src != dst").select(
        least("src", "dst"), greatest("src", "dst")
    )
    return canonical_edges.toDF("src", "dst").distinct()


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Return ``out_edges``, ``in_edges`` and ``neighbour_count`` for every node.

    ``neighbour_count`` counts distinct adjacent nodes, excluding the node itself.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, dst, int(dst IS NOT NULL), 0, dst, src, 0, 1)"
        " AS (node_id, other, leaving, entering)"
    )
    return (
        endpoints.filter("node_id IS NOT NULL")
        .groupBy("node_id", "other")
        .agg(F.sum("leaving").alias("leaving"), F.sum("entering").alias("entering"))
        .groupBy("node_id")
        .agg(
            F.sum("leaving").alias("out_edges"),
            F.sum("entering").alias("in_edges"),
            expr("count_if(other != node_id) AS neighbour_count"),
        )
    )


def one_way_edges(edges: DataFrame) -> DataFrame:
    """Return ``src, dst, copies`` for edges with no reverse edge, using a single aggregation."""
    return (
        edges.filter("src != dst")
        .groupBy(least("src", "dst"), greatest("src", "dst"))
        .agg(
            F.min("src").alias("src"),
            F.min("dst").alias("dst"),
            count("*").alias("copies"),
        )
        # If both directions exist, min(src) and min(dst) both equal the smaller endpoint.
        .filter("src != dst")
        .select("src", "dst", "copies")
    )
