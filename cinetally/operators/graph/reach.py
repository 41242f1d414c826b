"""Estimate the neighbourhood function: the number of node pairs within each number of hops.

Every node keeps a HyperLogLog sketch of the nodes that can reach it and merges in the sketches of
its predecessors once per hop. This replaces a search from every node with one pass over the edges
per hop (Boldi, Rosa and Vigna, "HyperANF", 2011).

Sketches are far larger than edges, so only changed sketches are propagated, tasks are sized to
merge their sketches in memory, and a hop's files are deleted as soon as the next hop is stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, hll_sketch_agg, hll_union_agg, lit

from cinetally.operators.graph.degrees import distinct_nodes
from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.operators.graph.search import MAX_DEPTH
from cinetally.storage.scratch import Workspace, setting

_SKETCH_BYTES_PER_TASK = 2**27


def estimate_neighbourhood_function(
    edges: DataFrame, max_hops: int = MAX_DEPTH, sketch_bits: int = 10
) -> DataFrame:
    """Estimate the number of ordered node pairs connected by a path of at most ``hops`` edges.

    Returns ``hops, est_pairs, node_count``. Self-pairs are included. The standard error is
    ``1.04 / sqrt(2 ** sketch_bits)``.
    """
    task_size = max(_SKETCH_BYTES_PER_TASK >> sketch_bits, 1)
    with (
        Workspace(edges.sparkSession) as workspace,
        PartitionedEdges(edges, task_size=task_size) as graph,
    ):
        nodes, node_count = workspace.store_counted(distinct_nodes(edges))
        initial_sketches = nodes.groupBy("node_id").agg(
            hll_sketch_agg("node_id", sketch_bits).alias("sketch")
        )
        estimates = list(
            _estimate_pairs_by_hop(graph, workspace.store(initial_sketches), max_hops)
        )
    monotonic_estimates = lit(list(accumulate(estimates, max))).cast("array<bigint>")
    return edges.sparkSession.range(max_hops, numPartitions=1).select(
        expr("int(id + 1) AS hops"),
        monotonic_estimates[col("id")].alias("est_pairs"),
        lit(node_count).cast("bigint").alias("node_count"),
    )


def _estimate_pairs_by_hop(
    graph: PartitionedEdges, initial_sketches: DataFrame, max_hops: int
) -> Iterator[int]:
    """Yield the sum of all nodes' cardinality estimates after each hop."""
    spark = initial_sketches.sparkSession
    sketches = initial_sketches.withColumn("changed", lit(True))
    metrics = expr("sum(hll_sketch_estimate(sketch)) AS pairs"), expr(
        "any(changed) AS grows"
    )
    pair_count, any_changed = 0, True
    # Sketches compress so well that partitions coalesced by on-disk size would not fit in memory.
    with (
        setting(spark, "spark.sql.shuffle.partitions", graph.tasks),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ExitStack() as cleanup_stack,
    ):
        for _ in range(max_hops):
            if any_changed:
                observation = Observation()
                merged = _propagate_sketches(graph, sketches).observe(
                    observation, *metrics
                )
                with cleanup_stack.pop_all():
                    workspace = cleanup_stack.enter_context(Workspace(spark))
                    sketches = workspace.store(merged, compression="zstd")
                pair_count, any_changed = (
                    observation.get["pairs"] or 0,
                    observation.get["grows"],
                )
            yield pair_count


def _propagate_sketches(graph: PartitionedEdges, sketches: DataFrame) -> DataFrame:
    """Merge changed sketches into their successors' and return ``node_id, sketch, changed``."""
    messages = graph.send(sketches.filter("changed")).selectExpr(
        "dst AS node_id", "sketch"
    )
    current_sketches = sketches.selectExpr(
        "node_id", "sketch", "xxhash64(sketch) AS digest"
    )
    return (
        current_sketches.unionByName(messages, allowMissingColumns=True)
        .groupBy("node_id")
        .agg(hll_union_agg("sketch").alias("sketch"), F.max("digest").alias("digest"))
        .selectExpr("node_id", "sketch", "xxhash64(sketch) != digest AS changed")
    )
