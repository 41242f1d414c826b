"""Connected components by randomized graph contraction.

Each iteration assigns random ranks to the nodes and labels every node with the lowest-ranked node
it is known to be connected to. The edges between different labels form the next, smaller graph.
Even using only direct neighbours, each iteration would remove a constant fraction of the nodes, so
long chains take a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020). Here each task also computes local components within bounded
chunks of its partition, which reduces that to a few iterations.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cinetally.operators.graph import kernels
from cinetally.operators.partitioning import broadcast_if_small, join_dimension
from cinetally.storage.scratch import store, store_counted

CHUNK_SIZE = 1_000_000


def connected_components(edges: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Return ``node_id, component_id, component_size``, ignoring edge direction.

    ``component_id`` is the smallest node id in the component.
    """
    remaining_edges = edges.selectExpr("src", "coalesce(dst, src) AS dst")
    label_history = []
    while True:
        labels = broadcast_if_small(
            *store_counted(
                _compute_local_labels(remaining_edges, len(label_history), chunk_size)
            )
        )
        label_history.append(labels)
        remaining_edges, edge_count = store_counted(
            _contract_edges(labels, remaining_edges)
        )
        if not edge_count:
            break

    final_labels = store(_resolve_final_labels(label_history))
    components = final_labels.groupBy("label").agg(
        F.min("node_id").alias("component_id"), count("*").alias("component_size")
    )
    return join_dimension(final_labels, components, "label").drop("label")


def _compute_local_labels(edges: DataFrame, seed: int, chunk_size: int) -> DataFrame:
    """Return ``node_id, label``, where each label is the id of a node in the same component."""
    label_chunks = partial(kernels.label_chunks, chunk_size=chunk_size)
    return (
        edges.selectExpr(
            "src", "dst", f"xxhash64({seed}, src)", f"xxhash64({seed}, dst)"
        )
        .mapInArrow(label_chunks, "node_id bigint, label bigint")
        .groupBy("node_id")
        .agg(expr(f"min_by(label, xxhash64({seed}, label)) AS label"))
    )


def _contract_edges(labels: DataFrame, edges: DataFrame) -> DataFrame:
    return (
        edges.join(labels.toDF("src", "one"), "src")
        .join(labels.toDF("dst", "other"), "dst")
        .filter("one != other")
        .selectExpr("least(one, other) AS src", "greatest(one, other) AS dst")
        .distinct()
    )


def _resolve_final_labels(label_history: list[DataFrame]) -> DataFrame:
    """Compose the label mappings of all iterations, joining the later, smaller ones first."""
    resolved = label_history[-1]
    for labels in reversed(label_history[:-1]):
        resolved = join_dimension(
            labels, resolved.toDF("label", "final_label"), "label"
        ).selectExpr("node_id", "coalesce(final_label, label) AS label")
    return resolved
