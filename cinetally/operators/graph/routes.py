"""Pre-partitioned, cached edges for iterative message-passing algorithms."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    ceil,
    col,
    count_if,
    shiftright,
    xxhash64,
)

from cinetally.operators.graph.degrees import out_degrees
from cinetally.operators.partitioning import (
    broadcast_if_small,
    fits_broadcast,
    compute_task_count,
)
from cinetally.storage.scratch import checkpoint, checkpoint_with_metrics

SLICE_SIZE = 100_000

_MIN_EDGES_PER_TASK = 20_000
_MAX_EDGES_PER_TASK = 2_000_000


class PartitionedEdges:
    """Edges partitioned and sorted by source node, and cached for the duration of a ``with`` block.

    Each iteration then shuffles only node values and partially aggregated messages, never the
    edges. To avoid skew, the edges of a hub (a node with more than ``slice_size`` outgoing edges)
    are salted into slices that go to different tasks, and the hub's value is replicated to each
    slice. Lost cache blocks are recomputed.

    Duplicate edges are merged by summing their ``weight``, which defaults to 1 if the column is
    absent. ``fingerprint`` identifies the graph regardless of edge order. ``tasks`` is the number
    of partitions, each with at most about ``task_size`` edges.
    """

    def __init__(
        self,
        edges: DataFrame,
        slice_size: int = SLICE_SIZE,
        task_size: int = _MAX_EDGES_PER_TASK,
    ) -> None:
        is_hub = col("out_edges") > slice_size
        checksum = F.sum(shiftright(xxhash64("src", "dst"), 32)).alias("checksum")
        degrees, metrics = checkpoint_with_metrics(
            out_degrees(edges, checksum),
            edges=F.sum("out_edges"),
            hubs=count_if(is_hub),
            checksum=bit_xor(xxhash64("node_id", "checksum")),
        )
        self.out_degrees = degrees.drop("checksum")
        self.fingerprint = (
            f"{metrics['edges'] or 0}_{(metrics['checksum'] or 0) % 2**64:016x}"
        )
        self.tasks = compute_task_count(
            edges.sparkSession, metrics["edges"] or 0, _MIN_EDGES_PER_TASK, task_size
        )
        weight_expr = "weight" if "weight" in edges.columns else "1L AS weight"
        keyed_edges = edges.filter("dst IS NOT NULL").selectExpr(
            "src AS node_id", "dst", weight_expr
        )
        self._hubs = None
        self._key = ["node_id"]
        if metrics["hubs"]:
            slice_count = ceil(col("out_edges") / slice_size).alias("slices")
            hubs = checkpoint(
                self.out_degrees.filter(is_hub).select("node_id", slice_count)
            )
            self._hubs = broadcast_if_small(hubs, metrics["hubs"])
            self._key.append("slice")
            keyed_edges = self._sliced(keyed_edges, "pmod(xxhash64(dst), slices)")
            # Pre-aggregate hub edges: only a hub can have enough duplicates to create a hot key.
            hub_edges = _sum_edge_weights(keyed_edges.filter("slices > 1"), self._key)
            keyed_edges = (
                keyed_edges.filter("slices = 1")
                .select(hub_edges.columns)
                .union(hub_edges)
            )
        partitioned = keyed_edges.repartition(self.tasks, *self._key)
        self._edges = _sum_edge_weights(partitioned, self._key).sortWithinPartitions(
            *self._key
        )

    def __enter__(self) -> PartitionedEdges:
        self._edges.persist(StorageLevel.MEMORY_AND_DISK).count()
        return self

    def __exit__(self, *exc_info) -> None:
        self._edges.unpersist()

    def send(self, nodes: DataFrame) -> DataFrame:
        """Join rows keyed by ``node_id`` to each distinct ``dst``, with the edge's ``weight``."""
        if self._hubs is not None:
            nodes = self._sliced(nodes, "explode(sequence(0L, slices - 1))").drop(
                "slices"
            )
        partitioned = nodes.repartition(self.tasks, *self._key).hint("merge")
        return self._edges.join(partitioned, self._key).drop("slice")

    def send_measured(
        self, nodes: DataFrame, row_count: int, payload_bytes: int = 0
    ) -> DataFrame:
        """Like :meth:`send`, but broadcast ``nodes`` if their known size is small enough."""
        if not fits_broadcast(nodes, row_count, payload_bytes):
            return self.send(nodes)
        return self._edges.join(broadcast(nodes), "node_id").drop("slice")

    def _sliced(self, df: DataFrame, slice_expr: str) -> DataFrame:
        with_slice_counts = df.join(self._hubs, "node_id", "left").fillna(1, ["slices"])
        return with_slice_counts.selectExpr(
            *df.columns, "slices", f"{slice_expr} AS slice"
        )


def _sum_edge_weights(edges: DataFrame, key_cols: list[str]) -> DataFrame:
    return edges.groupBy(*key_cols, "dst").agg(F.sum("weight").alias("weight"))
