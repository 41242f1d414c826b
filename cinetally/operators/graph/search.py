"""Single-source and multi-source breadth-first search."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    sequence,
)

from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.operators.ranking import top_k
from cinetally.storage import files
from cinetally.storage.scratch import (
    checkpoint,
    checkpoint_with_count,
    new_scratch_path,
)
from cinetally.storage.versioned import VersionedTable

MAX_DEPTH = 10

_MASK_BITS = 64
_SEARCH_MARKER_PREFIX = "_SEARCH_"

log = logging.getLogger(__name__)


def breadth_first_search(
    graph: PartitionedEdges,
    source: int,
    max_depth: int = MAX_DEPTH,
    *,
    target: int | None = None,
    with_paths: bool = False,
    progress: str | None = None,
) -> DataFrame:
    """Return ``node_id, distance, directions`` for nodes within ``max_depth`` hops of ``source``.

    ``directions`` counts the edges into a node from the previous level, including duplicates.
    ``with_paths`` adds a shortest ``path``, breaking ties by the smallest predecessor at each step.
    The search stops early at a level that is empty or contains ``target``.

    Each completed level is written to the ``progress`` directory. A later call with the same graph,
    source and directory resumes after the last completed level. Using the directory for a different
    search raises ``ValueError``.
    """
    spark = graph.out_degrees.sparkSession
    if progress is not None:
        _claim_progress_dir(
            spark, progress, f"{source}_{with_paths:d}_{graph.fingerprint}"
        )
    levels = VersionedTable(
        spark, progress or new_scratch_path(spark, "search"), compact_after=None
    )
    depth = levels.latest_version()
    if depth is None:
        initial_frontier = spark.range(source, source + 1, numPartitions=1).selectExpr(
            "id AS node_id",
            "0 AS distance",
            "0L AS directions",
            *["array(id) path"] * with_paths,
        )
        levels.append(initial_frontier, version=0)
        depth = 0
        metrics = {"size": 1, "hits": int(source == target)}
    else:
        metrics = levels.read_change(depth).agg(*_level_metrics(target)).first()

    while depth < max_depth and metrics["size"] and not metrics["hits"]:
        path_bytes = with_paths * metrics["size"] * (depth + 1) * 8
        neighbours = _aggregate_messages(
            graph.send_measured(levels.read_change(depth), metrics["size"], path_bytes)
        )
        unvisited = neighbours.join(
            levels.read().select("node_id"), "node_id", "left_anti"
        )
        observation = Observation()
        depth += 1
        levels.append(unvisited.observe(observation, *_level_metrics(target)), depth)
        metrics = observation.get
        log_args = source, depth, metrics["size"], metrics["edges"] or 0
        log.info(
            "search from %d, level %d: %d new nodes, reached over %d edges", *log_args
        )
    return levels.read(max_depth)


def _claim_progress_dir(spark: SparkSession, progress: str, search_id: str) -> None:
    """Write this search's marker file, or raise if the directory is non-empty and lacks it."""
    marker = f"{_SEARCH_MARKER_PREFIX}{search_id}"
    existing_names = [
        path.split("/")[-1] for path in files.glob(spark, files.join(progress, "*"))
    ]
    if marker not in existing_names:
        if existing_names:
            raise ValueError(f"{progress} holds the progress of another search")
        files.touch(spark, files.join(progress, marker))


def _level_metrics(target: int | None) -> list[Column]:
    return [
        count("*").alias("size"),
        count_if(col("node_id") == target).alias("hits"),
        F.sum("directions").alias("edges"),
    ]


def expand_frontier(graph: PartitionedEdges, frontier: DataFrame) -> DataFrame:
    """Return one row per node one hop from the frontier, including already visited nodes."""
    return _aggregate_messages(graph.send(frontier))


def _aggregate_messages(messages: DataFrame) -> DataFrame:
    agg_exprs = [
        expr("min(distance) + 1 AS distance"),
        expr("sum(weight) AS directions"),
    ]
    if "path" in messages.columns:
        agg_exprs.append(expr("array_append(min_by(path, node_id), dst) AS path"))
    return messages.groupBy("dst").agg(*agg_exprs).withColumnRenamed("dst", "node_id")


def compute_separation(
    graph: PartitionedEdges, source: int, target: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return a single row of ``source_id, target_id, distance, directions``.

    If ``target`` is unreachable within ``max_depth``, ``distance`` is null and ``directions`` is 0.
    """
    visited = breadth_first_search(graph, source, max_depth, target=target)
    return visited.filter(col("node_id") == target).agg(
        lit(source).cast("bigint").alias("source_id"),
        lit(target).cast("bigint").alias("target_id"),
        F.min("distance").alias("distance"),
        expr("coalesce(sum(directions), 0) AS directions"),
    )


def compute_level_profile(
    graph: PartitionedEdges, source: int, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Count nodes and outgoing edges per BFS level, as ``distance, node_count, out_edges``."""
    return (
        breadth_first_search(graph, source, max_depth)
        .join(graph.out_degrees, "node_id", "left")
        .groupBy("distance")
        .agg(
            count("*").alias("node_count"),
            expr("coalesce(sum(out_edges), 0) AS out_edges"),
        )
    )


def compute_hub_closeness(
    graph: PartitionedEdges, hub_count: int = 16, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Return the reachable node count and mean and max distance for the top nodes by out-degree.

    The searches run as one multi-source BFS. Each hub is assigned one bit of a bitmask, and a node
    propagates only the bits it has just received for the first time.
    """
    if not 0 < hub_count <= _MASK_BITS:
        raise ValueError(f"hub_count must be between 1 and {_MASK_BITS}")
    hubs = checkpoint(
        top_k(graph.out_degrees, [desc("out_edges"), "node_id"], hub_count)
    )
    initial_frontier = hubs.selectExpr(
        "node_id", "shiftleft(1L, rank - 1) AS searches", "0 AS distance"
    )
    visited = _multi_source_bfs(graph, initial_frontier, max_depth)
    hub_stats = (
        visited.filter("distance > 0")
        .withColumn("rank", explode(sequence(lit(1), lit(hub_count))))
        .filter("bit_get(searches, rank - 1) = 1")
        .groupBy("rank")
        .agg(
            count("*").alias("reached"),
            avg("distance").alias("mean_distance"),
            F.max("distance").alias("max_distance"),
        )
    )
    return hubs.join(hub_stats, "rank", "left").fillna(0, ["reached"]).drop("rank")


def _multi_source_bfs(
    graph: PartitionedEdges, initial_frontier: DataFrame, max_depth: int
) -> DataFrame:
    """Run several searches at once and return ``node_id, searches, distance``.

    ``searches`` is the bitmask of the searches that first reach the node at that distance.
    """
    levels = [initial_frontier]
    while len(levels) <= max_depth:
        messages = graph.send(levels[-1]).selectExpr(
            "dst AS node_id",
            "searches AS arriving",
            "0L AS earlier",
            "distance + 1 AS distance",
        )
        visited = reduce(DataFrame.union, levels).selectExpr(
            "node_id", "0L", "searches", "distance"
        )
        frontier, frontier_size = checkpoint_with_count(
            messages.union(visited)
            .groupBy("node_id")
            .agg(
                expr("bit_or(arriving) & ~bit_or(earlier) AS searches"),
                F.max("distance").alias("distance"),
            )
            .filter("searches != 0")
        )
        if not frontier_size:
            break
        levels.append(frontier)
    return reduce(DataFrame.union, levels)
