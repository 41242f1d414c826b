"""Graph search jobs over adjacency list files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.graph import search
from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.sources.adjacency import read_edges
from cinetally.sources.sinks import write_table
from cinetally.storage import files


def degrees_of_separation(
    spark: SparkSession,
    path: str,
    source: int,
    target: int,
    max_depth: int = search.MAX_DEPTH,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find the hop distance between two nodes and the number of edges that reach the target."""
    with PartitionedEdges(read_edges(spark, path, rejects, strict)) as edges:
        return search.compute_separation(edges, source, target, max_depth)


def bfs_distances(
    spark: SparkSession,
    path: str,
    output: str,
    source: int,
    max_depth: int = search.MAX_DEPTH,
    progress: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every node's distance from a source node as a table.

    Completed BFS levels are checkpointed to ``progress``, by default ``<output>-levels``. After an
    interruption, rerunning the same command resumes from the last completed level.
    """
    files.require_absent(spark, output)
    checkpoint_dir = progress or f"{output.rstrip('/')}-levels"
    with PartitionedEdges(read_edges(spark, path, rejects, strict)) as edges:
        visited_df = search.breadth_first_search(
            edges, source, max_depth, progress=checkpoint_dir
        )
    return write_table(visited_df.select("node_id", "distance"), output)
