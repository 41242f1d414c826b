"""Exact top-k inner product search between two vector tables, both of which may be large."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import desc, expr

from cinetally.operators.factors.kernels import top_k_in_tile
from cinetally.operators.partitioning import compute_task_count
from cinetally.operators.ranking import top_k_per_group

TILE_SIZE = 100_000

_MIN_QUERIES_PER_TASK = 2_000


def find_top_k_matches(
    queries: DataFrame,
    targets: DataFrame,
    excluded: DataFrame,
    k: int,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``query_id, target_ids, scores`` with each query's top ``k`` targets, best first.

    ``queries`` and ``targets`` hold ``id, factors``; ``excluded`` holds the ``query_id, target_id``
    pairs to skip. Both sides are hash-partitioned into blocks of up to roughly ``tile_size``
    vectors, and each task multiplies one query block by one target block. The full score matrix is
    never materialized: each tile emits one list per query. Exclusions are applied before top-k
    selection, so a long rating history does not shorten the result.
    """
    spark = queries.sparkSession
    query_count = queries.count()
    num_query_blocks = max(
        math.ceil(query_count / tile_size),
        compute_task_count(spark, query_count, _MIN_QUERIES_PER_TASK, tile_size),
    )
    num_target_blocks = max(1, math.ceil(targets.count() / tile_size))
    num_tasks = compute_task_count(
        spark, num_query_blocks * num_target_blocks, least_per_task=1, most_per_task=1
    )

    def assign_tiles(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_replicas: int,
    ) -> DataFrame:
        # The aliases avoid ambiguous column references when both sides come from the same table.
        return vectors.selectExpr(
            "id AS id",
            "factors AS factors",
            f"pmod(xxhash64(id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {other_block_col}",
        )

    def group_by_tile(df: DataFrame) -> GroupedData:
        task_id = expr(
            f"int((query_block * {num_target_blocks} + target_block) % {num_tasks})"
        )
        partitioned_df = df.withColumn("task", task_id).repartitionById(
            num_tasks, "task"
        )
        return partitioned_df.groupBy("task", "query_block", "target_block")

    exclusions = excluded.distinct().selectExpr(
        "query_id AS id",
        "target_id AS excluded",
        # Use an empty array: Spark takes quadratic time to convert consecutive null arrays to Arrow.
        "array() AS factors",
        f"pmod(xxhash64(query_id), {num_query_blocks}) AS query_block",
        f"pmod(xxhash64(target_id), {num_target_blocks}) AS target_block",
    )
    query_side = assign_tiles(
        queries, "query_block", num_query_blocks, "target_block", num_target_blocks
    )
    target_side = assign_tiles(
        targets, "target_block", num_target_blocks, "query_block", num_query_blocks
    )
    tile_matches = (
        group_by_tile(query_side.unionByName(exclusions, allowMissingColumns=True))
        .cogroup(group_by_tile(target_side))
        .applyInArrow(
            lambda left, right: top_k_in_tile(left, right, k),
            "query_id bigint, target_ids array<bigint>, scores array<double>",
        )
    )
    return (
        tile_matches if num_target_blocks == 1 else _merge_top_k_lists(tile_matches, k)
    )


def _merge_top_k_lists(tile_matches: DataFrame, k: int) -> DataFrame:
    """Merge per-tile results into one top-k list per query, keeping queries with no matches."""
    candidates = tile_matches.selectExpr(
        "query_id", "inline_outer(arrays_zip(target_ids, scores)) AS (id, score)"
    )
    top_matches = top_k_per_group(candidates, "query_id", [desc("score"), "id"], k)
    ranked_expr = "sort_array(collect_list(struct(rank, id, score)) FILTER (WHERE id IS NOT NULL))"
    return (
        top_matches.groupBy("query_id")
        .agg(expr(ranked_expr).alias("ranked"))
        .selectExpr("query_id", "ranked.id AS target_ids", "ranked.score AS scores")
    )
