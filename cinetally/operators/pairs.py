"""Skew-resistant self-join on a group key that splits large groups across tasks.

A group of n rows has about n * n / 2 pairs, so one very active user can dominate the workload.
Adaptive query execution misses this because it detects skew from the join's input size. Large
groups are therefore hashed into blocks, and each combination of two blocks (a tile) is a separate
join key. A tile yields at most about ``block_size ** 2`` pairs, regardless of group size.

Callers aggregate the pairs immediately, so they are generated and summed within one whole-stage
codegen loop and only partial aggregates reach the next shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from cinetally.operators.partitioning import (
    broadcast_if_small,
    get_shuffle_partitions,
    compute_task_count,
)
from cinetally.storage.scratch import checkpoint_with_count

BLOCK_SIZE = 128

_MIN_PAIRS_PER_TASK = 50_000
_MAX_PAIRS_PER_TASK = 20_000_000

# Small tasks keep their partial aggregates in the CPU cache, but the task count must stay moderate.
_FAST_PAIRS_PER_TASK = 300_000
_MAX_FAST_WAVES = 8


def generate_pairs(
    df: DataFrame,
    group_col: str,
    member_col: str,
    lead: str | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Pair rows within a group whose ``member_col`` differs, suffixing columns ``_a`` and ``_b``.

    The smaller member is on side ``a``. If ``lead`` names a boolean column, only pairs where it is
    true for at least one row are generated, which reduces the work accordingly. ``df`` is scanned
    several times, so it should be a stored table or a checkpoint.
    """
    # Without a lead column, two different blocks are joined in only one of their two orders.
    dedup_condition = f"NOT {lead}_b" if lead else "block_a < block_b"
    condition = f"{member_col}_a < {member_col}_b OR ({member_col}_a > {member_col}_b AND {dedup_condition})"
    return generate_pairs_where(df, group_col, member_col, condition, lead, block_size)


def generate_pairs_where(
    df: DataFrame,
    group_col: str,
    member_col: str,
    condition: str,
    lead: str | None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Like :func:`generate_pairs`, but pair lead rows ``a`` with any row ``b`` on ``condition``.

    After filtering, the sides are swapped where needed to put the smaller member first.
    """
    blocked_df, pair_count = _with_block_counts(df, group_col, lead, block_size)
    task_count = _get_pair_task_count(df.sparkSession, pair_count)
    payload_cols = [name for name in df.columns if name != group_col]
    join_keys = [group_col, "block_a", "block_b"]
    block_expr = f"int(pmod(xxhash64({member_col}), block_count))"

    def replicate_to_tiles(
        side_df: DataFrame, side: str, other_side: str, start: str, stop: str
    ) -> DataFrame:
        return side_df.selectExpr(
            group_col,
            f"{block_expr} AS block_{side}",
            f"explode(sequence({start}, {stop})) AS block_{other_side}",
            *(f"{name} AS {name}_{side}" for name in payload_cols),
        ).repartition(task_count, *join_keys)

    max_block_expr = "block_count - 1"
    left = replicate_to_tiles(
        blocked_df.filter(lead or "true"),
        "a",
        "b",
        "0" if lead else block_expr,
        max_block_expr,
    )
    right = replicate_to_tiles(
        blocked_df, "b", "a", "0", max_block_expr if lead else block_expr
    )
    is_ordered = f"{member_col}_a < {member_col}_b"
    return (
        left.join(right.hint("merge"), join_keys)
        .filter(condition)
        .selectExpr(
            group_col,
            *(
                f"if({is_ordered}, {name}_a, {name}_b) AS {name}_a"
                for name in payload_cols
            ),
            *(
                f"if({is_ordered}, {name}_b, {name}_a) AS {name}_b"
                for name in payload_cols
            ),
        )
    )


def _get_pair_task_count(spark: SparkSession, pair_count: float) -> int:
    fast_task_count = min(
        math.ceil(pair_count / _FAST_PAIRS_PER_TASK),
        _MAX_FAST_WAVES * get_shuffle_partitions(spark),
    )
    return max(
        fast_task_count,
        compute_task_count(spark, pair_count, _MIN_PAIRS_PER_TASK, _MAX_PAIRS_PER_TASK),
    )


def _with_block_counts(
    df: DataFrame, group_col: str, lead: str | None, block_size: int
) -> tuple[DataFrame, float]:
    """Return ``df`` with each group's ``block_count``, and the estimated total number of pairs."""
    pair_count_expr = (
        f"double(count(*)) * count_if({lead})"
        if lead
        else "double(count(*)) * count(*) / 2"
    )
    observation = Observation()
    large_groups, large_group_count = checkpoint_with_count(
        df.groupBy(group_col)
        .agg(
            expr(f"int(ceil(count(*) / {block_size})) AS block_count"),
            expr(f"{pair_count_expr} pairs"),
        )
        .observe(observation, F.sum("pairs").alias("pairs"))
        .filter("block_count > 1")
        .drop("pairs")
    )
    blocked_df = df.join(
        broadcast_if_small(large_groups, large_group_count), group_col, "left"
    )
    return blocked_df.fillna(1, ["block_count"]), observation.get["pairs"] or 0
