"""Partitioning helpers: task counts, size-checked broadcasts and joins on skewed keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    count,
    lit,
    octet_length,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from cinetally.storage.scratch import checkpoint_with_metrics

MAX_BROADCAST_BYTES = 48 * 2**20

_BYTES_PER_ROW = 32
_BYTES_PER_VALUE = 8

# By default Spark does not create input splits smaller than 4 MB.
_LEAST_BYTES_PER_SPLIT = 4 * 2**20
_LEAST_BYTES_PER_TASK = 300_000

_ANY_PARTITION_COUNT = 2**24


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count or the default parallelism, if larger."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def compute_task_count(
    spark: SparkSession, work: float, least_per_task: int, most_per_task: int
) -> int:
    """Return the task count for ``work``: one per core, unless tasks would be too small or large.

    The minimum is two, because Spark may reshuffle a single partition before a join.
    """
    useful_parallelism = min(
        math.ceil(work / least_per_task), spark.sparkContext.defaultParallelism
    )
    return max(useful_parallelism, math.ceil(work / most_per_task), 2)


def repartition_if_small(source: DataFrame, *keys: str) -> DataFrame:
    """Repartition a source that has too few input splits to use all cores.

    Intended for a scan followed by expensive per-row work. Large sources are not shuffled, so skew
    in ``keys`` is harmless.
    """
    cores = source.sparkSession.sparkContext.defaultParallelism
    size_bytes = int(source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    split_count = size_bytes // _LEAST_BYTES_PER_SPLIT + 1
    task_count = min(cores, size_bytes // _LEAST_BYTES_PER_TASK)
    return (
        source.repartition(task_count, *keys)
        if task_count >= 2 * split_count
        else source
    )


def fits_broadcast(rows: DataFrame, row_count: int, payload_bytes: int = 0) -> bool:
    """Return whether a DataFrame with a known row count is small enough to broadcast.

    ``payload_bytes`` is the total size of its string, binary and array values, if any.
    """
    row_bytes = _BYTES_PER_ROW + _BYTES_PER_VALUE * len(rows.columns)
    return row_count * row_bytes + payload_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    rows: DataFrame, row_count: int, payload_bytes: int = 0
) -> DataFrame:
    """Add a broadcast hint if :func:`fits_broadcast` allows it; otherwise return ``rows`` as is."""
    return broadcast(rows) if fits_broadcast(rows, row_count, payload_bytes) else rows


def sized_for_join(rows: DataFrame) -> DataFrame:
    """Materialize ``rows``, measure their size and apply :func:`broadcast_if_small`.

    Spark cannot tell at planning time that a filter or aggregate of a large table is small. By the
    time runtime statistics are available, it has already shuffled the other side of the join.
    """
    payload_bytes = sum(
        (_estimate_payload_bytes(rows[f.name], f.dataType) for f in rows.schema), lit(0)
    )
    checkpointed, metrics = checkpoint_with_metrics(
        rows, count=count("*"), payload=F.sum(payload_bytes)
    )
    return broadcast_if_small(checkpointed, metrics["count"], metrics["payload"] or 0)


def _estimate_payload_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes, excluding its fixed-width slot in a row or array."""
    zero = lit(0).cast("bigint")

    def estimate_element_bytes(element: Column, element_type: DataType) -> Column:
        return _estimate_payload_bytes(element, element_type) + _BYTES_PER_VALUE

    if isinstance(kind, StringType | BinaryType):
        return coalesce(octet_length(value), zero)
    if isinstance(kind, StructType):
        return sum(
            (
                estimate_element_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    if isinstance(kind, ArrayType):
        total = aggregate(
            value,
            zero,
            lambda acc, x: acc + estimate_element_bytes(x, kind.elementType),
        )
        return coalesce(total, zero)
    return zero


def join_dimension(
    facts: DataFrame, dimension: DataFrame, key: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    Spark broadcasts a small dimension. With a large one, adaptive query execution splits the skewed
    partitions of ``facts``, but only if both sides come directly from a shuffle, and a dimension
    that was just grouped by the join key does not. A no-op coalesce hides that partitioning from
    the planner.
    """
    return facts.join(dimension.coalesce(_ANY_PARTITION_COUNT), key, how)
