"""Top-k, row numbers and running totals that never move a large input into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    split,
)

from cinetally.storage.scratch import checkpoint

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, order_by: SortOrder, k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order_by``, with a 1-based ``rank``.

    Each task keeps only its local top ``k``, and the window runs on just the final ``k`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.withColumn("rank", row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark applies the limit in each task before the shuffle, so a skewed
    group shuffles only ``k`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_row_numbers(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort ``df`` and prepend ``sort_no``, a consecutive 1-based row number."""
    sorted_df = _materialize_range_partitions(df, order_by)
    partition_stats = _collect_partition_stats(sorted_df)
    return sorted_df.select(_global_row_number(partition_stats), *df.columns)


def with_running_total(df: DataFrame, order_by: SortOrder, value_col: str) -> DataFrame:
    """Like :func:`with_row_numbers`, adding the ``running_total`` of the non-null ``value_col``."""
    sorted_df = _materialize_range_partitions(df, order_by)
    partition_stats = _collect_partition_stats(
        sorted_df, F.sum(value_col).alias("total")
    )
    partition_window = Window.partitionBy("_range").orderBy("_place")
    local_totals = sorted_df.withColumn(
        "_within",
        F.sum(value_col).over(
            partition_window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    prefix_sums = accumulate((stats["total"] for stats in partition_stats), initial=0)
    offset = _lookup_by_partition(
        partition_stats, prefix_sums, dict(local_totals.dtypes)["_within"]
    )
    return local_totals.select(
        _global_row_number(partition_stats),
        *df.columns,
        (offset + col("_within")).alias("running_total"),
    )


def _materialize_range_partitions(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort into range partitions and checkpoint, as recomputation could sample different bounds."""
    return checkpoint(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )


def _collect_partition_stats(sorted_df: DataFrame, *extra_aggs: Column) -> list:
    """Collect one row of statistics per partition, in partition order.

    Returns an empty list for a single partition, which needs no offsets.
    """
    if sorted_df.rdd.getNumPartitions() <= 1:
        return []
    stats_df = sorted_df.groupBy("_range").agg(
        F.min("_place").alias("first_place"), count("*").alias("size"), *extra_aggs
    )
    return sorted(stats_df.collect())


def _lookup_by_partition(partition_stats: list, values, data_type: str) -> Column:
    """Look up the value for each row's partition in a single constant array."""
    value_by_partition = {
        stats["_range"]: value for stats, value in zip(partition_stats, values)
    }
    values_csv = ",".join(
        str(value_by_partition.get(i, 0))
        for i in range(max(value_by_partition, default=0) + 1)
    )
    return split(lit(values_csv), ",").cast(f"array<{data_type}>")[col("_range")]


def _global_row_number(partition_stats: list) -> Column:
    start_indices = accumulate((stats["size"] for stats in partition_stats), initial=0)
    offsets = (
        start - stats["first_place"]
        for start, stats in zip(start_indices, partition_stats)
    )
    return (
        col("_place") + _lookup_by_partition(partition_stats, offsets, "bigint") + 1
    ).alias("sort_no")
