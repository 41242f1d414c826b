"""Exact order statistics computed from histograms, without collecting any group's raw values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cinetally.storage.scratch import checkpoint


def with_cumulative_positions(
    histogram: DataFrame, group_col: str, value_col: str, bucket_expr: Column
) -> DataFrame:
    """Add ``last_position`` and ``group_size`` to a histogram of ``frequency`` by group and value.

    ``last_position`` is the position of the value's last occurrence in its group's ascending order.
    ``bucket_expr`` must be non-decreasing in the value. Frequencies are accumulated within each
    bucket and then across buckets, so a high-cardinality group is spread over many tasks.
    """
    bucketed = checkpoint(histogram.withColumn("_band", bucket_expr))
    group_window = Window.partitionBy(group_col)
    bucket_offsets = (
        bucketed.groupBy(group_col, "_band")
        .agg(F.sum("frequency").alias("_size"))
        .select(
            group_col,
            "_band",
            (F.sum("_size").over(group_window.orderBy("_band")) - col("_size")).alias(
                "_before"
            ),
            F.sum("_size").over(group_window).alias("group_size"),
        )
    )
    position_in_bucket = F.sum("frequency").over(
        Window.partitionBy(group_col, "_band").orderBy(value_col)
    )
    return (
        bucketed.join(bucket_offsets, [group_col, "_band"])
        .withColumn("last_position", col("_before") + position_in_bucket)
        .drop("_band", "_before")
    )


def value_at(value_col: str, position: Column) -> Column:
    """Return an aggregate expression for the group's value at a 1-based position.

    Apply it to the output of :func:`with_cumulative_positions`.
    """
    return F.min(when(col("last_position") >= position, col(value_col)))


def nearest_rank_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the value at rank ``ceil(n * percent / 100)`` (no interpolation)."""
    return value_at(value_col, expr(f"(group_size * {percent} + 99) div 100"))


def median(value_col: str) -> Column:
    """Return an aggregate for the middle value, or the mean of the two middle values."""
    return (
        nearest_rank_percentile(value_col, 50)
        + value_at(value_col, expr("group_size div 2 + 1"))
    ) / 2
