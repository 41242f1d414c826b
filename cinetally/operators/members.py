"""Summaries of a social site's members: ``id, name, age, num_friends``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, shiftright

from cinetally.operators import quantiles


def mean_friends_by(members: DataFrame, group_col: str) -> DataFrame:
    """Return ``avg_friends`` per group, truncated toward zero and sorted by ``group_col``."""
    truncated_mean = expr("sum(num_friends) div count(num_friends)")
    return (
        members.groupBy(group_col)
        .agg(truncated_mean.alias("avg_friends"))
        .orderBy(group_col)
    )


def select_age_range(
    members: DataFrame, view_name: str, min_age: int, max_age: int
) -> DataFrame:
    """Register ``members`` as a temporary view and select those in an inclusive age range."""
    members.select("id", "name", "age", "num_friends").createOrReplaceTempView(
        view_name
    )
    return members.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:view) WHERE age BETWEEN :min_age AND :max_age",
        args={"view": view_name, "min_age": min_age, "max_age": max_age},
    )


def summarize_friends_by_age(members: DataFrame) -> DataFrame:
    """Return the exact minimum, median, 90th percentile and maximum friend count for each age."""
    histogram = members.groupBy("age", "num_friends").agg(count("*").alias("frequency"))
    # Bucketing a 32-bit count by its high 16 bits gives at most 65,536 buckets of at most 65,536
    # values each.
    bucket_expr = shiftright("num_friends", 16)
    return (
        quantiles.with_cumulative_positions(
            histogram, "age", "num_friends", bucket_expr
        )
        .groupBy("age")
        .agg(
            F.sum("frequency").alias("people_count"),
            F.min("num_friends").alias("min_friends"),
            quantiles.nearest_rank_percentile("num_friends", 50).alias(
                "median_friends"
            ),
            quantiles.nearest_rank_percentile("num_friends", 90).alias("p90_friends"),
            F.max("num_friends").alias("max_friends"),
        )
    )
