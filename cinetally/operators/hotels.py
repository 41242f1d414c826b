"""Hotel review aggregations. Names are not normalized, and null is treated as a distinct value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from cinetally.operators.partitioning import join_dimension
from cinetally.storage.scratch import checkpoint


def count_by_hotel_and_traveler(reviews: DataFrame) -> DataFrame:
    """Return the ``review_count`` for each observed combination of hotel and traveler type."""
    return reviews.groupBy("hotel_name", "traveler_type").agg(
        count("*").alias("review_count")
    )


def compute_traveler_mix(reviews: DataFrame) -> DataFrame:
    """Return each traveler type's share of a hotel's reviews and its mean valid (1 to 5) score."""
    valid_score = when(col("score").isin(*"12345"), col("score").try_cast("int"))
    traveler_stats = checkpoint(
        reviews.filter("hotel_name IS NOT NULL")
        .groupBy("hotel_name", "traveler_type")
        .agg(count("*").alias("review_count"), avg(valid_score).alias("mean_score"))
    )
    hotel_totals = traveler_stats.groupBy("hotel_name").agg(
        F.sum("review_count").alias("hotel_reviews")
    )
    return join_dimension(traveler_stats, hotel_totals, "hotel_name").select(
        "hotel_name",
        "traveler_type",
        "review_count",
        expr("review_count / hotel_reviews AS hotel_share"),
        "mean_score",
    )
