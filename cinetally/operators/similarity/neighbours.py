"""Neighbour lists, recommendations and clusters derived from similar film pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_if, desc, expr, struct, when

from cinetally.functions.genres import genres_overlap
from cinetally.operators.graph.components import connected_components
from cinetally.operators.partitioning import (
    join_dimension,
    sized_for_join,
    compute_task_count,
)
from cinetally.operators.ranking import top_k_per_group
from cinetally.operators.ratings import MIN_GOOD_RATING, filter_valid_ratings
from cinetally.operators.similarity import sums
from cinetally.storage.scratch import checkpoint

# Weights are rounded for comparison so that floating-point summation order cannot affect ranking.
_WEIGHT_DECIMALS = 6

_MIN_RATINGS_PER_TASK = 10_000
_MOST_RATINGS_PER_TASK = 100_000


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions as ``item_id, similar_id, score, support``."""
    return pairs.selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item_id, similar_id)",
        "score",
        "support",
    )


def get_item_neighbours(pairs: DataFrame, item_id: int) -> DataFrame:
    """Return ``item_id, score, support`` for every film paired with the given one."""
    is_item_a = col("item_a") == item_id
    neighbour_id = when(is_item_a, col("item_b")).otherwise(col("item_a"))
    return pairs.filter(is_item_a | (col("item_b") == item_id)).select(
        neighbour_id.alias("item_id"), "score", "support"
    )


def filter_shared_genre(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the pairs whose films have a genre in common."""
    with_genres = pairs
    for side in "ab":
        genres = catalog.select("item_id", "genres").toDF(
            f"item_{side}", f"genres_{side}"
        )
        with_genres = join_dimension(with_genres, genres, f"item_{side}", "inner")
    same_genre_pairs = with_genres.filter(
        genres_overlap(col("genres_a"), col("genres_b"))
    )
    return same_genre_pairs.select(pairs.columns)


def build_neighbour_lists(pairs: DataFrame, k: int = 10) -> DataFrame:
    """Return ``item_id, rank, similar_id, score, support`` for each film's ``k`` nearest neighbours."""
    # Add the rounded score as a column so it is computed once per row, not once per comparison.
    directed_pairs = symmetrize_pairs(pairs).withColumn("merit", sums.rounded_score())
    order = [desc("merit"), desc("support"), "similar_id"]
    ranked = top_k_per_group(directed_pairs, "item_id", order, k)
    return ranked.select("item_id", "rank", "similar_id", "score", "support")


def recommend(ratings: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """Return ``user_id, rank, item_id, weight`` for each user's top ``k`` unrated films by weight.

    Every good rating adds the score of each of its film's neighbours to that neighbour's weight.
    Ratings are repartitioned by user before the neighbour join, so the far more numerous candidate
    rows are exploded, aggregated and ranked within the user's partition.
    """
    valid_ratings = filter_valid_ratings(ratings)
    task_count = compute_task_count(
        ratings.sparkSession,
        valid_ratings.count(),
        _MIN_RATINGS_PER_TASK,
        _MOST_RATINGS_PER_TASK,
    )
    rated_items = valid_ratings.groupBy("user_id", "item_id").agg(
        count_if(col("rating") >= MIN_GOOD_RATING).alias("likes")
    )
    neighbour_lists = neighbours.groupBy("item_id").agg(
        collect_list(struct("similar_id", "score")).alias("votes")
    )
    # Each rated film emits a null-score marker for itself, which excludes it from the results.
    rated_marker_sql = (
        "array(named_struct('similar_id', item_id, 'score', double(NULL)))"
    )
    candidates_sql = f"if(likes > 0 AND votes IS NOT NULL, concat({rated_marker_sql}, votes), {rated_marker_sql})"
    unrated_items = (
        rated_items.repartition(task_count, "user_id")
        .join(sized_for_join(neighbour_lists), "item_id", "left")
        .selectExpr("user_id", "likes", f"inline({candidates_sql}) AS (item_id, score)")
        .groupBy("user_id", "item_id")
        .agg(
            expr("sum(likes * score) AS weight"),
            expr("bool_or(score IS NULL) AS is_rated"),
        )
        .filter("NOT is_rated")
        .withColumn("merit", F.round("weight", _WEIGHT_DECIMALS))
    )
    ranked = top_k_per_group(unrated_items, "user_id", [desc("merit"), "item_id"], k)
    return ranked.select("user_id", "rank", "item_id", "weight")


def find_clusters(pairs: DataFrame) -> DataFrame:
    """Return ``item_id, cluster_id, cluster_size`` for the connected components of the pair graph."""
    edges = checkpoint(
        pairs.selectExpr("item_a AS src", "item_b AS dst").hint("rebalance")
    )
    return connected_components(edges).toDF("item_id", "cluster_id", "cluster_size")
