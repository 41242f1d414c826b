"""Generate recommendations and find similar items with a trained model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    when,
)

from cinetally.functions import reports
from cinetally.functions.numbers import dot_product
from cinetally.operators.factors.matching import find_top_k_matches
from cinetally.operators.factors.model import ITEM, USER, RatingModel
from cinetally.operators.partitioning import join_dimension, sized_for_join
from cinetally.operators.ranking import with_row_numbers, top_k
from cinetally.operators.ratings import filter_valid_ratings, with_titles

HISTORY, RECOMMENDED = "history", "recommended"


def recommend_items_for_user(
    model: RatingModel,
    ratings: DataFrame,
    catalog: DataFrame,
    user_id: int,
    k: int = 10,
) -> DataFrame:
    """Return ``section, row_no, item_id, title, rating, score`` for one user.

    The ``history`` section lists the user's ratings. The ``recommended`` section lists the ``k``
    highest-scoring items, including those already rated, and is empty for a user not in the model.
    """
    user_rows = model.of_kind(USER).filter(col("id") == user_id).collect()
    user_factors = lit(user_rows[0].factors if user_rows else None).cast(
        "array<double>"
    )
    scores = (
        model.of_kind(ITEM)
        .select(col("id").alias("item_id"), "factors", user_factors.alias("taste"))
        .select(
            "item_id",
            dot_product("taste", "factors", model.settings.rank).alias("score"),
        )
    )
    user_ratings = (
        filter_valid_ratings(ratings)
        .filter(col("user_id") == user_id)
        .select("item_id", "rating")
    )
    # The last sort key only prevents skew, by letting the sort split duplicate ratings across tasks.
    scored_ratings = join_dimension(
        user_ratings.withColumn("copy", monotonically_increasing_id()),
        scores,
        "item_id",
    )
    history = with_row_numbers(
        scored_ratings, ["item_id", "rating", "copy"]
    ).selectExpr(
        f"'{HISTORY}' AS section",
        "int(sort_no) AS row_no",
        "item_id",
        "rating",
        "score",
    )
    recommended = (
        top_k(scores, [desc("score"), "item_id"], k)
        .filter("score IS NOT NULL")
        .selectExpr(f"'{RECOMMENDED}'", "rank", "item_id", "double(NULL)", "score")
    )
    return with_titles(history.union(recommended), catalog)


def build_user_report(
    recommendations: DataFrame, user_id: int, k: int = 10
) -> DataFrame:
    """Format the output of :func:`recommend_items_for_user` as ``section, row_no, report_line``.

    Each section's heading is row 0.
    """
    headings = {
        HISTORY: reports.history_heading(user_id),
        RECOMMENDED: reports.recommendations_heading(k),
    }
    report_line = when(col("section") == HISTORY, reports.rated_film_line()).otherwise(
        reports.recommended_film_line()
    )
    report_df = recommendations.select(
        "section", "row_no", report_line.alias("report_line")
    )
    single_row_df = recommendations.sparkSession.range(1, numPartitions=1)
    for section, heading in headings.items():
        report_df = report_df.union(single_row_df.select(lit(section), lit(0), heading))
    return report_df.orderBy("section", "row_no")


def find_top_k_unrated(
    users: DataFrame, items: DataFrame, ratings: DataFrame, k: int
) -> DataFrame:
    """Run :func:`find_top_k_matches` on user and item factors, excluding already rated items."""
    rated_pairs = filter_valid_ratings(ratings).selectExpr(
        "user_id AS query_id", "item_id AS target_id"
    )
    return find_top_k_matches(users, items, rated_pairs, k)


def explode_recommendations(matches: DataFrame) -> DataFrame:
    """Explode the output of :func:`find_top_k_unrated` into ``user_id, rank, item_id, score``."""
    exploded_df = matches.select(
        "query_id", "scores", posexplode("target_ids").alias("at", "item_id")
    )
    return exploded_df.selectExpr(
        "query_id AS user_id", "at + 1 AS rank", "item_id", "scores[at] AS score"
    )


def recommend_items_for_all_users(
    model: RatingModel, ratings: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``user_id, rank, item_id, title, score`` for each user's top ``k`` unrated items."""
    matches = find_top_k_unrated(model.of_kind(USER), model.of_kind(ITEM), ratings, k)
    return with_titles(
        explode_recommendations(matches),
        sized_for_join(catalog.select("item_id", "title")),
    )


def similar_items(model: RatingModel, k: int = 10) -> DataFrame:
    """Return each item with its factors and ``k`` nearest items by cosine similarity, best first."""
    items = model.of_kind(ITEM)
    norm = sqrt(dot_product("factors", "factors", model.settings.rank))
    unit_vectors = items.withColumn("length", norm).selectExpr(
        "id", "transform(factors, x -> coalesce(try_divide(x, length), 0)) AS factors"
    )
    self_pairs = items.selectExpr("id AS query_id", "id AS target_id")
    nearest = find_top_k_matches(unit_vectors, unit_vectors, self_pairs, k)
    return items.join(nearest, expr("id = query_id"), "left").selectExpr(
        "id AS item_id",
        "rating_count",
        "factors",
        "coalesce(target_ids, array()) AS similar_ids",
        "coalesce(scores, array()) AS scores",
    )
