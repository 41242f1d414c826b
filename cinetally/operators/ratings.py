"""Counts, rankings and profiles computed from ratings: ``user_id, item_id, rating, rated_at``.

``catalog`` arguments hold one row per film, as returned by :mod:`cinetally.sources.catalog`.
Where possible, ratings are aggregated before the catalogue join, so that a heavily rated film is
reduced to one row and does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    rint,
    struct,
    when,
)

from cinetally.functions.numbers import is_finite
from cinetally.functions.times import utc_day, truncate_to_utc_month
from cinetally.operators import quantiles
from cinetally.operators.partitioning import join_dimension, sized_for_join
from cinetally.operators.ranking import (
    SortOrder,
    with_row_numbers,
    top_k,
    top_k_per_group,
)
from cinetally.storage.scratch import checkpoint

MIN_GOOD_RATING = 3.0
STUCK_CLIENT_COPIES = 10

# 4,096 registers per sketch, for a standard error of 1.6%.
_RATER_SKETCH_BITS = 12


def _order_by_rating_count_desc() -> SortOrder:
    return [desc("rating_count"), "item_id"]


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``item_id``."""
    return ratings.filter("user_id IS NOT NULL AND item_id IS NOT NULL")


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with non-null ids and a finite rating. Duplicates are kept."""
    return drop_null_ids(ratings).filter(is_finite(col("rating")))


def filter_by_min_rating(
    ratings: DataFrame, min_rating: float = MIN_GOOD_RATING
) -> DataFrame:
    """Return the valid ratings of at least ``min_rating``."""
    return filter_valid_ratings(ratings).filter(col("rating") >= min_rating)


def semi_join_users(ratings: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the ``ratings`` of the users in ``other_df``, without a shuffle if there are few users.

    The result is checkpointed so that a later grouping by user cannot prevent Spark from splitting
    a skewed partition.
    """
    users = sized_for_join(other_df.select("user_id").distinct())
    return checkpoint(ratings.join(users, "user_id", "left_semi"))


def with_titles(
    df: DataFrame, catalog: DataFrame, key: str = "item_id", title_col: str = "title"
) -> DataFrame:
    """Add the film title right after the ``key`` column; null if the film is not in the catalogue."""
    titles = catalog.select(col("item_id").alias(key), col("title").alias(title_col))
    columns = df.columns
    columns.insert(columns.index(key) + 1, title_col)
    return join_dimension(df, titles, key).select(*columns)


def count_by_rating(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` per rating value, including null and NaN, in numeric order."""
    return (
        ratings.groupBy("rating")
        .agg(count("*").alias("rating_count"))
        .orderBy("rating")
    )


def daily_histogram(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` per UTC day (``rated_on``) and finite rating value."""
    return (
        ratings.filter(isnotnull("rated_at") & is_finite(col("rating")))
        .groupBy(utc_day(col("rated_at")).alias("rated_on"), "rating")
        .agg(count("*").alias("rating_count"))
    )


def count_by_item(ratings: DataFrame) -> DataFrame:
    """Return the ``rating_count`` per film, without validating columns other than ``item_id``."""
    with_item_id = ratings.filter("item_id IS NOT NULL")
    return with_item_id.groupBy("item_id").agg(count("*").alias("rating_count"))


def rank_by_popularity(
    ratings: DataFrame, catalog: DataFrame | None = None
) -> DataFrame:
    """Number all films (``sort_no``) by ascending rating count; add titles if given a catalogue."""
    counts = count_by_item(ratings)
    items = counts if catalog is None else with_titles(counts, catalog)
    return with_row_numbers(items, ["rating_count", "item_id"])


def get_top_items(counts: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Return ``rank, item_id, title, rating_count`` for the top ``k`` of :func:`count_by_item`."""
    top_items = top_k(counts, _order_by_rating_count_desc(), k).select(
        "rank", "item_id", "rating_count"
    )
    return with_titles(top_items, catalog).orderBy("rank").limit(k)


def get_top_items_per_genre(
    ratings: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-rated films per genre. A film is ranked in each of its genres."""
    item_counts = count_by_item(ratings).join(catalog, "item_id")
    by_genre = item_counts.withColumn("genre", explode("genres"))
    return top_k_per_group(by_genre, "genre", _order_by_rating_count_desc(), k).select(
        "genre", "rank", "item_id", "title", "rating_count"
    )


def get_top_items_per_month(
    ratings: DataFrame, catalog: DataFrame, k: int = 10
) -> DataFrame:
    """Return the ``k`` most-rated films per UTC month, with their count for the previous month."""
    counts = checkpoint(
        ratings.filter("item_id IS NOT NULL AND rated_at IS NOT NULL")
        .groupBy(truncate_to_utc_month(col("rated_at")).alias("month_start"), "item_id")
        .agg(count("*").alias("rating_count"))
    )
    previous_counts = counts.select(
        add_months("month_start", 1).alias("month_start"),
        "item_id",
        col("rating_count").alias("previous_count"),
    )
    ranked = (
        top_k_per_group(counts, "month_start", _order_by_rating_count_desc(), k)
        .join(previous_counts, ["month_start", "item_id"], "left")
        .fillna(0, ["previous_count"])
        .select("month_start", "rank", "item_id", "rating_count", "previous_count")
    )
    return with_titles(ranked, catalog)


def get_user_histories(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return ``user_id, item_id, title, rating`` for every valid rating."""
    return with_titles(
        filter_valid_ratings(ratings).select("user_id", "item_id", "rating"), catalog
    )


def _count_by_item_and_rating(ratings: DataFrame) -> DataFrame:
    return (
        filter_valid_ratings(ratings)
        .groupBy("item_id", "rating")
        .agg(count("*").alias("frequency"))
    )


def summarize_items(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each film's rating count, distinct raters, mean, exact median and good-rating share."""
    rating_bucket = rint(col("rating") * 1000)
    good_frequency = when(col("rating") >= MIN_GOOD_RATING, col("frequency")).otherwise(
        0
    )
    rating_stats = (
        quantiles.with_cumulative_positions(
            _count_by_item_and_rating(ratings), "item_id", "rating", rating_bucket
        )
        .groupBy("item_id")
        .agg(
            F.sum("frequency").alias("rating_count"),
            expr("sum(rating * frequency) / sum(frequency) AS mean_rating"),
            quantiles.median("rating").alias("median_rating"),
            (F.sum(good_frequency) / F.sum("frequency")).alias("good_share"),
        )
    )
    rater_count = count_distinct("user_id").alias("rater_count")
    raters = filter_valid_ratings(ratings).groupBy("item_id").agg(rater_count)
    summary = rating_stats.join(raters, "item_id").select(
        "item_id",
        "rating_count",
        "rater_count",
        "mean_rating",
        "median_rating",
        "good_share",
    )
    return with_titles(summary, catalog)


def compute_genre_histogram(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the count and share of each rating value per genre (null for films without genres)."""
    counts = (
        join_dimension(_count_by_item_and_rating(ratings), catalog, "item_id")
        .withColumn("genre", explode_outer("genres"))
        .groupBy("genre", "rating")
        .agg(F.sum("frequency").alias("rating_count"))
    )
    totals = counts.groupBy(col("genre").alias("of_genre")).agg(
        F.sum("rating_count").alias("genre_ratings")
    )
    return counts.join(totals, expr("genre <=> of_genre")).selectExpr(
        "genre", "rating", "rating_count", "rating_count / genre_ratings AS genre_share"
    )


def build_taste_profiles(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each user's rating count, mean rating and genre with the most good ratings."""
    activity = (
        filter_valid_ratings(ratings)
        .groupBy("user_id")
        .agg(count("*").alias("rating_count"), avg("rating").alias("mean_rating"))
    )
    genre_counts = (
        join_dimension(filter_by_min_rating(ratings), catalog, "item_id", "inner")
        .select("user_id", explode("genres").alias("favourite_genre"))
        .groupBy("user_id", "favourite_genre")
        .agg(count("*").alias("genre_votes"))
    )
    favourites = top_k_per_group(
        genre_counts, "user_id", [desc("genre_votes"), "favourite_genre"], 1
    )
    return activity.join(favourites.drop("rank"), "user_id", "left").fillna(
        0, ["genre_votes"]
    )


def audit_catalog(ratings: DataFrame, raw_catalog: DataFrame) -> DataFrame:
    """Return the films that are ``untitled``, have ``conflicting_titles`` or are ``unrated``.

    ``raw_catalog`` is the catalogue before deduplication, so it may hold several rows per film.
    """
    title_counts = (
        raw_catalog.filter("item_id IS NOT NULL")
        .groupBy("item_id")
        .agg(count_distinct("title").alias("title_count"))
    )
    issue = (
        when(col("title_count") == 0, "untitled")
        .when(col("title_count") > 1, "conflicting_titles")
        .when(col("rating_count") == 0, "unrated")
    )
    return (
        count_by_item(ratings)
        .join(title_counts, "item_id", "full")
        .fillna(0, ["rating_count", "title_count"])
        .select("item_id", issue.alias("issue"), "rating_count", "title_count")
        .filter("issue IS NOT NULL")
    )


def latest(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and film, breaking ties by the highest rating.

    A null timestamp counts as the oldest. The deduplication is idempotent, so it can also be used
    to upsert new ratings into a stored table.
    """
    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "item_id")
        .agg(F.max(struct("rated_at", "rating")).alias("winner"))
        .select("user_id", "item_id", "winner.rating", "winner.rated_at")
    )


def get_best_rated_items(
    ratings: DataFrame, catalog: DataFrame, k: int = 10, damping: int = 50
) -> DataFrame:
    """Return the top ``k`` films by ``damped_rating``, using only each user's latest rating.

    The damped rating is a Bayesian average: a film's mean is shrunk as if ``damping`` more users
    had given it the global mean, so that a single five-star rating cannot rank it first.
    """
    item_totals = checkpoint(
        latest(ratings)
        .groupBy("item_id")
        .agg(count("*").alias("rater_count"), F.sum("rating").alias("stars"))
    )
    global_mean = item_totals.agg(expr("sum(stars) / sum(rater_count)")).scalar()
    scored = item_totals.select(
        "item_id",
        "rater_count",
        expr("stars / rater_count AS mean_rating"),
        (
            (global_mean * damping + item_totals.stars)
            / (item_totals.rater_count + damping)
        ).alias("damped_rating"),
    )
    top_items = top_k(scored, [desc("damped_rating"), "item_id"], k).select(
        "rank", *scored.columns
    )
    return with_titles(top_items, catalog).orderBy("rank").limit(k)


def find_duplicate_senders(
    ratings: DataFrame, stuck_threshold: int = STUCK_CLIENT_COPIES
) -> DataFrame:
    """Return the users who submitted the same rating for the same film more than once.

    ``surplus`` is a user's number of redundant rows and ``most_copies`` the size of their largest
    duplicate group. A double click produces two copies; ``stuck_threshold`` or more sets
    ``is_stuck``. Duplicates multiply when ratings are paired, and ``surplus_pairs`` is the total
    they add to the support of film pairs.
    """

    def pair_count_sql(count_col: str) -> str:
        return f"(sum({count_col}) * sum({count_col}) - sum({count_col} * {count_col})) div 2"

    return (
        filter_valid_ratings(ratings)
        .groupBy("user_id", "item_id", "rating")
        .agg(count("*").alias("copies"))
        .groupBy("user_id", "item_id")
        .agg(
            *map(
                expr, ["sum(copies) AS sent", "count(*) AS meant", "max(copies) AS top"]
            )
        )
        .groupBy("user_id")
        .agg(
            expr("sum(sent) AS rating_count"),
            expr("sum(sent - meant) AS surplus"),
            expr("max(top) AS most_copies"),
            expr(
                f"{pair_count_sql('sent')} - {pair_count_sql('meant')} AS surplus_pairs"
            ),
        )
        .filter("surplus > 0")
        .withColumn("is_stuck", col("most_copies") >= stuck_threshold)
    )


def estimate_distinct_raters(ratings: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct users per film and overall (null ``item_id``).

    Only one HyperLogLog sketch per film and task is shuffled; the overall estimate is their union.
    """
    per_item = (
        drop_null_ids(ratings)
        .groupBy("item_id")
        .agg(
            count("*").alias("rating_count"),
            hll_sketch_agg("user_id", _RATER_SKETCH_BITS).alias("raters"),
        )
    )
    overall = per_item.agg(
        lit(None).cast("bigint").alias("item_id"),
        coalesce(F.sum("rating_count"), lit(0)).alias("rating_count"),
        hll_union_agg("raters").alias("raters"),
    )
    return per_item.unionByName(overall).select(
        "item_id", "rating_count", hll_sketch_estimate("raters").alias("est_raters")
    )
