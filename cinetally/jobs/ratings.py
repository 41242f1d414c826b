"""Jobs that count and list ratings, using tab-separated ratings and the pipe-delimited catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.ratings import (
    get_top_items,
    count_by_item,
    count_by_rating,
    get_user_histories,
    rank_by_popularity,
)
from cinetally.sources.catalog import read_catalog
from cinetally.sources.feeds import RATINGS, read_ratings
from cinetally.storage import keyed


def ratings_histogram(
    spark: SparkSession, ratings: str, rejects: str | None = None, strict: bool = False
) -> DataFrame:
    """Count how often each star rating was given, in numeric order."""
    return count_by_rating(
        read_ratings(spark, ratings, rejects, strict, RATINGS.only("rating"))
    )


def item_popularity(
    spark: SparkSession,
    ratings: str,
    catalog: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List all films by ascending rating count, with titles if a catalog is given."""
    catalog_df = read_catalog(spark, catalog, "|", rejects, strict) if catalog else None
    ratings_df = read_ratings(spark, ratings, rejects, strict, RATINGS.only("item_id"))
    return rank_by_popularity(ratings_df, catalog_df)


def top_items(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    k: int = 10,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """List the most-rated films with their titles."""
    counts_df = count_by_item(
        read_ratings(spark, ratings, rejects, strict, RATINGS.only("item_id"))
    )
    return get_top_items(
        counts_df, read_catalog(spark, catalog, "|", rejects, strict), k
    )


def write_histories(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    output: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write every user's ratings with film titles to a table bucketed for lookup by user."""
    ratings_df = read_ratings(spark, ratings, rejects, strict)
    histories_df = get_user_histories(
        ratings_df, read_catalog(spark, catalog, "|", rejects, strict)
    )
    return keyed.write(
        histories_df, output, "user_id", keyed.buckets_for(ratings_df.count())
    )


def user_history(spark: SparkSession, table: str, user_id: int) -> DataFrame:
    """Look up one user's ratings in the table written by ``write_histories``."""
    return keyed.read_by_key(spark, table, "user_id", user_id)
