"""Queries that aggregate, rank and profile movie ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import ratings as jobs
from cinetally.operators import ratings
from cinetally.plans.common_sql import (
    ARCHIVE_RATINGS,
    CATALOG,
    GOOD_RATINGS,
    VALID_RATINGS,
    latest_ratings_sql,
)
from cinetally.plans.inputs import read_site_catalog, get_site_paths, read_site_ratings
from cinetally.sources import feeds
from cinetally.sources.tables import read_table, table_path
from cinetally.storage.scratch import new_scratch_path

_COUNTS = """(
    SELECT item_id, count(*) AS rating_count FROM ratings WHERE item_id IS NOT NULL GROUP BY 1)"""


def filter_min_rating(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ratings of three stars or more."""
    return ratings.filter_by_min_rating(
        read_site_ratings(spark, sf_dir), ratings.MIN_GOOD_RATING
    )


FILTER_MIN_RATING_SQL = f"SELECT * FROM {GOOD_RATINGS}"


def ratings_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the occurrences of each rating value."""
    return jobs.ratings_histogram(spark, table_path(sf_dir, "ratings"))


RATINGS_HISTOGRAM_SQL = (
    "SELECT rating, count(*) AS rating_count FROM ratings GROUP BY rating"
)


def item_popularity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank movies by rating count in ascending order."""
    return jobs.item_popularity(spark, table_path(sf_dir, "ratings"))


ITEM_POPULARITY_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_count, item_id) AS sort_no, * FROM {_COUNTS}"""


def item_popularity_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank movies by rating count in ascending order and join their titles."""
    return jobs.item_popularity(spark, *get_site_paths(sf_dir))


ITEM_POPULARITY_NAMED_SQL = f"""
SELECT sort_no, item_id, title, rating_count
FROM ({ITEM_POPULARITY_SQL}) LEFT JOIN {CATALOG} USING (item_id)"""


def top_items_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most-rated movies with their titles."""
    return jobs.top_items(spark, *get_site_paths(sf_dir), k=10)


TOP_ITEMS_NAMED_SQL = f"""
SELECT row_number() OVER (ORDER BY rating_count DESC, item_id)::INTEGER AS rank,
       item_id, title, rating_count
FROM {_COUNTS} LEFT JOIN {CATALOG} USING (item_id) QUALIFY rank <= 10"""


def top_rated_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten movies by Bayesian average rating, so that small samples cannot dominate."""
    return ratings.get_best_rated_items(
        read_site_ratings(spark, sf_dir), read_site_catalog(spark, sf_dir)
    )


TOP_RATED_ITEMS_SQL = f"""
WITH current AS ({latest_ratings_sql(VALID_RATINGS)}),
films AS (
    SELECT item_id, count(*) AS rater_count, avg(rating) AS mean_rating,
           (sum(rating) + 50 * (SELECT avg(rating) FROM current)) / (count(*) + 50) AS damped_rating
    FROM current GROUP BY item_id)
SELECT row_number() OVER (ORDER BY damped_rating DESC, item_id)::INTEGER AS rank,
       item_id, title, rater_count, mean_rating, damped_rating
FROM films LEFT JOIN {CATALOG} USING (item_id) QUALIFY rank <= 10"""


def top_items_per_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most-rated movies per genre."""
    return ratings.get_top_items_per_genre(
        read_site_ratings(spark, sf_dir), read_site_catalog(spark, sf_dir)
    )


TOP_ITEMS_PER_GENRE_SQL = f"""
SELECT genre,
       row_number() OVER (PARTITION BY genre ORDER BY rating_count DESC, item_id)::INTEGER AS rank,
       item_id, title, rating_count
FROM {_COUNTS} JOIN (SELECT *, unnest(genres) AS genre FROM {CATALOG}) USING (item_id)
QUALIFY rank <= 10"""


def monthly_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most-rated movies per month, with their rating counts for the previous month."""
    return ratings.get_top_items_per_month(
        read_site_ratings(spark, sf_dir), read_site_catalog(spark, sf_dir)
    )


MONTHLY_TOP_ITEMS_SQL = f"""
WITH counts AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS month_start, item_id,
           count(*) AS n
    FROM ratings WHERE item_id IS NOT NULL AND rated_at IS NOT NULL GROUP BY ALL)
SELECT c.month_start,
       row_number() OVER (PARTITION BY c.month_start ORDER BY c.n DESC, c.item_id)::INTEGER AS rank,
       c.item_id, title, c.n AS rating_count, coalesce(p.n, 0) AS previous_count
FROM counts c
LEFT JOIN counts p ON p.item_id = c.item_id AND p.month_start + INTERVAL 1 MONTH = c.month_start
LEFT JOIN {CATALOG} m ON m.item_id = c.item_id
QUALIFY rank <= 10"""


def user_rating_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each user's ratings, joined with movie titles, to a table for lookup by user."""
    return jobs.write_histories(
        spark, *get_site_paths(sf_dir), new_scratch_path(spark, "histories")
    )


USER_RATING_HISTORY_SQL = f"""
SELECT user_id, item_id, title, rating FROM {VALID_RATINGS} LEFT JOIN {CATALOG} USING (item_id)"""


def item_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute rater counts and rating statistics for each movie."""
    return ratings.summarize_items(
        read_site_ratings(spark, sf_dir), read_site_catalog(spark, sf_dir)
    )


ITEM_RATING_SUMMARY_SQL = f"""
SELECT item_id, title, count(*) AS rating_count, count(DISTINCT user_id) AS rater_count,
       avg(rating) AS mean_rating, median(rating) AS median_rating,
       avg((rating >= 3)::INTEGER) AS good_share
FROM {VALID_RATINGS} LEFT JOIN {CATALOG} USING (item_id) GROUP BY ALL"""


def genre_ratings_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rating distribution for each genre."""
    return ratings.compute_genre_histogram(
        read_site_ratings(spark, sf_dir), read_site_catalog(spark, sf_dir)
    )


GENRE_RATINGS_HISTOGRAM_SQL = f"""
SELECT genre, rating, count(*) AS rating_count,
       count(*) / sum(count(*)) OVER (PARTITION BY genre) AS genre_share
FROM {VALID_RATINGS} LEFT JOIN (SELECT item_id, unnest(genres) AS genre FROM {CATALOG}) USING (item_id)
GROUP BY genre, rating"""


def user_taste_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each user's rating count, mean rating and favourite genre."""
    return ratings.build_taste_profiles(
        read_site_ratings(spark, sf_dir), read_site_catalog(spark, sf_dir)
    )


USER_TASTE_PROFILE_SQL = f"""
WITH favourites AS (
    SELECT user_id, genre, count(*) AS votes
    FROM {GOOD_RATINGS} JOIN (SELECT item_id, unnest(genres) AS genre FROM {CATALOG}) USING (item_id)
    GROUP BY user_id, genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY votes DESC, genre) = 1)
SELECT user_id, count(*) AS rating_count, avg(rating) AS mean_rating, genre AS favourite_genre,
       coalesce(votes, 0) AS genre_votes
FROM {VALID_RATINGS} LEFT JOIN favourites USING (user_id) GROUP BY ALL"""


def ratings_catalog_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find movies with a missing title, conflicting titles or no ratings."""
    return ratings.audit_catalog(
        read_site_ratings(spark, sf_dir), read_table(spark, sf_dir, "movies")
    )


RATINGS_CATALOG_AUDIT_SQL = f"""
WITH titles AS (
    SELECT item_id, count(DISTINCT title) AS n FROM movies WHERE item_id IS NOT NULL GROUP BY 1),
films AS (
    SELECT item_id, coalesce(rating_count, 0) AS rating_count, coalesce(n, 0) AS title_count
    FROM {_COUNTS} FULL JOIN titles USING (item_id))
SELECT item_id,
       CASE WHEN title_count = 0 THEN 'untitled' WHEN title_count > 1 THEN 'conflicting_titles'
            WHEN rating_count = 0 THEN 'unrated' END AS issue,
       rating_count, title_count
FROM films WHERE issue IS NOT NULL"""


def repeated_rating_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find archive users with duplicate ratings, flag stuck clients and count the extra co-rating pairs."""
    lines = read_table(spark, sf_dir, "archive_rating_lines")
    return ratings.find_duplicate_senders(feeds.ARCHIVE_RATINGS.rows(lines))


REPEATED_RATING_SENDERS_SQL = f"""
WITH sent AS MATERIALIZED (
    SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id, item_id, rating) AS copy_no
    FROM {ARCHIVE_RATINGS}),
needless AS (
    SELECT user_id, count(*) AS pairs FROM sent a JOIN sent b USING (user_id)
    WHERE a.item_id < b.item_id AND greatest(a.copy_no, b.copy_no) > 1 GROUP BY user_id)
SELECT user_id, count(*) AS rating_count, count(*) FILTER (copy_no > 1) AS surplus,
       max(copy_no) AS most_copies, coalesce(max(pairs), 0) AS surplus_pairs,
       most_copies >= 10 AS is_stuck
FROM sent LEFT JOIN needless USING (user_id) GROUP BY user_id HAVING surplus > 0"""


def approx_distinct_raters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct raters per movie and overall."""
    return ratings.estimate_distinct_raters(read_site_ratings(spark, sf_dir))
