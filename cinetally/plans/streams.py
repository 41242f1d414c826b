"""Streaming queries that read a table as a file stream and return the final stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import streams as jobs
from cinetally.plans import common_sql, ratings, similarity, text
from cinetally.plans.inputs import FEATURED_ITEM_ID, get_site_paths
from cinetally.sources.tables import table_path
from cinetally.storage.scratch import new_scratch_path


def _get_stream_paths(spark: SparkSession, sf_dir: str, table: str) -> tuple[str, str]:
    return table_path(sf_dir, table), new_scratch_path(spark, "stream")


def stream_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count words over a stream of book lines."""
    return jobs.stream_word_count(
        spark, *_get_stream_paths(spark, sf_dir, "book_lines")
    )


STREAM_WORD_COUNT_SQL = text.WORD_COUNT_NORMALIZED_SQL


def stream_log_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines, errors and warnings per hour over a log stream."""
    return jobs.stream_log_matches(
        spark, *_get_stream_paths(spark, sf_dir, "log_lines")
    )


STREAM_LOG_MATCHES_SQL = r"""
SELECT CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                 AND line NOT LIKE '0000%'
            THEN TRY_CAST(line[:13] || ':00:00+00' AS TIMESTAMPTZ) END AS hour_start,
       count(*) AS line_count,
       count(*) FILTER (contains(line, 'ERROR')) AS error_lines,
       count(*) FILTER (contains(line, 'WARN')) AS warn_lines
FROM log_lines GROUP BY hour_start"""


def stream_daily_ratings_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a daily histogram over a ratings stream, including late-arriving data."""
    return jobs.stream_daily_ratings_histogram(
        spark, *_get_stream_paths(spark, sf_dir, "ratings")
    )


STREAM_DAILY_RATINGS_HISTOGRAM_SQL = """
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, rating, count(*) AS rating_count
FROM ratings WHERE rated_at IS NOT NULL AND isfinite(rating) GROUP BY ALL"""


def stream_top_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the ten most-rated movies over a ratings stream."""
    return jobs.stream_top_items(
        spark, *get_site_paths(sf_dir), new_scratch_path(spark, "stream"), k=10
    )


STREAM_TOP_ITEMS_SQL = ratings.TOP_ITEMS_NAMED_SQL


def stream_latest_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep the latest rating per user and movie from a stream with duplicates and late-arriving rows."""
    return jobs.stream_latest_ratings(
        spark, *_get_stream_paths(spark, sf_dir, "ratings")
    )


STREAM_LATEST_RATINGS_SQL = common_sql.latest_ratings_sql(common_sql.VALID_RATINGS)


def stream_station_maxima(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each station's maximum temperature and precipitation over a stream of readings."""
    return jobs.stream_station_maxima(
        spark, *_get_stream_paths(spark, sf_dir, "weather_lines")
    )


STREAM_STATION_MAXIMA_SQL = f"""
SELECT station_id,
       max({common_sql.fahrenheit_sql("reading")}) FILTER (entry_type = 'TMAX') AS max_temp_f,
       max(reading) FILTER (entry_type = 'PRCP') AS max_precipitation
FROM {common_sql.READINGS} WHERE entry_type IN ('TMAX', 'PRCP') GROUP BY station_id"""


def stream_customer_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate total spend per customer over a purchase stream, counting each line exactly once."""
    return jobs.stream_customer_totals(
        spark, *_get_stream_paths(spark, sf_dir, "purchase_lines")
    )


STREAM_CUSTOMER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS purchase_count, sum(amount)::DECIMAL(28, 2) AS total
FROM {common_sql.PURCHASES} GROUP BY customer_id"""


def stream_similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track the movies similar to movie 50 over a ratings stream."""
    return jobs.stream_similar_items(
        spark, *_get_stream_paths(spark, sf_dir, "ratings"), FEATURED_ITEM_ID
    )


STREAM_SIMILAR_ITEMS_SQL = similarity.FILTER_SIMILAR_PAIRS_SQL


def stream_als_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the ALS model from the new rating files and recommend ten movies to each user in them."""
    new_ratings_path, output_path = _get_stream_paths(spark, sf_dir, "rating_lines")
    return jobs.stream_recommendations(
        spark, new_ratings_path, table_path(sf_dir, "ratings"), output_path
    )
