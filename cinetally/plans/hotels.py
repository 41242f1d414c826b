"""Queries over hotel review files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import summaries as jobs
from cinetally.operators import hotels
from cinetally.plans.common_sql import REVIEWS
from cinetally.sources import sinks
from cinetally.sources.reviews import parse_reviews
from cinetally.sources.tables import read_table, table_path
from cinetally.storage.scratch import new_scratch_path


def _read_reviews(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_reviews(read_table(spark, sf_dir, "review_lines"))


def count_by_hotel_and_traveler(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count reviews per hotel and traveler type, and also write the result as CSV."""
    path = table_path(sf_dir, "review_lines")
    return jobs.count_by_hotel_and_traveler(
        spark, path, new_scratch_path(spark, "review-counts")
    )


COUNT_BY_HOTEL_AND_TRAVELER_SQL = f"""
SELECT hotel_name, traveler_type, count(*) AS review_count FROM {REVIEWS} GROUP BY ALL"""


def sink_csv_single_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the review counts to a single CSV file and read them back."""
    counts = hotels.count_by_hotel_and_traveler(_read_reviews(spark, sf_dir))
    output_path = new_scratch_path(spark, "review-counts")
    sinks.write_csv(counts, output_path, single_file=True)
    return sinks.read_csv(spark, output_path, counts.schema)


SINK_CSV_SINGLE_FILE_SQL = COUNT_BY_HOTEL_AND_TRAVELER_SQL


def hotel_traveler_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each traveler type's share of reviews and mean score per hotel."""
    return hotels.compute_traveler_mix(_read_reviews(spark, sf_dir))


HOTEL_TRAVELER_MIX_SQL = f"""
SELECT hotel_name, traveler_type, count(*) AS review_count,
       count(*) / sum(count(*)) OVER (PARTITION BY hotel_name) AS hotel_share,
       avg(CASE WHEN regexp_full_match(score, '[1-5]') THEN score::INTEGER END) AS mean_score
FROM {REVIEWS} WHERE hotel_name IS NOT NULL GROUP BY hotel_name, traveler_type"""
