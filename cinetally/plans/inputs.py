"""Shared query inputs: the ratings and catalog tables, and the movie, user and character IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.sources.catalog import get_latest_entries
from cinetally.sources.tables import read_table, table_path

FEATURED_ITEM_ID = 50
FEATURED_ARCHIVE_ITEM_ID = 260
FEATURED_USER_ID = 1
SOURCE_CHARACTER_ID = 5306
TARGET_CHARACTER_ID = 14


def get_site_paths(sf_dir: str) -> tuple[str, str]:
    """Return the paths of the ratings and catalog tables."""
    return table_path(sf_dir, "ratings"), table_path(sf_dir, "movies")


def read_site_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the unfiltered ratings table."""
    return read_table(spark, sf_dir, "ratings")


def read_site_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the latest catalog entry for each movie."""
    return get_latest_entries(read_table(spark, sf_dir, "movies"))
