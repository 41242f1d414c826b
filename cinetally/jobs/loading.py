"""Jobs that ingest raw files into tables, validate feeds and upsert ratings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import validation, weather
from cinetally.operators.ratings import latest
from cinetally.sources import feeds
from cinetally.sources.adjacency import read_edges
from cinetally.sources.catalog import parse_catalog, read_catalog
from cinetally.sources.delimited import Field, FeedLayout
from cinetally.sources.feeds import read_feed, read_ratings
from cinetally.sources.headed import CsvFilesWithHeaders
from cinetally.sources.lines import read_lines
from cinetally.sources.reviews import parse_reviews
from cinetally.sources.sinks import write_table
from cinetally.storage.versioned import VersionedTable


def load_lines(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load text files into a table of numbered lines, so later jobs can skip the numbering pass."""
    return write_table(read_lines(spark, path), output)


def load_delimited(
    spark: SparkSession,
    path: str,
    output: str,
    fields: Sequence[Field],
    separator: str = ",",
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load any headerless delimited files into a table, given field positions and types."""
    layout = FeedLayout("delimited_lines", separator, tuple(fields))
    return write_table(read_feed(spark, path, layout, rejects, strict), output)


def load_weather(
    spark: SparkSession,
    path: str,
    output: str,
    fields: Sequence[Field] = feeds.WEATHER.fields,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load comma-separated weather files into a table, adding temperatures in Fahrenheit.

    Custom ``fields`` must include ``entry_type`` and ``reading``.
    """
    layout = FeedLayout(feeds.WEATHER.feed, feeds.WEATHER.separator, tuple(fields))
    readings_df = read_feed(spark, path, layout, rejects, strict)
    return write_table(weather.with_fahrenheit(readings_df), output)


def load_ratings(
    spark: SparkSession,
    path: str,
    output: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load tab-separated rating files into a table."""
    return write_table(read_feed(spark, path, feeds.RATINGS, rejects, strict), output)


def load_archive_ratings(
    spark: SparkSession,
    path: str,
    output: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load double-colon-delimited rating files into a table."""
    return write_table(
        read_feed(spark, path, feeds.ARCHIVE_RATINGS, rejects, strict), output
    )


def load_catalog(
    spark: SparkSession,
    path: str,
    separator: str = "|",
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read each film's latest title and genres from a pipe- or double-colon-delimited catalog."""
    return read_catalog(spark, path, separator, rejects, strict)


def load_listings(
    spark: SparkSession,
    path: str,
    output: str,
    separator: str = "|",
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load all catalog records into a table, including those superseded by later ones."""
    listings_df = parse_catalog(read_lines(spark, path), separator).accept(
        path, rejects, strict
    )
    return write_table(listings_df, output)


def load_reviews(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load semicolon-delimited hotel review CSVs, each with a header, as string columns."""
    return write_table(parse_reviews(read_lines(spark, path, full_names=True)), output)


def profile_csv(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load semicolon-delimited CSVs of any schema using their headers, and profile the columns."""
    csv_files = CsvFilesWithHeaders(read_lines(spark, path, full_names=True))
    write_table(csv_files.table(), output)
    return validation.profile_columns(csv_files)


def load_edges(
    spark: SparkSession,
    path: str,
    output: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load adjacency list files into a table of directed edges."""
    return write_table(
        read_edges(spark, path, rejects, strict).filter("dst IS NOT NULL"), output
    )


def validate_feeds(
    spark: SparkSession,
    output: str,
    rating_lines: str | None = None,
    archive_rating_lines: str | None = None,
    people_lines: str | None = None,
    weather_lines: str | None = None,
    purchase_lines: str | None = None,
) -> DataFrame:
    """Count each given feed's lines by validation status, and write the invalid lines."""
    paths_by_layout = {
        feeds.RATINGS: rating_lines,
        feeds.ARCHIVE_RATINGS: archive_rating_lines,
        feeds.PEOPLE: people_lines,
        feeds.WEATHER: weather_lines,
        feeds.PURCHASES: purchase_lines,
    }
    input_feeds = [
        (layout, read_lines(spark, path))
        for layout, path in paths_by_layout.items()
        if path
    ]
    if not input_feeds:
        raise ValueError("give the path of at least one feed")
    classified_df = validation.classify_lines(input_feeds)
    write_table(classified_df.filter("status != 'valid'"), output)
    return validation.build_status_report(classified_df)


def upsert_ratings(
    spark: SparkSession,
    path: str,
    table: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Upsert ratings into a versioned table of the latest rating per user and film.

    The first call creates the table. Each upsert writes only the new ratings, and is atomic and
    idempotent.
    """
    ratings_table = VersionedTable(spark, table, merge=latest)
    ratings_table.append(
        latest(read_ratings(spark, path, rejects, strict)), ratings_table.next_version()
    )
    return ratings_table.read()


def current_ratings(spark: SparkSession, table: str) -> DataFrame:
    """Read the table maintained by ``upsert_ratings``."""
    return VersionedTable(spark, table, merge=latest).read()
