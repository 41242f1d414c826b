"""Movie catalog reader: the latest ``item_id, title, genres, line_no`` entry per movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, max_by, size, split

from cinetally.functions.fields import ID, fully_matches, escape_regex
from cinetally.functions.genres import flagged_positions
from cinetally.sources.lines import read_lines
from cinetally.sources.rejects import ParseResult, to_reject_records
from cinetally.sources.tables import read_if_typed
from cinetally.storage.scratch import store

_FEED_NAME = "catalog_lines"

# ID, title, release date, video release date and URL precede the genre flags.
_FIELDS_BEFORE_FLAGS = 5


def parse_catalog(lines: DataFrame, separator: str) -> ParseResult:
    """Parse raw catalog lines into ``line_no, item_id, title, genre_flags``.

    Lines with no content after the first field are expected in these files and are silently
    skipped. Any other line is rejected if its first field is not a valid ID.
    """
    line = col("line")
    separator_pattern = escape_regex(separator)
    listings = lines.filter(
        line.rlike(rf"(?s)\A(?>.*?{separator_pattern})(?:{separator_pattern})*+.")
    )
    fields = split(line, separator_pattern)
    has_id = fully_matches(fields[0], ID.pattern)
    flags = F.slice(fields, _FIELDS_BEFORE_FLAGS + 1, size(fields))
    valid_df = listings.filter(has_id).select(
        "line_no",
        ID.convert(fields[0]).alias("item_id"),
        get(fields, 1).alias("title"),
        flags.try_cast("array<int>").alias("genre_flags"),
    )
    return ParseResult(
        _FEED_NAME,
        valid_df,
        to_reject_records(listings.filter(~has_id), _FEED_NAME, lit("bad_value")),
    )


def get_latest_entries(listings: DataFrame) -> DataFrame:
    """Return each movie's latest listing with a non-null title, decoding its genre flags."""
    return (
        listings.filter("item_id IS NOT NULL AND title IS NOT NULL")
        .groupBy("item_id")
        .agg(
            max_by("title", "line_no").alias("title"),
            flagged_positions(max_by("genre_flags", "line_no")).alias("genres"),
            F.max("line_no").alias("line_no"),
        )
    )


def read_catalog(
    spark: SparkSession,
    path: str,
    separator: str = "|",
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read the latest entry per movie from raw catalog lines or a typed Parquet table."""
    listings = read_if_typed(spark, path)
    if listings is not None:
        return get_latest_entries(listings)
    listings = parse_catalog(read_lines(spark, path), separator).accept(
        path, rejects_path, strict
    )
    # Materialize to avoid reparsing and to give Spark a size estimate for broadcast decisions.
    return store(get_latest_entries(listings))
