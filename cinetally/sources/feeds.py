"""Layouts and readers for the delimited input feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.functions.fields import (
    AMOUNT,
    DATE,
    EPOCH_SECONDS,
    ID,
    INTEGER,
    RATING,
    TEXT,
)
from cinetally.sources.delimited import Field, FeedLayout
from cinetally.sources.lines import read_lines
from cinetally.sources.tables import read_if_typed

_CORE_RATING_FIELDS = (
    Field("user_id", 0, ID),
    Field("item_id", 1, ID),
    Field("rating", 2, RATING),
)

RATINGS = FeedLayout(
    "rating_lines",
    "\t",
    (*_CORE_RATING_FIELDS, Field("rated_at", 3, EPOCH_SECONDS, optional=True)),
)
ARCHIVE_RATINGS = FeedLayout("archive_rating_lines", "::", _CORE_RATING_FIELDS)
PEOPLE = FeedLayout(
    "people_lines",
    ",",
    (
        Field("id", 0, ID),
        Field("name", 1, TEXT),
        Field("age", 2, INTEGER),
        Field("num_friends", 3, INTEGER),
    ),
)
WEATHER = FeedLayout(
    "weather_lines",
    ",",
    (
        Field("station_id", 0, TEXT),
        Field("obs_date", 1, DATE, optional=True),
        Field("entry_type", 2, TEXT),
        Field("reading", 3, INTEGER),
    ),
)
PURCHASES = FeedLayout(
    "purchase_lines", ",", (Field("customer_id", 0, ID), Field("amount", 2, AMOUNT))
)


def read_feed(
    spark: SparkSession,
    path: str,
    layout: FeedLayout,
    rejects_path: str | None = None,
    strict: bool = False,
    *,
    stored: bool = False,
    full_names: bool = False,
) -> DataFrame:
    """Read a feed as typed rows, writing malformed lines to the rejects table.

    Set ``stored`` to materialize the parsed rows, so jobs that reuse them parse each line once.
    """
    parse = layout.parse_once if stored else layout.parse
    return parse(read_lines(spark, path, full_names)).accept(path, rejects_path, strict)


def read_ratings(
    spark: SparkSession,
    path: str,
    rejects_path: str | None = None,
    strict: bool = False,
    layout: FeedLayout = RATINGS,
) -> DataFrame:
    """Read ``user_id, item_id, rating, rated_at`` from a typed Parquet table or raw lines."""
    typed_df = read_if_typed(spark, path)
    if typed_df is not None:
        return typed_df
    return read_feed(spark, path, layout, rejects_path, strict).drop(
        "line_no", "file_name"
    )
