"""Expressions that format report headings and lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    split,
    translate,
)


def similar_films_heading(k: int, title: Column, item_id: int) -> Column:
    """Format the heading for the given film's :func:`similar_film_line` entries."""
    return concat(
        lit(f"Top {k} similar movies for "), _title_or_placeholder(title, lit(item_id))
    )


def history_heading(user_id: int) -> Column:
    """Format the heading for the :func:`rated_film_line` entries."""
    return lit(f"Ratings for user ID {user_id}:")


def recommendations_heading(k: int) -> Column:
    """Format the heading for the :func:`recommended_film_line` entries."""
    return lit(f"Top {k} recommendations:")


def _title_or_placeholder(title: Column, item_id: Column) -> Column:
    """Return a film's title, or a placeholder with its ID if the catalog has no title."""
    return coalesce(title, format_string("(film %d)", item_id))


def _film_display_name() -> Column:
    return _title_or_placeholder(col("title"), col("item_id"))


def word_count_line() -> Column:
    """Format a report line from ``word`` and ``word_count``."""
    return concat_ws(": ", "word", "word_count")


def max_temperature_line() -> Column:
    """Format a report line from ``station_id`` and ``max_temp_f``."""
    return format_string("%s max temperature: %.2f F", "station_id", "max_temp_f")


def max_precipitation_line() -> Column:
    """Format a report line from ``station_id`` and ``max_precipitation`` (in the gauge's unit)."""
    return format_string("%s max precipitation: %d", "station_id", "max_precipitation")


def similar_film_line() -> Column:
    """Format a report line from ``item_id``, ``title``, ``score`` and ``support``."""
    return format_string(
        "%s\tscore: %s\tstrength: %d", _film_display_name(), "score", "support"
    )


def rated_film_line() -> Column:
    """Format a report line from ``item_id``, ``title`` and ``rating``."""
    return format_string("%s: %s", _film_display_name(), "rating")


def recommended_film_line() -> Column:
    """Format a report line from ``item_id``, ``title`` and ``score``."""
    return format_string("%s score %s", _film_display_name(), "score")


def format_matrix_line() -> Column:
    """Format a similarity matrix entry as ``((item_a,item_b),(score,support))``."""
    return expr("concat('((', item_a, ',', item_b, '),(', score, ',', support, '))')")


def parse_matrix_line(line: Column) -> list[Column]:
    """Parse a line produced by :func:`format_matrix_line` into its four columns."""
    parts = split(translate(line, "()", ""), ",")
    column_types = {
        "item_a": "bigint",
        "item_b": "bigint",
        "score": "double",
        "support": "bigint",
    }
    return [
        parts[i].cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(column_types.items())
    ]
