"""Expressions for film genres, which the catalog stores as one flag per genre."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    lit,
    transform,
    when,
)


def flagged_positions(flags: Column) -> Column:
    """Return the 0-based indices of the positive flags, or an empty array if ``flags`` is null."""
    indices = transform(flags, lambda flag, index: when(flag > 0, index))
    return coalesce(array_compact(indices), array().cast("array<int>"))


def genres_overlap(genres: Column, other_genres: Column) -> Column:
    """Return whether two genre arrays overlap; false if either is empty or null."""
    return coalesce(arrays_overlap(genres, other_genres), lit(False))
