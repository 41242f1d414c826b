"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, sqrt, try_divide


def is_finite(value: Column) -> Column:
    """Return whether ``value`` is finite, or null for null input.

    NaN yields false because Spark orders it above infinity.
    """
    return (value > float("-inf")) & (value < float("inf"))


def fahrenheit(tenths_celsius: Column) -> Column:
    """Convert integer tenths of a degree Celsius to Fahrenheit.

    Computes ``x * 0.18 + 32``, exact to two decimal places.
    """
    return (tenths_celsius.cast("bigint") * 18 + 3200) / 100


def cosine_similarity(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute cosine similarity from two vectors' sums of products; 0 if either vector is zero."""
    return coalesce(try_divide(sum_xy, sqrt(sum_xx) * sqrt(sum_yy)), lit(0.0))


def dot_product(left: str, right: str, size: int) -> Column:
    """Compute the dot product of two array columns, unrolled so that Spark can use codegen."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size)))
