"""Field types for delimited lines, with their validation patterns and conversions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode_outer,
    timestamp_seconds,
    try_to_date,
    when,
)


def fully_matches(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches a Java regular expression."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def escape_regex(text: str) -> str:
    """Escape ``text`` so that it matches literally in a Java regular expression."""
    return "".join(char if char.isalnum() else "\\" + char for char in text)


def as_single_row_generator(column: Column) -> Column:
    """Wrap ``column`` in a single-row generator, for use at the top level of a ``select``.

    Spark inlines a regular column's expression into every filter on it, so a line would be split
    once per predicate on its fields. A generator blocks this predicate pushdown.
    """
    return explode_outer(array(column))


@dataclass(frozen=True)
class FieldType:
    """A field type that applies ``convert`` to text fully matching ``pattern`` (any text if None)."""

    pattern: str | None
    convert: Callable[[Column], Column]

    def or_null(self, text: Column) -> Column:
        """Return the converted value, or null if the text does not match the pattern."""
        if self.pattern is None:
            return self.convert(text)
        return when(fully_matches(text, self.pattern), self.convert(text))


def _cast_to(data_type: str) -> Callable[[Column], Column]:
    # Spark may evaluate a cast before the filter that guards it, so casts must never throw.
    return lambda text: text.try_cast(data_type)


TEXT = FieldType(None, lambda text: text)
ID = FieldType(r"[0-9]{1,18}", _cast_to("bigint"))
INTEGER = FieldType(r"[+-]?[0-9]{1,9}", _cast_to("int"))
RATING = FieldType(r"[0-9]{1,9}(?:\.[0-9]+)?", _cast_to("double"))
AMOUNT = FieldType(r"[+-]?[0-9]{1,12}(?:\.[0-9]{1,2})?", _cast_to("decimal(18,2)"))
DATE = FieldType(r"(?!0000)[0-9]{8}", lambda text: try_to_date(text, "yyyyMMdd"))
EPOCH_SECONDS = FieldType(
    r"[0-9]{1,10}", lambda text: timestamp_seconds(text.try_cast("bigint"))
)

FIELD_TYPES = {
    "text": TEXT,
    "id": ID,
    "integer": INTEGER,
    "rating": RATING,
    "amount": AMOUNT,
    "date": DATE,
    "epoch_seconds": EPOCH_SECONDS,
}
