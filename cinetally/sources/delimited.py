"""Parsing of headerless delimited lines with positional fields.

Values are not trimmed, quotes are treated literally and extra fields are ignored. Spark's CSV
reader cannot do this while also reporting which line was malformed, so lines are read as text and
parsed with column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, split, when

from cinetally.functions.fields import (
    FIELD_TYPES,
    FieldType,
    as_single_row_generator,
    escape_regex,
)
from cinetally.operators.partitioning import repartition_if_small
from cinetally.sources.rejects import ParseResult, to_reject_records
from cinetally.storage.scratch import store


@dataclass(frozen=True)
class Field:
    """A typed field at a 0-based position.

    If ``optional``, an invalid value becomes null instead of causing the line to be rejected.
    """

    name: str
    position: int
    type: FieldType
    optional: bool = False

    @classmethod
    def from_text(cls, spec: str) -> Field:
        """Read ``name:position:type``, with ``?`` after the type for an optional field."""
        parts = spec.removesuffix("?").split(":")
        if len(parts) != 3 or not parts[1].isdigit() or parts[2] not in FIELD_TYPES:
            raise ValueError(
                f"{spec!r} is not name:position:type; types: {', '.join(FIELD_TYPES)}"
            )
        return cls(parts[0], int(parts[1]), FIELD_TYPES[parts[2]], spec.endswith("?"))

    def value(self, raw_value: Column) -> Column:
        """Convert a raw string to the field's type and alias it to the field's name."""
        return (self.type.or_null if self.optional else self.type.convert)(
            raw_value
        ).alias(self.name)


@dataclass(frozen=True)
class FeedLayout:
    """The separator and field definitions of a delimited feed."""

    feed: str
    separator: str
    fields: tuple[Field, ...]

    def only(self, *names: str) -> FeedLayout:
        """Return a layout that reads and validates only the named fields."""
        fields_by_name = {field.name: field for field in self.fields}
        return replace(self, fields=tuple(fields_by_name[name] for name in names))

    def rows(self, lines: DataFrame) -> DataFrame:
        """Return the valid lines, with ``line`` replaced by the typed fields."""
        line = col("line")
        passthrough_cols = [name for name in lines.columns if name != "line"]
        split_df = lines.filter(self._fits(line)).withColumn(
            "texts", as_single_row_generator(self._split(line))
        )
        return split_df.select(
            *passthrough_cols, *(f.value(get("texts", f.position)) for f in self.fields)
        )

    def parse(self, lines: DataFrame) -> ParseResult:
        """Parse numbered lines into typed :meth:`rows` and rejected lines."""
        line = col("line")
        rejected_df = to_reject_records(
            lines.filter(~self._fits(line)), self.feed, self.status(line)
        )
        return ParseResult(self.feed, self.rows(lines), rejected_df)

    def parse_once(self, lines: DataFrame) -> ParseResult:
        """Like :meth:`parse`, but materialize the result, enabling predicate pushdown on fields."""
        line = col("line")
        is_valid = col("status") == "valid"
        passthrough_cols = [name for name in lines.columns if name != "line"]
        raw_values = as_single_row_generator(when(is_valid, self._split(line)))
        parsed_df = store(
            repartition_if_small(lines)
            .withColumn("status", self.status(line))
            .withColumn("texts", raw_values)
            .select(
                *passthrough_cols,
                *(field.value(get("texts", field.position)) for field in self.fields),
                "status",
                when(~is_valid, line).alias("line"),
            )
        )
        rejected_df = to_reject_records(
            parsed_df.filter(~is_valid), self.feed, col("status")
        )
        return ParseResult(
            self.feed, parsed_df.filter(is_valid).drop("status", "line"), rejected_df
        )

    def status(self, line: Column) -> Column:
        """Classify a line as ``valid``, ``empty``, ``short`` (too few fields) or ``bad_value``."""
        return (
            when(self._fits(line), "valid")
            .when(line == "", "empty")
            .when(~self._fits(line, check_values=False), "short")
            .otherwise("bad_value")
        )

    def _fits(self, line: Column, check_values: bool = True) -> Column:
        """Validate all required fields with a single regex, without splitting the line."""
        required_patterns = {
            f.position: f.type.pattern for f in self.fields if not f.optional
        }
        separator = escape_regex(self.separator)
        wildcard = f"[^{separator}]*" if len(self.separator) == 1 else ".*?"
        last_position = max(required_patterns, default=0)
        field_patterns = []
        for position in range(last_position + 1):
            value_pattern = (
                required_patterns.get(position) if check_values else None
            ) or wildcard
            terminator = (
                separator if position < last_position else rf"(?:{separator}|\z)"
            )
            field_patterns.append(f"(?>{value_pattern}{terminator})")
        return line.rlike(r"(?s)\A" + "".join(field_patterns))

    def _split(self, line: Column) -> Column:
        limit = max(field.position for field in self.fields) + 2
        if len(self.separator) == 1:
            return split(line, escape_regex(self.separator), limit)
        # Splitting on a multi-character separator would compile a regex for every line.
        return split(F.replace(line, lit(self.separator), lit("\n")), "\n", limit)
