"""Parsing of semicolon-delimited CSV with optional double quotes and per-file headers.

Spark's CSV reader applies one header to all files and does not expose line numbers, so numbered
lines are parsed with column expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    transform,
    trim,
    when,
)

from cinetally.functions.fields import as_single_row_generator
from cinetally.operators.partitioning import sized_for_join

MAX_COLUMNS = 2_000

# Matches a quoted field (where "" escapes a quote) or an unquoted one, plus its trailing semicolon.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^;]*+);'


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Drop lines that are empty or contain only spaces."""
    return lines.filter(trim("line") != "")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank line as ``file_name, header_line_no, header, names``."""
    return (
        drop_blank_lines(lines)
        .groupBy("file_name")
        .agg(
            F.min("line_no").alias("header_line_no"),
            min_by("line", "line_no").alias("header"),
        )
        .withColumn(
            "names",
            transform(_split_raw_fields("header"), lambda name: _unquote_field(name)),
        )
    )


def position_of(name: str) -> Column:
    """Return the first 0-based index of ``name`` in a header's ``names``, or -1 if absent."""
    return array_position("names", name).cast("int") - 1


def select_fields(records: DataFrame, positions: dict[str, Column]) -> DataFrame:
    """Select ``line_no`` and the named fields as strings. Empty or missing fields are null."""
    split_df = records.withColumn(
        "fields", as_single_row_generator(_split_raw_fields("line"))
    )
    field_cols = [
        _unquote_field(get("fields", index)).alias(name)
        for name, index in positions.items()
    ]
    return split_df.select("line_no", *field_cols)


def _split_raw_fields(line_col: str) -> Column:
    return regexp_extract_all(concat(line_col, lit(";")), lit(_FIELD_PATTERN), 1)


def _unquote_field(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    value = when(field.like('"%"'), unquoted).otherwise(field)
    return when(value != "", value)


class CsvFilesWithHeaders:
    """CSV files whose schemas may differ, each defined by the file's own header.

    Every non-blank line that differs from its file's header is a record. Unnamed fields are
    ignored. If a header has duplicate names, the first occurrence is used.
    """

    def __init__(self, lines: DataFrame) -> None:
        self._headers = sized_for_join(extract_file_headers(lines))
        self._records = (
            drop_blank_lines(lines)
            .join(self._headers, "file_name")
            .filter("line != header")
        )

    def columns(self) -> DataFrame:
        """Return one ``file_name, column_name`` row per column of each file."""
        return self._named(self._headers).select("file_name", "column_name")

    def cells(self) -> DataFrame:
        """Unpivot each record into one ``column_name, value`` row per column of its file."""
        split_df = self._records.select(
            "names", as_single_row_generator(_split_raw_fields("line")).alias("fields")
        )
        value = _unquote_field(get("fields", "position")).alias("value")
        return self._named(split_df).select("column_name", value)

    def table(self) -> DataFrame:
        """Return ``line_no`` and a string column per distinct header name, in order of appearance.

        Column names are case-insensitive, so ``_`` is appended to any name that would collide
        with an earlier one.
        """
        first_appearance = F.min(struct("header_line_no", "position")).alias(
            "appearance"
        )
        names_df = (
            self._named(self._headers).groupBy("column_name").agg(first_appearance)
        )
        name_rows = names_df.orderBy("appearance").head(MAX_COLUMNS + 1)
        if len(name_rows) > MAX_COLUMNS:
            raise ValueError(f"the headers name more than {MAX_COLUMNS} columns")
        positions, used_names = {}, {"line_no"}
        for name, _ in name_rows:
            unique_name = name
            while unique_name.lower() in used_names:
                unique_name += "_"
            used_names.add(unique_name.lower())
            positions[unique_name] = position_of(name)
        return select_fields(self._records, positions)

    @staticmethod
    def _named(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            "*", posexplode("names").alias("position", "column_name")
        )
        return exploded_df.filter("array_position(names, column_name) = position + 1")
