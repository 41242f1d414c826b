"""Test column expressions on hand-picked values."""

import itertools
import re
from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from cinetally.functions import fields, genres, numbers, reports, times, tokens
from tests.helpers import create_df, collect_tuples
from tests.odd_tables import INFINITY, NAN, utc_datetime


def apply_column_function(spark, column_fn, values, data_type="string"):
    df = create_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@pytest.mark.parametrize(
    ("tokenizer", "separator"),
    [(tokens.space_tokens, " "), (tokens.word_tokens, r"\W+")],
)
def test_tokenizers_keep_leading_and_drop_trailing_empty_tokens(
    spark, tokenizer, separator
):
    def expected_tokens(line):
        parts = re.split(separator, line, flags=re.ASCII)
        while line and parts and parts[-1] == "":
            parts.pop()
        return parts

    lines = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("A \té", repeat=length)
    ]
    assert apply_column_function(spark, tokenizer, lines) == [
        expected_tokens(line) for line in lines
    ]


def test_fahrenheit_is_exact_to_two_decimals(spark):
    readings = [323, -75, -178, 0, 999_999_999, None]
    expected = [90.14, 18.5, -0.04, 32.0, 180_000_031.82, None]
    assert apply_column_function(spark, numbers.fahrenheit, readings, "int") == expected


def test_is_finite_rejects_nan_and_infinity(spark):
    values = [0.0, -1e308, NAN, INFINITY, -INFINITY, None]
    expected = [True, True, False, False, False, None]
    assert apply_column_function(spark, numbers.is_finite, values, "double") == expected


def test_date_field_requires_valid_yyyymmdd(spark):
    raw_dates = [
        "20240229",
        "20230229",
        "2023011",
        "202301011",
        "+2023011",
        "00000101",
        "",
    ]
    assert apply_column_function(spark, fields.DATE.or_null, raw_dates) == [
        date(2024, 2, 29),
        *[None] * 6,
    ]


def test_full_match_rejects_trailing_line_break(spark):
    assert apply_column_function(spark, fields.ID.or_null, ["12", "12\n", "12 "]) == [
        12,
        None,
        None,
    ]


def test_utc_day_truncates_to_utc_date(spark):
    timestamps = [
        utc_datetime(2023, 1, 31, 23, 59, 59),
        utc_datetime(2023, 2, 1),
        utc_datetime(1969, 12, 31, 23, 59, 59, 1),
    ]
    expected = [date(2023, 1, 31), date(2023, 2, 1), date(1969, 12, 31)]
    assert (
        apply_column_function(spark, times.utc_day, timestamps, "timestamp") == expected
    )


def test_flagged_positions_returns_indices_of_positive_flags(spark):
    flags = [[0, 1, 1, 0], [None, 2, -1], [], None]
    assert apply_column_function(
        spark, genres.flagged_positions, flags, "array<int>"
    ) == [[1, 2], [1], [], []]


def test_genres_overlap_is_false_for_empty_or_null_genres(spark):
    def overlaps_anchor(genres_col):
        return genres.genres_overlap(lit([1, 2]), genres_col)

    actual = apply_column_function(
        spark, overlaps_anchor, [[2], [3], [], None], "array<int>"
    )
    assert actual == [True, False, False, False]


def test_matrix_lines_round_trip_exactly(spark):
    entries = [(1, 2**40, 0.1 + 0.2, 3), (-7, 2, -1.5e-9, 1)]
    matrix_df = create_df(
        spark, entries, "item_a bigint, item_b bigint, score double, support bigint"
    )
    lines_df = matrix_df.select(reports.format_matrix_line().alias("line"))
    assert lines_df.first().line == "((1,1099511627776),(0.30000000000000004,3))"
    assert (
        collect_tuples(lines_df.select(*reports.parse_matrix_line(col("line"))))
        == entries
    )
