"""Jobs that process plain text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import text
from cinetally.sources.lines import read_text


def count_lines_containing(
    spark: SparkSession, path: str, needles: Sequence[str] = ("a", "e")
) -> DataFrame:
    """Count the lines that contain each search string, using literal, case-sensitive matching."""
    return text.count_lines_containing(read_text(spark, path), needles)


def word_count_raw(
    spark: SparkSession, path: str, drop_empty: bool = False
) -> DataFrame:
    """Count the space-separated tokens in a text, preserving case and punctuation."""
    counts_df = text.count_words(text.split_at_spaces(read_text(spark, path)))
    return counts_df.filter("word != ''") if drop_empty else counts_df


def word_count_normalized(
    spark: SparkSession, path: str, drop_empty: bool = False
) -> DataFrame:
    """Count the words in a text, ignoring case and punctuation."""
    words_df = text.split_into_words(read_text(spark, path), keep_empty=not drop_empty)
    return text.count_words(words_df)


def word_count_sorted(spark: SparkSession, path: str) -> DataFrame:
    """Report the full vocabulary of a text, sorted by ascending frequency."""
    return text.build_vocabulary_report(read_text(spark, path))
