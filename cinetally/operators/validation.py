"""Data quality checks for raw feeds: which lines would fail a strict job, and why."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct, when

from cinetally.sources.delimited import FeedLayout
from cinetally.sources.headed import CsvFilesWithHeaders
from cinetally.sources.rejects import to_reject_records


def classify_lines(feeds: Iterable[tuple[FeedLayout, DataFrame]]) -> DataFrame:
    """Return every line of every feed with its ``status``, using the rejects table schema."""
    line = col("line")
    classified_dfs = [
        to_reject_records(lines, layout.feed, layout.status(line))
        for layout, lines in feeds
    ]
    return reduce(DataFrame.unionByName, classified_dfs)


def build_status_report(classified: DataFrame) -> DataFrame:
    """Return ``feed, status, line_count, first_line_no`` for each status that occurs in a feed."""
    return classified.groupBy("feed", "status").agg(
        F.count("*").alias("line_count"), F.min("line_no").alias("first_line_no")
    )


def profile_columns(source: CsvFilesWithHeaders) -> DataFrame:
    """Profile the completeness and cardinality of each column in a set of CSV files.

    Returns ``column_name, file_count, record_count, null_count, distinct_count``, and the most
    frequent value as ``top_value, top_count``. Ties go to the first value in code point order.
    """
    is_null, count = isnull("value"), col("count")
    most_frequent = F.min(when(~is_null, struct((-count).alias("rarity"), "value")))
    column_stats = (
        source.cells()
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("record_count"),
            F.sum(when(is_null, count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    file_counts = (
        source.columns().groupBy("column_name").agg(F.count("*").alias("file_count"))
    )
    return file_counts.join(column_stats, "column_name", "left").fillna(0)
