"""Readers for raw lines in text files or Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    monotonically_increasing_id,
)

from cinetally.operators.partitioning import sized_for_join
from cinetally.operators.ranking import with_running_total
from cinetally.sources.tables import is_parquet, read_parquet
from cinetally.storage.scratch import Workspace

_SPLIT_COLUMNS = ["file_path", "split_start"]


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per ``line`` from a file, directory tree or glob, including blank lines."""
    if is_parquet(spark, path):
        return _read_line_table(spark, path).select("line")
    return with_file_metadata(spark.read.text(path, recursiveFileLookup=True)).select(
        "line"
    )


def read_lines(spark: SparkSession, path: str, full_names: bool = False) -> DataFrame:
    """Like :func:`read_text`, but include ``line_no`` and, for text files, ``file_name``.

    Lines of text files are numbered consecutively from 1, as if the files were concatenated in
    path order. ``full_names`` uses the full path as ``file_name``, for jobs that need it to be
    unique. A Parquet table of lines keeps its own line numbers and other columns.
    """
    if is_parquet(spark, path):
        return _read_line_table(spark, path)
    text_df = with_file_metadata(spark.read.text(path, recursiveFileLookup=True))
    named_df = (
        text_df.withColumn("file_name", col("file_path")) if full_names else text_df
    )
    return number_lines(Workspace(spark), named_df)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and input split metadata to each row of a batch or streaming text source."""
    return text_df.select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("_metadata.file_name").alias("file_name"),
        make_valid_utf8("value").alias("line"),
    )


def number_lines(
    workspace: Workspace, text_df: DataFrame, per_file: bool = False
) -> DataFrame:
    """Add ``line_no`` to the output of :func:`with_file_metadata`, scanning the files only once.

    A task reads each input split sequentially, so a line's number is its monotonically increasing
    ID plus a constant offset for its split. The IDs are materialized with the lines because
    another scan might split the files differently. The offsets table has one row per split.
    """
    indexed_df = workspace.store(
        text_df.withColumn("place", monotonically_increasing_id())
    )
    splits = indexed_df.groupBy(*_SPLIT_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("size")
    )
    if per_file:
        running_total = F.sum("size").over(
            Window.partitionBy("file_path").orderBy("split_start")
        )
        splits = splits.withColumn("running_total", running_total)
    else:
        splits = with_running_total(splits, _SPLIT_COLUMNS, "size")
    offsets = splits.selectExpr(
        *_SPLIT_COLUMNS, "running_total - size - first + 1 AS shift"
    )
    return indexed_df.join(sized_for_join(offsets), _SPLIT_COLUMNS, "left").selectExpr(
        "place + shift AS line_no", "file_name", "line"
    )


def _read_line_table(spark: SparkSession, path: str) -> DataFrame:
    lines = read_parquet(spark, path)
    if dict(lines.dtypes).get("line") == "binary":
        return lines.withColumn("line", make_valid_utf8(col("line").cast("string")))
    return lines
