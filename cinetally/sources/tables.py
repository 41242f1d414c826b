"""Schemas and readers for the standard tables, stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.storage import files

_PARQUET_MAGIC = b"PAR1"

_LINES_SCHEMA = "line_no bigint, line string"
_FILE_LINES_SCHEMA = "line_no bigint, file_name string, line string"

SCHEMAS = {
    "ratings": "user_id bigint, item_id bigint, rating double, rated_at timestamp",
    "movies": "line_no bigint, item_id bigint, title string, genre_flags array<int>",
    "documents": "doc_id bigint, text string, lang string",
    "rating_lines": _FILE_LINES_SCHEMA,
    "review_lines": _FILE_LINES_SCHEMA,
    "archive_rating_lines": _LINES_SCHEMA,
    "archive_movie_lines": "line_no bigint, line binary",
    "people_lines": _LINES_SCHEMA,
    "weather_lines": _LINES_SCHEMA,
    "purchase_lines": _LINES_SCHEMA,
    "graph_lines": _LINES_SCHEMA,
    "log_lines": _LINES_SCHEMA,
    "book_lines": "line_no bigint, book_id bigint, line string",
}


class TablePath(str):
    """The path of a Parquet table with a known schema, which avoids a schema inference job."""

    schema: str


def table_path(data_dir: str, name: str) -> TablePath:
    """Return the path of the standard table ``name`` in ``data_dir``."""
    path = TablePath(files.join(data_dir, f"{name}.parquet"))
    path.schema = SCHEMAS[name]
    return path


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains Parquet, based on the magic bytes of its first data file.

    The search is recursive to support partitioned tables. If there is no data file, the path's
    extension is used instead.
    """
    if isinstance(path, TablePath):
        return True
    sample_file = files.find_first_data_file(spark, path)
    if sample_file is None:
        return path.rstrip("/").endswith(".parquet")
    return files.read_head_and_tail(spark, sample_file, len(_PARQUET_MAGIC)) == (
        _PARQUET_MAGIC,
        _PARQUET_MAGIC,
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory."""
    reader = (
        spark.read.schema(path.schema) if isinstance(path, TablePath) else spark.read
    )
    return reader.parquet(path)


def read_if_typed(spark: SparkSession, path: str) -> DataFrame | None:
    """Return the table at ``path`` if it contains parsed rows, or None if it contains raw lines."""
    df = read_parquet(spark, path) if is_parquet(spark, path) else None
    return None if df is None or "line" in df.columns else df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the standard table ``name``."""
    return read_parquet(spark, table_path(data_dir, name))
