"""Bucketed Parquet tables that can be joined or grouped by key without a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is temporarily registered
as a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cinetally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        # The table is external, so dropping it does not delete its files.
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write(df: DataFrame, path: str, key: str, buckets: int, **options: Any) -> None:
    """Write ``df`` to a new directory, bucketed by ``key``, with one file per task and bucket."""
    with _temp_table_name(df.sparkSession) as table_name:
        writer = df.write.options(**options, path=path)
        writer.bucketBy(buckets, key).saveAsTable(table_name, format="parquet")


def read(
    spark: SparkSession, path: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read the output of :func:`write`. ``key`` and ``buckets`` must match those used to write."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
