"""Bucket sizing and storage layout for tables of packed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.partitioning import get_shuffle_partitions, compute_task_count
from cinetally.storage.scratch import Workspace

BUCKET_RECORDS = 1_000_000

# Parquet's defaults assume small values and would buffer at least 100 rows.
LARGE_VALUE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}

_MAX_TABLE_BUCKETS = 100_000


def get_bucket_count(
    spark: SparkSession, record_count: int, records_per_bucket: int = BUCKET_RECORDS
) -> int:
    """Return a bucket count that keeps the average bucket within ``records_per_bucket``."""
    return compute_task_count(
        spark, record_count, max(records_per_bucket // 20, 1), records_per_bucket
    )


def get_table_bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a materialized table of packed rows."""
    return min(get_shuffle_partitions(spark), _MAX_TABLE_BUCKETS)


def materialize_bucketed(workspace: Workspace, df: DataFrame, key: str) -> DataFrame:
    """Store rows with large payloads bucketed by ``key``, so grouping by it needs no shuffle."""
    return workspace.store_bucketed(
        df, key, get_table_bucket_count(df.sparkSession), **LARGE_VALUE_WRITE_OPTIONS
    )
