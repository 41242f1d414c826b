"""Parquet tables hash-partitioned on a 64-bit key for point lookups without a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, lit, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

_LAYOUT = ["bucket_count", "bucket"]
_ROWS_PER_BUCKET = 4_000_000
_BUCKET_BITS = range(3, 17)


def _bucket_id(key: Column, bucket_count: Column | int) -> Column:
    return pmod(xxhash64(key.cast("bigint")), bucket_count)


def buckets_for(row_count: int) -> int:
    """Return the bucket count for a table of ``row_count`` rows.

    It is a power of two, so each bucket of a smaller table is a union of a larger table's buckets.
    """
    bits = (row_count // _ROWS_PER_BUCKET).bit_length()
    return 2 ** min(max(bits, _BUCKET_BITS[0]), _BUCKET_BITS[-1])


def write(
    df: DataFrame, path: str, key: str, bucket_count: int | None = None
) -> DataFrame:
    """Write ``df`` partitioned by hash bucket of ``key`` and sorted by key, and return the table.

    By default the rows are counted to choose the bucket count. It is encoded in the partition
    path, so readers need not know it. The rebalance hint splits skewed buckets across tasks.
    """
    num_buckets = bucket_count or buckets_for(df.count())
    (
        df.withColumn("bucket_count", lit(num_buckets))
        .withColumn("bucket", _bucket_id(col(key), num_buckets))
        .hint("rebalance", "bucket")
        .sortWithinPartitions(*_LAYOUT, key)
        .write.partitionBy(*_LAYOUT)
        .parquet(path)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path).drop(*_LAYOUT)


def read_by_key(spark: SparkSession, path: str, key: str, value: int) -> DataFrame:
    """Read the rows where ``key`` equals ``value``.

    Partition pruning skips the other buckets, and Parquet statistics skip most of the matching one.
    """
    lookup_value = lit(value).cast("bigint")
    in_bucket = col("bucket") == _bucket_id(lookup_value, col("bucket_count"))
    return (
        spark.read.parquet(path)
        .filter(in_bucket & (col(key) == lookup_value))
        .drop(*_LAYOUT)
    )


def read_bucketed_tables(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read the union of the tables at ``paths``. Bucket counts must come from :func:`buckets_for`.

    If ``keys``, a single-column DataFrame, is given, Spark scans only the buckets that can contain
    those keys.
    """
    partitioned_schema = StructType(
        [*schema, *(StructField(name, LongType()) for name in _LAYOUT)]
    )
    # Without this option, partition discovery fails when there are multiple root paths.
    reader = spark.read.schema(partitioned_schema).option(
        "ignoreInvalidPartitionPaths", True
    )
    df = reader.parquet(*paths)
    if keys is not None:
        slots = broadcast(_get_bucket_slots(keys))
        df = df.join(
            slots, df["bucket_count"] + df["bucket"] == slots["slot"], "left_semi"
        )
    return df.drop(*_LAYOUT)


def _get_bucket_slots(keys: DataFrame) -> DataFrame:
    """Return the distinct ``slot`` values of ``keys`` for every supported bucket count.

    A slot is ``bucket_count + bucket``, which uniquely identifies both. There are fewer than 2^17
    slots regardless of the number of keys.
    """
    bucket_counts = [2**bits for bits in _BUCKET_BITS]
    slots = explode(
        array(*(_bucket_id(keys[0], count) + count for count in bucket_counts))
    )
    # The filter is always true, but dynamic partition pruning requires one on this side of the join.
    return (
        keys.select(slots.alias("slot"))
        .filter(col("slot") >= bucket_counts[0])
        .distinct()
    )
