"""Writers for job results. All of them fail if the output path already exists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cinetally.operators.partitioning import get_shuffle_partitions

# Part numbers are padded to five digits. Beyond that, file name order no longer matches row order.
_MAX_ORDERED_FILES = 100_000


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as a Parquet table and return a DataFrame that reads it."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str, single_file: bool = False) -> None:
    """Write CSV files with a header, preserving leading and trailing whitespace in values.

    ``single_file`` is intended for summaries. It adds a shuffle so that only the write, and not
    the upstream computation, runs in a single task.
    """
    (rows.repartition(1) if single_file else rows).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_csv`, applying ``schema`` by column position."""
    return spark.read.csv(path, schema, header=True, escape='"', mode="FAILFAST")


def write_sorted_text(
    rows: DataFrame, path: str, line: Column, order: list[str]
) -> None:
    """Write one ``line`` per row, globally sorted by ``order`` when files are read in name order."""
    file_count = min(get_shuffle_partitions(rows.sparkSession), _MAX_ORDERED_FILES)
    sorted_df = rows.repartitionByRange(file_count, *order).sortWithinPartitions(*order)
    sorted_df.select(line).write.text(path)


def write_report(sorted_df: DataFrame, path: str) -> None:
    """Write the ``report_line`` column of a sorted DataFrame as text, preserving row order."""
    sorted_df.select("report_line").write.text(path)
