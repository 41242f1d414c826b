"""Intermediate data in the cluster's shared scratch directory, which survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cinetally.storage import bucketed, files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the context's checkpoint folder.

    Where neither is set, a single-machine session gets a temporary folder. A cluster does not,
    because its executors could not read one another's files there.
    """
    sc = spark.sparkContext
    scratch_root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        scratch_root = tempfile.mkdtemp(prefix="cinetally-")
    if urlparse(scratch_root).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return files.join(
        get_scratch_root(spark), "cinetally", f"{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the scratch directory and truncate the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(rows.observe(observation, *metric_columns)), observation.get


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and count them in the same pass."""
    checkpointed_df, metrics = checkpoint_with_metrics(rows, row_count=count("*"))
    return checkpointed_df, metrics["row_count"]


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of a ``with`` block."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete the shuffle files of each write in the ``with`` block as soon as it finishes.

    Otherwise they stay on executor disks until the next garbage collection.
    """
    return setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


class Workspace:
    """A scratch subdirectory for intermediate tables, deleted when its ``with`` block exits.

    Unlike a checkpoint, a table does not preserve partitioning or partition order, but it supports
    column pruning and has accurate size statistics. A checkpoint inherits its plan's size estimate,
    whose digit count multiplies with each iteration of a self-join loop until planning stalls.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove_directory(self._spark, self._folder)

    def store(self, rows: DataFrame, **options: Any) -> DataFrame:
        """Write ``rows`` to Parquet with the given writer options and read the table back."""
        table_path = files.join(self._folder, uuid.uuid4().hex)
        with eager_shuffle_cleanup(self._spark):
            rows.write.options(**options).parquet(table_path)
        return self._spark.read.schema(rows.schema).parquet(table_path)

    def store_counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """:meth:`store` ``rows`` and count them in the same pass."""
        observation = Observation()
        return (
            self.store(rows.observe(observation, count("*").alias("rows"))),
            observation.get["rows"],
        )

    def store_bucketed(
        self, rows: DataFrame, key: str, buckets: int, **options: Any
    ) -> DataFrame:
        """Store ``rows`` bucketed by ``key``, so joins and aggregations on it avoid a shuffle."""
        table_path = files.join(self._folder, uuid.uuid4().hex)
        with eager_shuffle_cleanup(self._spark):
            bucketed.write(rows, table_path, key, buckets, **options)
        return bucketed.read(
            self._spark, table_path, rows.schema.toNullable().toDDL(), key, buckets
        )


def store(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back. The table is not cleaned up."""
    return Workspace(rows.sparkSession).store(rows)


def store_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """:func:`store` ``rows`` and count them in the same pass."""
    return Workspace(rows.sparkSession).store_counted(rows)
