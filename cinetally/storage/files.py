"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(base_path: str, *names: str) -> str:
    """Append path segments to a local path or URI."""
    return "/".join([str(base_path).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Recursively find a non-empty file in a path or glob, skipping names Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)

    def search(statuses) -> str | None:
        for status in statuses:
            if status.isDirectory():
                children = fs.listStatus(status.getPath())
                if data_file := search(
                    child
                    for child in children
                    if child.getPath().getName()[0] not in "._"
                ):
                    return data_file
            elif status.getLen() and status.getPath().getName()[0] not in "._":
                return status.getPath().toString()
        return None

    return search(fs.globStatus(hadoop_path) or [])


def read_head_and_tail(
    spark: SparkSession, path: str, count: int
) -> tuple[bytes, bytes]:
    """Return the first and last ``count`` bytes of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        head = bytes(stream.readNBytes(count))
        stream.seek(max(fs.getFileStatus(hadoop_path).getLen() - count, 0))
        return head, bytes(stream.readNBytes(count))
    finally:
        stream.close()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def remove_directory(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote in this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)
