"""Versioned Parquet tables with atomic commits.

Restartable jobs need two guarantees that a plain Parquet directory lacks: partial writes must stay
invisible, and retried writes must be idempotent. Each commit is therefore written to its own
directory and becomes visible only once it contains a marker file. Nothing is overwritten or
renamed, which also suits object stores. A table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cinetally.storage import files, keyed

_COMMIT_MARKER = "_COMMITTED"
_SNAPSHOT = "snapshot"
_CHANGE = "change"


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns, preserving types. This is the usual ``merge``."""
    sums = [
        F.sum(name).cast(dtype).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sums)


class _Commit(NamedTuple):
    version: int
    kind: str
    folder: str


class VersionedTable:
    """A merge-on-read table made up of its latest snapshot and the changes committed after it.

    ``merge`` reduces rows from multiple commits to one row per key, for example by summing counts,
    so the cost of an update depends only on the size of the change. Without it, rows are only
    appended. Every ``compact_after`` changes are compacted into a snapshot; None disables this.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_after: int | None = 16,
    ) -> None:
        self.path = path
        self._spark = spark
        self._merge = merge
        self._compact_after = compact_after
        self._schema: StructType | None = None
        self._written: list[_Commit] = []

    def versions(self) -> list[int]:
        """Return the committed versions in ascending order."""
        return sorted({commit.version for commit in self._commits()})

    def latest_version(self) -> int | None:
        """Return the highest committed version, or None if the table has no commits."""
        return max(self.versions(), default=None)

    def next_version(self) -> int:
        """Return the next version, for commits that have no externally assigned number."""
        return max(self.versions(), default=-1) + 1

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        df, commit_count = self.read_parts(version)
        return self._merge(df) if self._merge and commit_count > 1 else df

    def read_parts(self, version: int | None = None) -> tuple[DataFrame, int]:
        """Return the unmerged rows as of ``version`` and the number of commits they come from."""
        commits = self._live(self._commits(), version)
        return self._load(commits), len(commits)

    def read_change(self, version: int) -> DataFrame:
        """Read the rows that were appended in ``version``."""
        return self._load(
            [c for c in self._commits() if (c.version, c.kind) == (version, _CHANGE)]
        )

    def append(self, df: DataFrame, version: int, **options: Any) -> None:
        """Commit a change with at most one row per key, unless the table has reached ``version``.

        ``options`` are passed to the table's writer.
        """
        active_commits = self._live(self._commits())
        if active_commits and version <= active_commits[-1].version:
            return
        if self._compact_after and len(active_commits) > self._compact_after:
            self._commit(self.read(), active_commits[-1].version, _SNAPSHOT)
        self._commit(df, version, _CHANGE, **options)

    def replace(self, df: DataFrame, version: int) -> None:
        """Commit ``df`` as a full snapshot, unless the table has reached ``version``."""
        latest = self.latest_version()
        if latest is None or version > latest:
            self._commit(df, version, _SNAPSHOT)

    def superseded(self) -> list[str]:
        """Return the commit directories before the second-latest snapshot, all safe to delete."""
        commits = self._commits()
        snapshot_indices = [
            i for i, commit in enumerate(commits) if commit.kind == _SNAPSHOT
        ]
        return [
            commit.folder for commit in commits[: max(snapshot_indices[:-1], default=0)]
        ]

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker_path in files.glob(
            self._spark, files.join(self.path, "*", _COMMIT_MARKER)
        ):
            dir_name = marker_path.split("/")[-2]
            version, kind, _ = dir_name.split("-")
            commits.append(_Commit(int(version), kind, files.join(self.path, dir_name)))
        return sorted(
            commits, key=lambda commit: (commit.version, commit.kind == _SNAPSHOT)
        )

    @staticmethod
    def _live(commits: list[_Commit], version: int | None = None) -> list[_Commit]:
        visible = [
            commit for commit in commits if version is None or commit.version <= version
        ]
        snapshot_indices = [
            i for i, commit in enumerate(visible) if commit.kind == _SNAPSHOT
        ]
        return visible[max(snapshot_indices, default=0) :]

    def _load(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no such version is committed in {self.path}")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(commit.folder for commit in commits))
        self._schema = df.schema
        return df

    def _commit(self, df: DataFrame, version: int, kind: str, **options: Any) -> None:
        commit_dir = files.join(self.path, f"{version:010d}-{kind}-{uuid.uuid4().hex}")
        self._write(df, commit_dir, **options)
        files.touch(self._spark, files.join(commit_dir, _COMMIT_MARKER))
        self._schema = df.schema
        self._written.append(_Commit(version, kind, commit_dir))
        self._drop_superseded()

    def _write(self, df: DataFrame, commit_dir: str, **options: Any) -> None:
        df.write.parquet(commit_dir, **options)

    def _drop_superseded(self) -> None:
        """Delete the commits that this instance wrote before its second-latest snapshot.

        The last two snapshots are retained for concurrent readers. Commits from earlier runs
        are never deleted.
        """
        snapshot_indices = [
            i for i, commit in enumerate(self._written) if commit.kind == _SNAPSHOT
        ]
        if len(snapshot_indices) > 1:
            for commit in self._written[: snapshot_indices[-2]]:
                files.remove_directory(self._spark, commit.folder)
            del self._written[: snapshot_indices[-2]]


class KeyedAppendOnlyTable(VersionedTable):
    """An append-only table, bucketed by key so that looking up a few keys is cheap."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        compact_after: int | None = 256,
    ) -> None:
        super().__init__(spark, path, compact_after=compact_after)
        self._columns = StructType.fromDDL(schema)
        self._key = key

    def read_buckets(self, keys_df: DataFrame, version: int | None = None) -> DataFrame:
        """Like :meth:`read`, but scan only the buckets for the keys in ``keys_df``."""
        commits = self._live(self._commits(), version)
        return self._read_commits(commits, keys_df.select(self._key))

    def _load(self, commits: list[_Commit]) -> DataFrame:
        if not commits:
            raise FileNotFoundError(f"no such version is committed in {self.path}")
        return self._read_commits(commits)

    def _read_commits(
        self, commits: list[_Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        commit_dirs = [commit.folder for commit in commits]
        return keyed.read_bucketed_tables(
            self._spark, commit_dirs, self._columns, keys_df
        )

    def _write(self, df: DataFrame, commit_dir: str, **options: Any) -> None:
        keyed.write(df.to(self._columns), commit_dir, self._key, **options)
