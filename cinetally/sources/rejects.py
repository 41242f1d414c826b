"""Malformed line handling: quarantine them in a rejects table and, in strict mode, fail the job."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cinetally.sources.tables import TablePath
from cinetally.storage import files, scratch

log = logging.getLogger(__name__)


class MalformedInputError(ValueError):
    """Raised for any malformed line in strict mode, or when a feed has only malformed lines."""


def to_reject_records(lines: DataFrame, feed: str, status: Column) -> DataFrame:
    """Project lines to the rejects table schema: ``feed, line_no, file_name, status, line``."""
    file_name = (
        col("file_name") if "file_name" in lines.columns else lit(None).cast("string")
    )
    return lines.select(
        lit(feed).alias("feed"),
        "line_no",
        file_name.alias("file_name"),
        status.alias("status"),
        "line",
    )


@dataclass(frozen=True)
class ParseResult:
    """The typed rows and rejected lines produced by parsing a feed."""

    feed: str
    rows: DataFrame
    rejected: DataFrame

    def accept(
        self, source_path: str, rejects_path: str | None = None, strict: bool = False
    ) -> DataFrame:
        """Write the rejected lines of the feed at ``source_path`` and return the typed rows.

        Rejects go to a new ``run=...`` partition of the Parquet table at ``rejects_path``, so
        multiple feeds and reruns can share one table. It defaults to the shared scratch directory.
        """
        table_dir = rejects_path or scratch.new_scratch_path(
            self.rows.sparkSession, "rejects"
        )
        run_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        partition_dir = files.join(table_dir, f"run={run_id}")

        observation = Observation()
        self.rejected.observe(
            observation, count("*").alias("count"), F.min("line_no").alias("first")
        ).write.parquet(partition_dir)

        reject_count = observation.get["count"]
        first_line_no = observation.get["first"]
        if reject_count:
            summary = f"{reject_count} malformed {self.feed} lines, from line {first_line_no} on, are in {partition_dir}"
            if strict:
                raise MalformedInputError(summary)
            log.info(summary)
            self.require_rows(source_path)
        return self.rows

    def require_rows(self, source_path: str) -> None:
        """Raise if there are non-empty rejects but no valid rows, which suggests the wrong input.

        Standard tables are exempt because they are known to be the right feed whatever they hold.
        """
        if isinstance(source_path, TablePath):
            return
        if (
            self.rows.isEmpty()
            and not self.rejected.filter("status != 'empty'").isEmpty()
        ):
            raise MalformedInputError(f"{source_path} has no valid line of {self.feed}")
