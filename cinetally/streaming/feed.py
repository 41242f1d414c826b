"""Streaming file source that reads incoming files as typed rows."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cinetally.sources.delimited import FeedLayout
from cinetally.sources.lines import number_lines, with_file_metadata
from cinetally.sources.tables import is_parquet, read_parquet
from cinetally.storage import files
from cinetally.storage.scratch import Workspace, setting
from cinetally.storage.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, int], None]

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_CONF_LOCK = threading.Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a file stream.

    Without ``poll_seconds``, the stream processes all available files and stops, which suits
    scheduled jobs. With it, the stream polls for new files at that interval until interrupted.
    """

    files_per_batch: int = 1000
    poll_seconds: float | None = None


class FeedStream:
    """A stream of the text files, Parquet lines or typed Parquet rows that arrive at ``path``.

    Lines are parsed with ``layout``, if given, and malformed lines are written to the versioned
    table ``<output>/rejects``. Spark checkpoints each batch's file list under ``<output>/progress``.
    On restart it replays the unfinished batch with the same batch ID, so a handler that commits to
    a :class:`VersionedTable` with that ID as the version gets exactly-once semantics. The stream
    fails if its first batch has no valid lines; in later batches, a bad file is only quarantined.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        output: str,
        layout: FeedLayout | None,
        pace: TriggerConfig,
    ) -> None:
        self._spark = spark
        self._path = path
        self._output = output
        self._pace = pace
        reader = spark.readStream.option("maxFilesPerTrigger", pace.files_per_batch)
        source_path = path if files.is_directory(spark, path) else _as_glob(path)
        if is_parquet(spark, path):
            self._raw = reader.schema(read_parquet(spark, path).schema).parquet(
                source_path
            )
        else:
            self._raw = with_file_metadata(
                reader.text(source_path, recursiveFileLookup=True)
            )
        self._layout = layout if "line" in self._raw.columns else None
        self._rejects = get_rejects_table(spark, output)

    def no_rows(self) -> DataFrame:
        """Return an empty batch, for building results before any file has arrived."""
        return self._spark.createDataFrame([], self._rows().schema)

    def for_each_batch(self, handler: BatchHandler) -> None:
        """Call ``handler`` with the typed rows and batch ID of each micro-batch."""
        with self._running(
            self._raw, "batches", "append", self._parsing(handler)
        ) as query:
            query.awaitTermination()

    def for_each_total(
        self,
        aggregate: Callable[[DataFrame], DataFrame],
        handler: BatchHandler,
        state_partitions: int,
    ) -> None:
        """Run ``aggregate`` statefully and call ``handler`` with the complete result per batch.

        ``state_partitions`` is the number of state store partitions. It is fixed by the first run.
        """
        with ExitStack() as stack:
            totals_context = self._running(
                aggregate(self._rows()), "totals", "complete", handler
            )
            # A query copies the session config when it starts.
            with _CONF_LOCK, setting(
                self._spark, _SHUFFLE_PARTITIONS_CONF, state_partitions
            ):
                queries = [stack.enter_context(totals_context)]
            if self._layout is not None:
                rejects_handler = self._parsing(lambda batch_df, batch_id: None)
                rejects_context = self._running(
                    self._raw, "batches", "append", rejects_handler
                )
                queries.append(stack.enter_context(rejects_context))
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]

    def _rows(self) -> DataFrame:
        return self._raw if self._layout is None else self._layout.rows(self._raw)

    def _parsing(self, handler: BatchHandler) -> BatchHandler:
        def parse_and_handle(batch_df: DataFrame, batch_id: int) -> None:
            with Workspace(self._spark) as workspace:
                has_line_numbers = "line_no" in batch_df.columns
                lines_df = (
                    batch_df
                    if has_line_numbers
                    else number_lines(workspace, batch_df, per_file=True)
                )
                parsed = self._layout.parse(lines_df)
                self._rejects.append(parsed.rejected, batch_id)
                if batch_id == 0:
                    parsed.require_rows(self._path)
                handler(parsed.rows, batch_id)

        return handler if self._layout is None else parse_and_handle

    @contextmanager
    def _running(
        self,
        stream_df: DataFrame,
        checkpoint_name: str,
        output_mode: str,
        handler: BatchHandler,
    ) -> Iterator[StreamingQuery]:
        interval = self._pace.poll_seconds
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval} seconds"}
        )
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option(
                "checkpointLocation",
                files.join(self._output, "progress", checkpoint_name),
            )
            .foreachBatch(handler)
            .trigger(**trigger)
            .start()
        )
        try:
            yield query
        finally:
            query.stop()


def get_rejects_table(spark: SparkSession, output: str) -> VersionedTable:
    """Return the malformed-lines table under ``output``. Text lines are numbered per file."""
    return VersionedTable(spark, files.join(output, "rejects"))


def _as_glob(path: str) -> str:
    """Turn the last path component into a glob, as Spark cannot stream from a single file path."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}{{{name}}}"
