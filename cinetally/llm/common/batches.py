"""Utilities for processing texts in Python in batches bounded by bytes rather than row count."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from cinetally.llm.common.arrays import lengths_to_offsets, chunk_slices
from cinetally.llm.common.documents import whole_text
from cinetally.storage.scratch import setting

BATCH_BYTES = 2 * 2**20

# Per-row overhead that bounds the row count of a batch when the texts are empty.
_BYTES_PER_ROW = 128

Built = TypeVar("Built")


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that limits Arrow batches sent to Python to ``BATCH_BYTES``.

    Spark's default of 64 MB is buffered off-heap several times per task.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by the Arrow and NumPy allocators, as workers outlive tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``batch_bytes`` of ``text``, preserving order.

    A batch may exceed the limit by at most one text.
    """
    pending, remaining_bytes = [], batch_bytes
    for batch in batches:
        offsets = lengths_to_offsets(_estimate_row_bytes(batch["text"]))
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
            remaining_bytes = batch_bytes
            start = end
        if start < len(batch):
            # Copy the remaining rows so that a large source batch can be freed.
            pending.append(batch.take(np.arange(start, len(batch))))
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)
    release_memory()


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW


def map_text_batches(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded, non-empty batches of non-null texts."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        row_bytes = _estimate_row_bytes(texts)
        # Split evenly so that an input just over the batch size does not leave a tiny last chunk.
        chunk_bytes = (
            row_bytes.sum() // max(round(row_bytes.sum() / batch_bytes), 1) + 1
        )
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_slices(row_bytes, chunk_bytes)]
        )

    return arrow_udf(apply_in_chunks, return_type)(whole_text(text))


class WorkerSingleton(Generic[Built]):
    """An object built lazily from a size-bounded broadcast, once per Python worker and job."""

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], source: Any
    ) -> None:
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"source": source})

    def get(self) -> Built:
        """Return the current process's instance, building it on first access."""
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(cache["source"])
        return cache["built"]
