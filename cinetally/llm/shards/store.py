"""Write, read and search a corpus stored as token shards.

A store is a directory with two Parquet tables:

- ``shards`` has one zstd-compressed, single-row file per shard. The row holds the bit planes of the
  shard's wavelet matrix, the ids and lengths of its documents, its ``part`` (a range partition of
  document ids), and its token ``offset`` within that partition.
- ``parts`` holds the start position of each partition. It is written last, so a store without it
  is incomplete.

Positions are zero-based token offsets across the whole store. A document never spans shards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from cinetally.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    chunk_slices,
)
from cinetally.llm.common.batches import (
    WorkerSingleton,
    rebatch,
    limit_arrow_batch_size,
)
from cinetally.llm.common.documents import select_texts
from cinetally.llm.common.layout import LARGE_VALUE_WRITE_OPTIONS
from cinetally.llm.shards.encoder import TextEncoder
from cinetally.llm.shards.wavelet import WaveletMatrix, build_bit_planes
from cinetally.operators.partitioning import get_shuffle_partitions, sized_for_join
from cinetally.operators.ranking import with_running_total
from cinetally.storage import files
from cinetally.storage.scratch import eager_shuffle_cleanup

SHARD_BYTES = 6 * 2**20

_SHARD_SCHEMA = (
    "offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " planes array<binary>"
)
_PARTITION_OFFSET_SCHEMA = "part int, part_start bigint"
_TOKENS_PER_BATCH = 2**17


def write_shards(
    documents: DataFrame,
    path: str,
    tokenizer_path: str | Path,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> TokenStore:
    """Encode ``documents`` with a ``tokenizers`` file and write a new store at ``path``.

    Documents are sorted by ascending ``doc_id``, nulls first, with ties broken by text. Duplicate
    rows are kept. ``end_id`` is appended to every document, so a null or empty text yields only
    that token. Each shard holds about ``shard_bytes`` of text, or a single larger document.
    """
    spark = documents.sparkSession
    files.require_absent(spark, path)
    encoder = WorkerSingleton(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )
    shards = (
        select_texts(documents)
        .repartitionByRange(get_shuffle_partitions(spark), "doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(partial(_build_shards, encoder, end_id, shard_bytes), _SHARD_SCHEMA)
        .withColumn("part", spark_partition_id())
    )
    with eager_shuffle_cleanup(spark), limit_arrow_batch_size(spark):
        writer = shards.write.options(**LARGE_VALUE_WRITE_OPTIONS, maxRecordsPerFile=1)
        writer.parquet(files.join(path, "shards"), compression="zstd")

    partition_sizes = (
        _read_shards(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    partition_totals = with_running_total(partition_sizes, ["part"], "n_tokens")
    partition_totals.selectExpr(
        "part", "running_total - n_tokens AS part_start"
    ).write.parquet(files.join(path, "parts"))
    return TokenStore(spark, path)


def _build_shards(
    encoder: WorkerSingleton,
    end_id: int,
    shard_bytes: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in rebatch(batches, shard_bytes):
        encoded = encoder.get().encode(batch["text"])
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), end_id)
        yield pa.record_batch(
            {
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(batch["doc_id"], [len(batch)]),
                "lengths": to_list_array(lengths + 1, [len(batch)]),
                "planes": [build_bit_planes(ids)],
            }
        )
        offset += len(ids)


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_SHARD_SCHEMA}, part int").parquet(
        files.join(path, "shards")
    )


class _Shard(NamedTuple):
    start: int
    doc_ids: pa.Array
    lengths: np.ndarray
    matrix: WaveletMatrix

    def describe(self, positions: np.ndarray, token_ids: np.ndarray) -> pa.RecordBatch:
        """Return ``position, token_id, doc_id, doc_position`` for shard-local positions."""
        offsets = lengths_to_offsets(self.lengths)
        doc_indices = np.searchsorted(offsets, positions, side="right") - 1
        return pa.record_batch(
            {
                "position": self.start + positions,
                "token_id": token_ids.astype(np.int32),
                "doc_id": self.doc_ids.take(doc_indices),
                "doc_position": positions - offsets[doc_indices],
            }
        )


class TokenStore:
    """Reader for the token store at ``path``. Queries run in parallel across shards."""

    _TOKENS = "position bigint, token_id int, doc_id bigint, doc_position bigint"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._shards = _read_shards(spark, path)
        self._parts = sized_for_join(
            spark.read.schema(_PARTITION_OFFSET_SCHEMA).parquet(
                files.join(path, "parts")
            )
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Return ``doc_id, start, ids`` for every document, including its end token.

        With ``as_bytes``, the ids are packed as little-endian 32-bit integers instead of an array.
        """

        def decode_documents(shard: _Shard) -> Iterator[pa.RecordBatch]:
            values = shard.matrix.values()
            offsets = lengths_to_offsets(shard.lengths)
            for chunk in chunk_slices(shard.lengths, _TOKENS_PER_BATCH):
                chunk_values = values[offsets[chunk.start] : offsets[chunk.stop]]
                ids = to_list_array(chunk_values.astype(np.int32), shard.lengths[chunk])
                columns = {
                    "doc_id": shard.doc_ids[chunk],
                    "start": shard.start + offsets[chunk],
                }
                yield pa.record_batch(
                    columns | {"ids": to_binary_array(ids) if as_bytes else ids}
                )

        ids_type = "binary" if as_bytes else "array<int>"
        return self._ask(
            self._shards,
            decode_documents,
            f"doc_id bigint, start bigint, ids {ids_type}",
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Return ``position, token_id, doc_id, doc_position`` for positions in ``[start, end)``.

        Files from partitions outside the range are skipped using Parquet statistics.
        """

        def read_range(shard: _Shard) -> Iterator[pa.RecordBatch]:
            low, high = np.clip(
                [start - shard.start, end - shard.start], 0, shard.matrix.length
            )
            for batch_start in range(low, high, _TOKENS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, high)
                )
                yield shard.describe(positions, shard.matrix.access(positions))

        first_part, last_part = self._parts.select(
            [
                F.max(when(col("part_start") <= bound, col("part")))
                for bound in (start, end)
            ]
        ).first()
        shards = self._shards.filter(
            col("part").between(first_part or 0, last_part or 0)
        )
        return self._ask(shards, read_range, self._TOKENS)

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, occurrences`` per id, using two rank queries per plane and shard."""
        unique_ids = sorted(set(token_ids))

        def count_tokens(shard: _Shard) -> Iterator[pa.RecordBatch]:
            counts = np.array(
                [shard.matrix.count(token_id) for token_id in unique_ids], np.int64
            )
            yield pa.record_batch(
                {"token_id": np.array(unique_ids, np.int32), "occurrences": counts}
            )

        shard_counts = self._ask(
            self._shards, count_tokens, "token_id int, occurrences bigint"
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def occurrences(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``position, token_id, doc_id, doc_position`` per occurrence of ``token_ids``."""
        unique_ids = sorted(set(token_ids))

        def locate_tokens(shard: _Shard) -> Iterator[pa.RecordBatch]:
            for token_id in unique_ids:
                positions = shard.matrix.locate(token_id)
                yield shard.describe(positions, np.full(len(positions), token_id))

        return self._ask(self._shards, locate_tokens, self._TOKENS)

    def _ask(
        self,
        shards: DataFrame,
        question: Callable[[_Shard], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        shards_with_start = shards.join(self._parts, "part").selectExpr(
            "part_start + offset AS start", "n_tokens", "doc_ids", "lengths", "planes"
        )
        return shards_with_start.mapInArrow(partial(_query_shards, question), schema)


def _query_shards(
    question: Callable[[_Shard], Iterator[pa.RecordBatch]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, n_tokens, doc_ids, lengths, planes in zip(*batch.columns):
            matrix = WaveletMatrix(planes.as_py(), n_tokens.as_py())
            shard = _Shard(
                start.as_py(), doc_ids.values, lengths.values.to_numpy(), matrix
            )
            yield from question(shard)
