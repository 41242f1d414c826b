"""Storage of a corpus as dictionary-encoded blocks of documents.

Per-word data can then be looked up once per block and mapped to tokens by their dictionary codes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from cinetally.llm.common import layout, parcels
from cinetally.llm.common.arrays import lengths_to_offsets, chunk_slices
from cinetally.llm.common.batches import rebatch, release_memory, limit_arrow_batch_size
from cinetally.llm.common.documents import select_texts
from cinetally.llm.common.packing import Columns, pack, unpack
from cinetally.llm.common.words import TokenizedTexts, hash_strings
from cinetally.operators.partitioning import repartition_if_small
from cinetally.storage.scratch import Workspace

BLOCK_BYTES = 8 * 2**20

_BLOCK_SCHEMA = "doc_ids array<bigint>, words bigint, entries bigint, dictionary binary, codes binary"


class BlockTable(NamedTuple):
    """One row per block, keyed by ``owner``, with total word and dictionary entry counts."""

    rows: DataFrame
    words: int
    entries: int


class Block(NamedTuple):
    """A single block, deserialized inside a task."""

    owner: int
    doc_ids: pa.Array
    words: TokenizedTexts

    @classmethod
    def open(cls, row: pa.Table) -> Block:
        """Deserialize a block from its row, releasing unused memory first."""
        release_memory()
        dictionary = unpack(row["dictionary"][0].as_py())["word"]
        words = TokenizedTexts(dictionary, **unpack(row["codes"][0].as_py()))
        return cls(row["owner"][0].as_py(), row["doc_ids"][0].values, words)

    def parts(self, chunk_words: int) -> Iterator[tuple[pa.Array, TokenizedTexts]]:
        """Yield document IDs and words in chunks of up to ``chunk_words`` plus one document."""
        dictionary, codes, lengths = self.words
        offsets = lengths_to_offsets(lengths)
        for chunk in chunk_slices(lengths, chunk_words):
            chunk_codes = codes[offsets[chunk.start] : offsets[chunk.stop]]
            yield self.doc_ids[chunk], TokenizedTexts(
                dictionary, chunk_codes, lengths[chunk]
            )

    def answers(self, replies: pa.Table, buckets: int) -> Columns:
        """Return the replies to :func:`word_parcels` in dictionary order."""
        return parcels.gather_replies(
            replies, _hash_to_buckets(self.words.dictionary, buckets), buckets
        )


def materialize_blocks(
    workspace: Workspace,
    documents: DataFrame,
    tokenize: Callable[[pa.Array], TokenizedTexts],
    block_bytes: int = BLOCK_BYTES,
) -> BlockTable:
    """Split ``documents`` into blocks of about ``block_bytes`` and store them without a shuffle.

    The blocks must be materialized because a recomputed task could produce different boundaries.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, block_bytes):
            yield _encode_block(batch["doc_id"], tokenize(batch["text"]))

    totals = Observation()
    blocks = (
        repartition_if_small(select_texts(documents))
        .mapInArrow(encode_batches, _BLOCK_SCHEMA)
        .withColumn("owner", monotonically_increasing_id())
        .observe(
            totals, F.sum("words").alias("words"), F.sum("entries").alias("entries")
        )
    )
    with limit_arrow_batch_size(documents.sparkSession):
        materialized = layout.materialize_bucketed(workspace, blocks, "owner")
    return BlockTable(
        materialized, totals.get["words"] or 0, totals.get["entries"] or 0
    )


def _encode_block(doc_ids: pa.Array, words: TokenizedTexts) -> pa.RecordBatch:
    counts = np.bincount(words.codes, minlength=len(words.dictionary))
    # Assign the smallest codes to the most frequent words for better compression.
    order = np.argsort(-counts, kind="stable")
    codes = np.argsort(order).astype(np.int32)[words.codes]
    dictionary = {"word": words.dictionary.take(order), "count": counts[order]}
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
            "words": [len(codes)],
            "entries": [len(order)],
            "dictionary": [pack(dictionary)],
            "codes": [pack({"codes": codes, "lengths": words.lengths})],
        }
    )


def word_parcels(blocks: BlockTable, buckets: int) -> DataFrame:
    """Hash-partition each block's dictionary by word into ``word, count`` request messages."""

    def build_requests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for owner, dictionary in zip(
                batch["owner"].to_pylist(), batch["dictionary"]
            ):
                entries = unpack(dictionary.as_py())
                bucket_ids = _hash_to_buckets(entries["word"], buckets)
                yield from parcels.send(
                    owner, bucket_ids, entries, buckets
                ).to_batches()

    return blocks.rows.select("owner", "dictionary").mapInArrow(
        build_requests, parcels.SCHEMA
    )


def _hash_to_buckets(words: pa.Array, buckets: int) -> np.ndarray:
    return (hash_strings(words) % buckets).astype(np.int64)
