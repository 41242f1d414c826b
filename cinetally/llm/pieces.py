"""SentencePiece encoding and decoding, using a lookup table of distinct chunks to encode.

A chunk is a run of whitespace markers plus the following word. As long as no piece crosses a chunk
boundary, a chunk's segmentation is independent of its context. Each distinct chunk in the corpus is
therefore segmented once, in its hash bucket, and its token ids are joined back to every occurrence.
"""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from cinetally.llm.common import layout, parcels
from cinetally.llm.common.arrays import (
    to_binary_array,
    to_list_array,
    list_sums,
    lengths_to_offsets,
)
from cinetally.llm.common.batches import WorkerSingleton
from cinetally.llm.common.blocks import (
    BLOCK_BYTES,
    Block,
    materialize_blocks,
    word_parcels,
)
from cinetally.llm.common.words import (
    TokenizedTexts,
    from_utf8_buffers,
    to_utf8_buffers,
)
from cinetally.storage.scratch import Workspace

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Dummy prefix that makes SentencePiece encode a chunk as if it were in the middle of a text.
_LEAD = "a"
_CHUNKS_PER_CALL = 20_000
_CHUNKS_PER_BATCH = 200_000
_IDS = pa.list_(pa.int32())


class SentencePieceCodec:
    """Encoder and decoder that exactly matches SentencePiece for the model file at ``path``.

    Raises ``ValueError`` if a piece in the model crosses a whitespace marker, or if the model adds
    no marker before the first word.
    """

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        model = Path(path).read_bytes()
        _validate_word_boundaries(_load(model))
        self._processor = WorkerSingleton(spark, _load, model)

    def encode(
        self,
        documents: DataFrame,
        *,
        add_bos: bool = True,
        add_eos: bool = True,
        as_bytes: bool = False,
        with_decoded: bool = False,
        block_bytes: int = BLOCK_BYTES,
        bucket_records: int = layout.BUCKET_RECORDS,
    ) -> DataFrame:
        """Return ``doc_id, ids`` for each row of ``documents``, including duplicates and null ids.

        A null or empty text yields only the BOS and EOS ids. Texts are never truncated.
        Only each block's distinct chunks and their ids are shuffled, never the texts.

        ``as_bytes`` returns the ids as packed little-endian 32-bit integers instead of an array.
        ``with_decoded`` adds a ``decoded`` column with the ids decoded to text in the same task.
        """
        spark = documents.sparkSession
        processor = self._processor
        blocks = materialize_blocks(
            Workspace(spark),
            documents,
            partial(_split_into_chunks, processor),
            block_bytes,
        )
        num_buckets = layout.get_bucket_count(spark, blocks.entries, bucket_records)
        requests_df = word_parcels(blocks, num_buckets)
        requests_by_bucket = parcels.route_requests(requests_df, num_buckets).groupBy(
            "bucket"
        )
        replies_df = requests_by_bucket.applyInArrow(
            lambda requests: _segment_bucket(processor, requests), parcels.SCHEMA
        )
        routed_replies_df = parcels.route_replies(requests_df, replies_df, num_buckets)

        def encode_block(block_row: pa.Table, replies: pa.Table) -> pa.Table:
            block, batches = Block.open(block_row), []
            chunk_ids = block.answers(replies, num_buckets).get(
                "ids", pa.array([], _IDS)
            )
            for doc_ids, chunks in block.parts(_CHUNKS_PER_BATCH):
                ids = _place(processor.get(), chunk_ids, chunks, [add_bos, add_eos])
                columns = {
                    "doc_id": doc_ids,
                    "ids": to_binary_array(ids) if as_bytes else ids,
                }
                decoded = {"decoded": _decode(processor, ids)} if with_decoded else {}
                batches.append(pa.record_batch(columns | decoded))
            return pa.Table.from_batches(batches)

        schema = f"doc_id bigint, ids {'binary' if as_bytes else 'array<int>'}"
        schema += ", decoded string" * with_decoded
        return parcels.cogroup_apply(
            blocks.rows, routed_replies_df, "owner", encode_block, schema
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text, ignoring BOS and EOS. Null input returns null."""
        processor = self._processor
        return arrow_udf(lambda id_lists: _decode(processor, id_lists), "string")(ids)


def _load(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def _validate_word_boundaries(processor: SentencePieceProcessor) -> None:
    for piece in processor.id_to_piece(list(range(len(processor)))):
        if MARKER in piece.lstrip(MARKER):
            raise ValueError(f"the piece {piece!r} crosses a white-space marker")
    if processor.normalize(_LEAD) != MARKER + _LEAD:
        raise ValueError("the model puts no white-space marker before the first word")


def _split_into_chunks(processor: WorkerSingleton, texts: pa.Array) -> TokenizedTexts:
    """Normalize the texts and split them into chunks, replacing markers with plain spaces."""
    normalize = processor.get().normalize
    normalized = [normalize(text).replace(MARKER, " ") for text in texts.to_pylist()]
    data, offsets = to_utf8_buffers(pa.array(normalized, pa.large_string()))
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return TokenizedTexts.of(
        from_utf8_buffers(data, boundaries),
        np.diff(np.searchsorted(boundaries, offsets)),
    )


def _segment_bucket(processor: WorkerSingleton, requests: pa.Table) -> pa.Table:
    """Segment each distinct chunk in a bucket and build the replies for the requesting blocks."""
    encode = partial(processor.get().encode, num_threads=1)
    records, sizes = parcels.unpack_messages(requests)
    chunks = records["word"].dictionary_encode()
    encoded_batches = []
    for start in range(0, len(chunks.dictionary), _CHUNKS_PER_CALL):
        batch = chunks.dictionary[start : start + _CHUNKS_PER_CALL].to_numpy(
            zero_copy_only=False
        )
        encoded_batches.append(pa.array(encode(list(_LEAD + batch)), _IDS))
    chunk_ids = pc.list_slice(pa.concat_arrays(encoded_batches), len(encode(_LEAD)))
    return parcels.build_replies(
        requests, sizes, {"ids": chunk_ids.take(chunks.indices)}
    )


def _place(
    processor: SentencePieceProcessor,
    chunk_ids: pa.Array,
    chunks: TokenizedTexts,
    bos_eos_mask: list[bool],
) -> pa.ListArray:
    """Concatenate each text's chunk token ids, adding BOS and EOS as set in ``bos_eos_mask``."""
    ordered_ids = chunk_ids.take(chunks.codes)
    lengths = list_sums(ordered_ids.value_lengths().to_numpy(), chunks.lengths)
    offsets = lengths_to_offsets(lengths)
    insert_positions = np.column_stack([offsets[:-1], offsets[1:]])[
        :, bos_eos_mask
    ].reshape(-1)
    special_ids = np.array([processor.bos_id(), processor.eos_id()])[bos_eos_mask]
    ids = np.insert(
        ordered_ids.flatten().to_numpy(),
        insert_positions,
        np.tile(special_ids, len(lengths)),
    )
    return to_list_array(ids, lengths + len(special_ids))


def _decode(processor: WorkerSingleton, ids: pa.Array) -> pa.Array:
    decode = processor.get().decode
    id_lists = (row.values.to_numpy().tolist() if row.is_valid else None for row in ids)
    return pa.array(
        [
            None if token_ids is None else decode(token_ids) or ""
            for token_ids in id_lists
        ],
        pa.string(),
    )
