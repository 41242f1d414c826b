"""Hash-bucketed vocabulary and bigram counts of a corpus, and lookups against them.

A word's id is ``rank_in_bucket * num_buckets + bucket``, so the id identifies the bucket that
stores the word. Bigrams are partitioned by the hash of both ids, which avoids skew by spreading a
frequent context evenly over the bigram buckets.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinetally.llm.common import layout, parcels, words
from cinetally.llm.common.arrays import factorize, splitmix64
from cinetally.llm.common.blocks import Block, BlockTable, word_parcels
from cinetally.llm.common.packing import Columns
from cinetally.storage.scratch import Workspace

END_TOKEN = ""
UNKNOWN_ID = -1

_COUNT_STAT_COLUMNS = ("types", "once", "twice")
_COUNT_BUCKET_SCHEMA = f"{parcels.SCHEMA}, types bigint, once bigint, twice bigint"


class BucketedCounts(NamedTuple):
    """One row per bucket, plus the number of ``types`` overall and seen ``once`` or ``twice``."""

    rows: DataFrame
    buckets: int
    types: int
    once: int
    twice: int


def tokenize(texts: pa.Array) -> words.TokenizedTexts:
    """Split each text into ASCII-lowercased tokens and append the end token."""
    tokenized = words.split(pc.ascii_lower(texts))
    return words.TokenizedTexts(
        pa.concat_arrays(
            [tokenized.dictionary, pa.array([END_TOKEN], tokenized.dictionary.type)]
        ),
        np.insert(
            tokenized.codes, np.cumsum(tokenized.lengths), len(tokenized.dictionary)
        ),
        tokenized.lengths + 1,
    )


def count_words(
    workspace: Workspace, blocks: BlockTable, bucket_records: int
) -> BucketedCounts:
    """Count words into buckets of ``word, count``, each sorted by descending count."""
    buckets = layout.get_bucket_count(
        blocks.rows.sparkSession, blocks.entries, bucket_records
    )

    def aggregate_bucket(messages: pa.Table) -> pa.Table:
        totals = pa.table(parcels.unpack_messages(messages)[0]).group_by(
            "word", use_threads=False
        )
        totals = totals.aggregate([("count", "sum")])
        totals = totals.sort_by([("count_sum", "descending"), ("word", "ascending")])
        return _build_counts_row(
            messages,
            totals["count_sum"].to_numpy(),
            word=totals["word"].combine_chunks(),
        )

    return _aggregate_counts(
        workspace, word_parcels(blocks, buckets), buckets, aggregate_bucket
    )


def count_bigrams(
    workspace: Workspace,
    blocks: BlockTable,
    vocabulary: BucketedCounts,
    bucket_records: int,
) -> BucketedCounts:
    """Count bigrams into buckets of ``context, dish, count``, each sorted by the two word ids."""
    buckets = layout.get_bucket_count(
        blocks.rows.sparkSession, blocks.words, bucket_records
    )
    word_buckets = vocabulary.buckets

    def emit_block_counts(row: pa.Table, replies: pa.Table) -> pa.Table:
        block = Block.open(row)
        ids = block.answers(replies, word_buckets)["id"]
        bigrams = BlockBigrams.of(block)
        records = {"context": ids[bigrams.context], "dish": ids[bigrams.dish]}
        target_buckets = pair_buckets(**records, buckets=buckets)
        records["count"] = np.bincount(bigrams.codes)
        return parcels.send(block.owner, target_buckets, records, buckets)

    def aggregate_bucket(messages: pa.Table) -> pa.Table:
        records, _ = parcels.unpack_messages(messages)
        codes, _ = factorize(bigram_keys(records["context"], records["dish"]))
        counts = np.bincount(codes, records["count"]).astype(np.int64)
        context, dish = np.empty((2, len(counts)), np.int64)
        context[codes], dish[codes] = records["context"], records["dish"]
        order = np.lexsort([dish, context])
        return _build_counts_row(
            messages, counts[order], context=context[order], dish=dish[order]
        )

    word_replies = lookup_words(blocks, vocabulary.rows, word_buckets)
    return _aggregate_counts(
        workspace,
        parcels.cogroup_apply(blocks.rows, word_replies, "owner", emit_block_counts),
        buckets,
        aggregate_bucket,
    )


def _build_counts_row(
    messages: pa.Table, counts: np.ndarray, **keys: np.ndarray | pa.Array
) -> pa.Table:
    stats = [len(counts), np.sum(counts == 1), np.sum(counts == 2)]
    return parcels.build_state_row(
        messages, keys | {"count": counts}, **dict(zip(_COUNT_STAT_COLUMNS, stats))
    )


def _aggregate_counts(
    workspace: Workspace,
    messages: DataFrame,
    buckets: int,
    aggregate_bucket: Callable[[pa.Table], pa.Table],
) -> BucketedCounts:
    counts_df = (
        parcels.route_requests(messages, buckets)
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, _COUNT_BUCKET_SCHEMA)
    )
    observation = Observation()
    observed_df = counts_df.observe(
        observation, *(F.sum(name).alias(name) for name in _COUNT_STAT_COLUMNS)
    )
    bucketed_df = layout.materialize_bucketed(
        workspace, observed_df.drop(*_COUNT_STAT_COLUMNS), "bucket"
    )
    return BucketedCounts(
        bucketed_df,
        buckets,
        *(observation.get[name] or 0 for name in _COUNT_STAT_COLUMNS),
    )


class BlockBigrams(NamedTuple):
    """A block's distinct bigrams as dictionary codes, and the bigram index at each position."""

    context: np.ndarray
    dish: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, block: Block) -> BlockBigrams:
        """Extract the bigrams of a block.

        A block ends with an end token, so ``np.roll`` gives its first token the correct context.
        """
        tokens = block.words.codes
        unique_keys, codes = np.unique(
            np.roll(tokens, 1) << 32 | tokens, return_inverse=True
        )
        return cls(unique_keys >> 32, unique_keys & 0xFFFFFFFF, codes)


def pair_buckets(context: np.ndarray, dish: np.ndarray, buckets: int) -> np.ndarray:
    """Return the hash bucket of each pair of word ids."""
    return (splitmix64(splitmix64(context) + dish.astype(np.uint64)) % buckets).astype(
        np.int64
    )


def bigram_keys(context: np.ndarray, dish: np.ndarray) -> np.ndarray:
    """Return a collision-free integer key per bigram, comparable only within a single call."""
    return factorize(context)[0].astype(np.int64) << 32 | factorize(dish)[0]


def lookup_words(blocks: BlockTable, vocabulary: DataFrame, buckets: int) -> DataFrame:
    """Look up each block's words and return replies with their ``id`` and other stored columns.

    Out-of-vocabulary words get ``UNKNOWN_ID`` and zeros in the other columns.
    """
    requests = word_parcels(blocks, buckets)
    return parcels.lookup_in_buckets(
        vocabulary, requests, buckets, partial(_answer_word_lookups, buckets)
    )


def _answer_word_lookups(buckets: int, kept: pa.Table, asked: pa.Table) -> pa.Table:
    if not len(asked):
        return asked
    state = {"word": pa.array([], pa.large_string())} | parcels.merge_state_columns(
        kept
    )
    records, sizes = parcels.unpack_messages(asked)
    requested_words = records["word"].dictionary_encode()
    ranks = words.find_indices(state.pop("word"), requested_words.dictionary)[
        requested_words.indices
    ]
    ids = np.where(ranks < 0, UNKNOWN_ID, ranks * buckets + asked["bucket"][0].as_py())
    return parcels.build_replies(
        asked, sizes, {"id": ids} | _take_or_zero(state, ranks)
    )


def answer_pairs(kept: pa.Table, asked: pa.Table) -> pa.Table:
    """Reply with the bucket's stored columns for each requested bigram, or zeros if not found."""
    if not len(asked):
        return asked
    state = dict.fromkeys(["context", "dish", "count"], np.zeros(0, np.int64))
    state |= parcels.merge_state_columns(kept)
    records, sizes = parcels.unpack_messages(asked)
    combined_ids = (
        np.concatenate([state.pop(name), records[name]]) for name in ("context", "dish")
    )
    num_stored = len(state["count"])
    indices = factorize(bigram_keys(*combined_ids))[0][num_stored:]
    return parcels.build_replies(
        asked, sizes, _take_or_zero(state, np.where(indices < num_stored, indices, -1))
    )


def _take_or_zero(columns: Columns, indices: np.ndarray) -> Columns:
    return {name: np.append(values, 0)[indices] for name, values in columns.items()}
