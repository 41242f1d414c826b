"""Model persistence, and document scoring by averaging predictions over the Gibbs samples."""

from __future__ import annotations

import json
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from cinetally.llm.common import layout, parcels
from cinetally.llm.common.arrays import list_sums
from cinetally.llm.common.blocks import BLOCK_BYTES, Block, materialize_blocks
from cinetally.llm.common.packing import Columns
from cinetally.llm.language_model import counts
from cinetally.llm.language_model.counts import UNKNOWN_ID, BlockBigrams, pair_buckets
from cinetally.llm.language_model.seating import PitmanYorParams, ModelSummary
from cinetally.storage import bucketed, files
from cinetally.storage.scratch import Workspace, eager_shuffle_cleanup

BASE_SMOOTHING = 0.1

_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


class PitmanYorModel:
    """A model stored at ``path`` as ``words`` and ``pairs`` tables of packed buckets and a summary.

    Each word has its ``count`` and, for each sample s, the table count of its context restaurant
    (``own_s``) and its ``customers_s`` and ``tables_s`` in the parent restaurant. Each bigram has
    its ``count`` and ``shared``, which is customers minus tables summed over all samples. The sum
    is sufficient because predictions are linear in it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        fields = json.loads(spark.read.text(files.join(path, "summary")).first().value)
        table_spec = parcels.SCHEMA, "bucket", fields.pop("table_buckets")
        self.words, self.pairs = (
            bucketed.read(spark, files.join(path, name), *table_spec)
            for name in ("words", "pairs")
        )
        level_params = {
            name: PitmanYorParams(*fields[name]) for name in ("context", "parent")
        }
        self.summary = ModelSummary(**fields | level_params)

    @classmethod
    def write(
        cls, path: str, words: DataFrame, pairs: DataFrame, summary: ModelSummary
    ) -> PitmanYorModel:
        """Write the model tables, then the summary, and return the loaded model.

        The tables are bucketed so that scoring never shuffles them.
        """
        spark = words.sparkSession
        buckets = layout.get_table_bucket_count(words.sparkSession)
        with eager_shuffle_cleanup(spark):
            for name, df in {"words": words, "pairs": pairs}.items():
                table_path = files.join(path, name)
                bucketed.write(
                    df,
                    table_path,
                    "bucket",
                    buckets,
                    **layout.LARGE_VALUE_WRITE_OPTIONS,
                )
        fields = summary._asdict() | {"table_buckets": buckets}
        summary_df = spark.range(1, numPartitions=1).select(lit(json.dumps(fields)))
        summary_df.write.text(files.join(path, "summary"))
        return cls(spark, path)

    def score(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, perplexity`` for each row.

        ``score`` is the log10 probability of the full text including its end token. ``base_score``
        is the same under a unigram model with add-0.1 smoothing. ``n_known`` counts the tokens seen
        in training. A null or empty text is scored as a single end token.
        """
        summary = self.summary
        workspace = Workspace(documents.sparkSession)
        blocks = materialize_blocks(workspace, documents, counts.tokenize, block_bytes)
        word_replies = workspace.store(
            counts.lookup_words(blocks, self.words, summary.word_buckets),
            **layout.LARGE_VALUE_WRITE_OPTIONS,
        )
        bigram_requests = parcels.cogroup_apply(
            blocks.rows, word_replies, "owner", partial(_request_bigrams, summary)
        )
        bigram_lookup = parcels.lookup_in_buckets(
            self.pairs, bigram_requests, summary.pair_buckets, counts.answer_pairs
        )
        bigram_replies = workspace.store(
            bigram_lookup, **layout.LARGE_VALUE_WRITE_OPTIONS
        )
        replies = word_replies.withColumn("on_pairs", lit(False)).union(
            bigram_replies.withColumn("on_pairs", lit(True))
        )
        scores = parcels.cogroup_apply(
            blocks.rows,
            replies,
            "owner",
            partial(_score_block, summary),
            _SCORES_SCHEMA,
        )
        return scores.withColumn(
            "perplexity", F.pow(10, -col("score") / col("n_tokens"))
        )


def _select_known_bigrams(
    summary: ModelSummary, pairs: BlockBigrams, word_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Columns]:
    """Return the indices, buckets and word ids of bigrams with both words in the vocabulary."""
    context = word_ids[pairs.context]
    dish = word_ids[pairs.dish]
    known_indices = np.flatnonzero((context != UNKNOWN_ID) & (dish != UNKNOWN_ID))
    records = {"context": context[known_indices], "dish": dish[known_indices]}
    return known_indices, pair_buckets(**records, buckets=summary.pair_buckets), records


def _request_bigrams(
    summary: ModelSummary, row: pa.Table, on_words: pa.Table
) -> pa.Table:
    block = Block.open(row)
    word_ids = block.answers(on_words, summary.word_buckets)["id"]
    _, target_buckets, records = _select_known_bigrams(
        summary, BlockBigrams.of(block), word_ids
    )
    return parcels.send(block.owner, target_buckets, records, summary.pair_buckets)


def _score_block(summary: ModelSummary, row: pa.Table, replies: pa.Table) -> pa.Table:
    block = Block.open(row)
    bigrams, (_, tokens, lengths) = BlockBigrams.of(block), block.words
    word_stats = defaultdict(lambda: np.zeros(len(block.words.dictionary)))
    word_stats |= block.answers(
        replies.filter(pc.invert(replies["on_pairs"])), summary.word_buckets
    )

    customers, shared = np.zeros((2, len(bigrams.context)))
    known_indices, target_buckets, _ = _select_known_bigrams(
        summary, bigrams, word_stats["id"]
    )
    if len(known_indices):
        bigram_stats = parcels.gather_replies(
            replies.filter(replies["on_pairs"]), target_buckets, summary.pair_buckets
        )
        customers[known_indices], shared[known_indices] = bigram_stats[
            "count"
        ], bigram_stats.get("shared", 0)
    mean_tables = customers - shared / len(summary.parent_totals)

    # Each token is the context of exactly one token, so a context's customer total is its word count.
    context_customers = word_stats["count"][bigrams.context]
    probability = 0
    for sample, totals in enumerate(summary.parent_totals):
        parent_counts = (
            word_stats[f"customers_{sample}"],
            word_stats[f"tables_{sample}"],
        )
        parent_prob = summary.parent.predict(
            *parent_counts, *totals, 1 / (summary.types + 1)
        )[bigrams.dish]
        context_tables = word_stats[f"own_{sample}"][bigrams.context]
        probability += summary.context.predict(
            customers, mean_tables, context_customers, context_tables, parent_prob
        )
    log_probability = np.log10(probability / len(summary.parent_totals))

    smoothed_total = summary.tokens + BASE_SMOOTHING * (summary.types + 1)
    unigram_log_prob = np.log10((word_stats["count"] + BASE_SMOOTHING) / smoothed_total)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_tokens": lengths,
            "n_known": list_sums((word_stats["count"] > 0)[tokens], lengths),
            "base_score": list_sums(unigram_log_prob[tokens], lengths),
            "score": list_sums(log_probability[bigrams.codes], lengths),
        }
    )
