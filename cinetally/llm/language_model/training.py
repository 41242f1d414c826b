"""Model training: compute exact counts over all documents, then Gibbs-sample the table counts.

Each phase of a sweep is one Spark job whose output is materialized, so losing an executor only
requires recomputing its part of that job.
"""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cinetally.llm.common import layout, parcels
from cinetally.llm.common.blocks import BLOCK_BYTES, materialize_blocks
from cinetally.llm.language_model import counts, sweeps
from cinetally.llm.language_model.counts import BucketedCounts
from cinetally.llm.language_model.model import PitmanYorModel
from cinetally.llm.language_model.seating import PitmanYorParams, ModelSummary
from cinetally.storage import files
from cinetally.storage.scratch import Workspace, new_scratch_path

_SWEEP_OUTPUT_SCHEMA = f"{parcels.SCHEMA}, {sweeps.TOTALS_SCHEMA}"


class TrainingSettings(NamedTuple):
    """Gibbs sampler settings. ``burn_in`` sweeps are discarded and the next ``samples`` retained.

    If ``discount`` is None, it is estimated from the numbers of types seen once and twice.
    """

    burn_in: int = 2
    samples: int = 3
    discount: float | None = None
    strength: float = 10.0
    seed: int = 0


def fit(
    documents: DataFrame,
    path: str | None = None,
    settings: TrainingSettings = TrainingSettings(),
    block_bytes: int = BLOCK_BYTES,
    bucket_records: int = layout.BUCKET_RECORDS,
) -> PitmanYorModel:
    """Train on all tokens of ``documents`` and write the model to ``path`` or shared scratch space.

    A null or empty text is a single end token, and duplicate rows are counted each time. A model
    trained on an empty DataFrame contains only the unknown word, with probability 1.
    """
    if (
        settings.samples < 1
        or settings.strength <= 0
        or not 0 <= (settings.discount or 0) < 1
    ):
        raise ValueError(
            "it takes a sample, a positive strength and a discount between 0 and 1"
        )
    spark = documents.sparkSession
    path = path or new_scratch_path(spark, "language-model")
    files.require_absent(spark, path)
    with Workspace(spark) as workspace:
        with Workspace(spark) as block_workspace:
            blocks = materialize_blocks(
                block_workspace, documents, counts.tokenize, block_bytes
            )
            vocabulary = counts.count_words(workspace, blocks, bucket_records)
            bigrams = counts.count_bigrams(
                workspace, blocks, vocabulary, bucket_records
            )
        summary = ModelSummary(
            tokens=blocks.words,
            types=vocabulary.types,
            word_buckets=vocabulary.buckets,
            pair_buckets=bigrams.buckets,
            context=_estimate_params(bigrams, settings),
            parent=_estimate_params(vocabulary, settings),
            parent_totals=[],
        )
        return PitmanYorModel.write(
            path, *_run_sampler(workspace, vocabulary, bigrams, summary, settings)
        )


def _estimate_params(
    ngram_counts: BucketedCounts, settings: TrainingSettings
) -> PitmanYorParams:
    # Ney, Essen and Kneser (1994) discount, with add-one smoothing to keep it away from 0 and 1.
    estimated_discount = (ngram_counts.once + 1) / (
        ngram_counts.once + 2 * ngram_counts.twice + 3
    )
    return PitmanYorParams(settings.discount or estimated_discount, settings.strength)


def _run_sampler(
    workspace: Workspace,
    vocabulary: BucketedCounts,
    bigrams: BucketedCounts,
    summary: ModelSummary,
    settings: TrainingSettings,
) -> tuple[DataFrame, DataFrame, ModelSummary]:
    """Return the word and bigram buckets with their Gibbs samples, and the updated summary.

    Sweep 0 initializes the table counts.
    """
    by_bucket = bigrams.rows.groupBy("bucket")
    singleton_reports = by_bucket.applyInArrow(
        lambda x: sweeps.report_singleton_bigrams(summary, x), parcels.SCHEMA
    )
    singleton_reports = parcels.route_requests(singleton_reports, summary.word_buckets)
    singleton_totals, repeated_bigrams = (
        layout.materialize_bucketed(workspace, df, "bucket")
        for df in (
            parcels.cogroup_apply(
                vocabulary.rows, singleton_reports, "bucket", sweeps.add_lone_reports
            ),
            by_bucket.applyInArrow(sweeps.repeated_pairs, parcels.SCHEMA),
        )
    )

    word_dfs = [vocabulary.rows]
    bigram_dfs = []
    parent_totals = []
    replies = singleton_totals.limit(0)
    totals = {"tables": summary.types, "mass": 1.0}
    for sweep_number in range(settings.burn_in + settings.samples + 1):
        sample_index = len(parent_totals) if sweep_number > settings.burn_in else None
        prev_totals = totals["tables"], totals["mass"]
        sweep = sweeps.Sweep(
            summary, settings.seed, sweep_number, sample_index, *prev_totals
        )
        bigram_output, word_output, totals = _run_sweep(
            workspace, sweep, repeated_bigrams, singleton_totals, replies
        )
        replies = parcels.route_replies(
            _filter_message_rows(bigram_output),
            _filter_message_rows(word_output),
            summary.word_buckets,
        )
        if sample_index is not None:
            word_dfs.append(word_output.filter("owner IS NULL"))
            bigram_dfs.append(bigram_output.filter("owner IS NULL"))
            parent_totals.append((totals["customers"], totals["tables"]))

    bigram_samples = reduce(DataFrame.union, bigram_dfs)
    return (
        reduce(DataFrame.union, word_dfs),
        parcels.cogroup_apply(
            bigrams.rows, bigram_samples, "bucket", sweeps.add_samples
        ),
        summary._replace(parent_totals=parent_totals),
    )


def _filter_message_rows(df: DataFrame) -> DataFrame:
    return df.filter("owner IS NOT NULL")


def _run_sweep(
    workspace: Workspace,
    sweep: sweeps.Sweep,
    repeated_bigrams: DataFrame,
    singleton_totals: DataFrame,
    replies: DataFrame,
) -> tuple[DataFrame, DataFrame, dict]:
    """Run one sweep and return the bigram and word bucket outputs and the new parent totals."""
    bigram_output = workspace.store(
        repeated_bigrams.groupBy("bucket")
        .cogroup(replies.groupBy("owner"))
        .applyInArrow(
            lambda state, messages: sweeps.resample_bigram_tables(
                sweep, state, messages
            ),
            parcels.SCHEMA,
        ),
        **layout.LARGE_VALUE_WRITE_OPTIONS,
    )
    reports = parcels.route_requests(
        _filter_message_rows(bigram_output), sweep.summary.word_buckets
    )
    observation = Observation()
    word_output = workspace.store(
        parcels.cogroup_apply(
            singleton_totals,
            reports,
            "bucket",
            partial(sweeps.reseat_parent, sweep),
            _SWEEP_OUTPUT_SCHEMA,
        )
        .observe(
            observation,
            *(F.sum(name).alias(name) for name in ("customers", "tables", "mass")),
        )
        .select(bigram_output.columns),
        **layout.LARGE_VALUE_WRITE_OPTIONS,
    )
    return (
        bigram_output,
        word_output,
        {name: total or 0 for name, total in observation.get.items()},
    )
