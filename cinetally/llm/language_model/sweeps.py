"""The two phases of a Gibbs sweep, each applied to a single bucket inside a task.

1. A bigram bucket resamples its table counts and reports them per word. A singleton bigram (one
   seen once) always has one table, so singletons are reported only once, before the first sweep.
2. A vocabulary bucket sums the reports, resamples its table counts in the parent restaurant, and
   replies with new draws of each word's ``mass`` in the parent and of the scaled auxiliary variable
   (``openness``) of its context restaurant.

Random draws are seeded by sweep and bucket, so task retries are deterministic.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cinetally.llm.common import parcels
from cinetally.llm.common.packing import Columns
from cinetally.llm.common.parcels import merge_state_columns, build_state_row
from cinetally.llm.language_model.seating import ModelSummary

TOTALS_SCHEMA = "customers bigint, tables bigint, mass double"


class Sweep(NamedTuple):
    """A sweep's ``number``, ``sample`` index (None during burn-in) and previous parent totals."""

    summary: ModelSummary
    seed: int
    number: int
    sample: int | None
    parent_tables: int
    parent_mass: float

    def rng(self, *stream: int) -> np.random.Generator:
        """Return a random generator seeded for the given ``stream`` of this sweep."""
        return np.random.default_rng([self.seed, self.number, *stream])

    def sampled(self, **state: np.ndarray) -> Columns:
        """Return the ``state`` columns suffixed with the sample index, or none during burn-in."""
        retained = {} if self.sample is None else state
        return {f"{name}_{self.sample}": values for name, values in retained.items()}


def report_singleton_bigrams(summary: ModelSummary, kept: pa.Table) -> pa.Table:
    """Build the table-count reports for a bucket's singleton bigrams."""
    bigrams = merge_state_columns(kept)
    singletons = {
        name: values[bigrams["count"] == 1] for name, values in bigrams.items()
    }
    return _BigramWordIndex.of(singletons).report(summary, kept, singletons["count"])


def add_lone_reports(kept: pa.Table, reports: pa.Table) -> pa.Table:
    """Sum a vocabulary bucket's singleton reports into table counts that no sweep changes."""
    totals = dict.fromkeys(
        ["own", "serving"], np.zeros_like(merge_state_columns(kept)["count"])
    )
    return build_state_row(
        kept, _accumulate_reports(totals, parcels.unpack_messages(reports)[0])
    )


def repeated_pairs(kept: pa.Table) -> pa.Table:
    """Return a bigram bucket with its singletons filtered out."""
    bigrams = merge_state_columns(kept)
    return build_state_row(
        kept, {name: values[bigrams["count"] > 1] for name, values in bigrams.items()}
    )


def resample_bigram_tables(sweep: Sweep, kept: pa.Table, replies: pa.Table) -> pa.Table:
    """Run phase 1: resample a bigram bucket's table counts and report them per word.

    Without replies, a bigram with c customers is initialized to c ** discount tables.
    """
    bigrams = merge_state_columns(kept)
    params = sweep.summary.context
    word_index = _BigramWordIndex.of(bigrams)
    buckets = sweep.summary.word_buckets
    if len(replies):
        draws = parcels.gather_replies(replies, word_index.ids % buckets, buckets)
        parent_probs = (
            draws["mass"][word_index.dishes].astype(float) / sweep.parent_mass
        )
        rng = sweep.rng(1, kept["bucket"][0].as_py())
        tables = params.draw_tables(
            rng, bigrams["count"], draws["openness"][word_index.contexts] * parent_probs
        )
    else:
        tables = np.round(bigrams["count"] ** params.discount).astype(np.int64)
    state_row = build_state_row(kept, sweep.sampled(tables=tables))
    return pa.concat_tables([word_index.report(sweep.summary, kept, tables), state_row])


def reseat_parent(sweep: Sweep, fixed: pa.Table, reports: pa.Table) -> pa.Table:
    """Run phase 2: resample a vocabulary bucket's parent table counts and reply with new draws.

    The bucket's state row also includes the :data:`TOTALS_SCHEMA` columns.
    """
    parent = sweep.summary.parent
    rng = sweep.rng(2, fixed["bucket"][0].as_py())
    records, sizes = parcels.unpack_messages(reports)
    context_tables, customers = _accumulate_reports(
        merge_state_columns(fixed), records
    ).values()

    # The parent is one restaurant, so all buckets draw its auxiliary variable from the same stream.
    uniform_prob = 1 / (sweep.summary.types + 1)
    weight = parent.draw_openness(sweep.rng(3), sweep.parent_tables) * uniform_prob
    tables = parent.draw_tables(rng, customers, np.full(len(customers), weight))
    # Sample the mass of the existing tables; use the expected value for the mass of new tables.
    new_table_mass = (
        parent.strength + parent.discount * sweep.parent_tables
    ) * uniform_prob
    mass = rng.gamma(customers - parent.discount * tables) + new_table_mass

    sample_columns = sweep.sampled(
        own=context_tables, customers=customers, tables=tables
    )
    state_row = build_state_row(
        fixed,
        sample_columns,
        customers=customers.sum(),
        tables=tables.sum(),
        mass=mass.sum(),
    )
    if not records:
        return state_row
    draws = {
        "mass": mass,
        "openness": sweep.summary.context.draw_openness(rng, context_tables),
    }
    reply_columns = {
        name: values[records["rank"]].astype(np.float32)
        for name, values in draws.items()
    }
    replies = parcels.build_replies(reports, sizes, reply_columns)
    return pa.concat_tables([state_row, replies], promote_options="default")


def add_samples(kept: pa.Table, samples: pa.Table) -> pa.Table:
    """Add a ``shared`` column to a bigram bucket: customers minus tables, summed over samples."""
    bigrams = merge_state_columns(kept)
    is_repeated = bigrams["count"] > 1
    shared = np.zeros_like(bigrams["count"])
    for tables in merge_state_columns(samples).values():
        shared[is_repeated] += bigrams["count"][is_repeated] - tables
    return build_state_row(kept, bigrams | {"shared": shared})


class _BigramWordIndex(NamedTuple):
    """The distinct word ``ids`` of a set of bigrams, and each bigram's two indices into them."""

    ids: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray

    @classmethod
    def of(cls, bigrams: Columns) -> _BigramWordIndex:
        ids, indices = np.unique(
            np.hstack([bigrams["context"], bigrams["dish"]]), return_inverse=True
        )
        return cls(ids, *np.split(indices, 2))

    def report(
        self, summary: ModelSummary, source: pa.Table, tables: np.ndarray
    ) -> pa.Table:
        """Build messages with each word's table count as context (``own``) and dish (``serving``)."""
        ranks, target_buckets = np.divmod(self.ids, summary.word_buckets)
        context_tables, dish_tables = (
            np.bincount(indices, tables, len(ranks)).astype(np.int64)
            for indices in (self.contexts, self.dishes)
        )
        records = {"rank": ranks, "own": context_tables, "serving": dish_tables}
        return parcels.send(
            source["bucket"][0].as_py(), target_buckets, records, summary.word_buckets
        )


def _accumulate_reports(totals: Columns, records: Columns) -> Columns:
    if not records:
        return totals
    return {
        name: total
        + np.bincount(records["rank"], records[name], len(total)).astype(np.int64)
        for name, total in totals.items()
    }
