"""Test Pitman-Yor sampling against a sequential Gibbs sampler, and scores against their formula."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.common import parcels
from cinetally.llm.common.packing import pack
from cinetally.llm.language_model import sweeps, training
from cinetally.llm.language_model.model import PitmanYorModel
from cinetally.llm.language_model.seating import PitmanYorParams, ModelSummary
from cinetally.llm.tables import read_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    to_multiset,
    documents,
    split_lowercase_words,
    make_edge_case_rows,
)


def tokens(text):
    return [*split_lowercase_words(text), b""]


def expected_unigram_rows(training_texts, rows):
    counts = Counter(token for text in training_texts for token in tokens(text))
    total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = math.fsum(
            math.log10((count + 0.1) / total) for count in token_counts
        )
        yield doc_id, len(token_counts), sum(map(bool, token_counts)), round(
            base_score, 5
        )


def generate_markov_texts(rng, count):
    """Yield texts from a cyclic Markov chain that usually advances to the next word."""
    for _ in range(count):
        steps = rng.choices([1, 2, 5], [16, 3, 1], k=rng.randint(1, 12))
        yield " ".join(f"w{position % 9}" for position in np.cumsum(steps))


class ReferenceGibbsSampler:
    """Textbook Chinese restaurant process sampler that reseats one customer at a time."""

    def __init__(self, level, parent, rng):
        self.level = level
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)

    def table_count(self):
        return sum(map(len, self.tables.values()))

    def new_table_odds(self, dish):
        base_prob = (
            self.parent if isinstance(self.parent, float) else self.parent.predict(dish)
        )
        return (
            self.level.strength + self.level.discount * self.table_count()
        ) * base_prob

    def predict(self, dish):
        discounted_count = sum(size - self.level.discount for size in self.tables[dish])
        customers = sum(map(sum, self.tables.values()))
        return (discounted_count + self.new_table_odds(dish)) / (
            self.level.strength + customers
        )

    def add(self, dish):
        sizes = self.tables[dish]
        weights = [size - self.level.discount for size in sizes] + [
            self.new_table_odds(dish)
        ]
        [table] = self.rng.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if isinstance(self.parent, ReferenceGibbsSampler):
                self.parent.add(dish)
        sizes[table] += 1

    def remove(self, dish):
        sizes = self.tables[dish]
        [table] = self.rng.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if isinstance(self.parent, ReferenceGibbsSampler):
                self.parent.remove(dish)


def sample_seating_arrangements(summary, bigrams, num_sweeps):
    """Yield the context restaurants after each sweep of :class:`ReferenceGibbsSampler`."""
    rng = random.Random(2)
    parent = ReferenceGibbsSampler(summary.parent, 1 / (summary.types + 1), rng)
    contexts = defaultdict(lambda: ReferenceGibbsSampler(summary.context, parent, rng))
    for context, dish in bigrams:
        contexts[context].add(dish)
    for _ in range(num_sweeps):
        for context, dish in bigrams:
            contexts[context].remove(dish)
            contexts[context].add(dish)
        yield contexts


@pytest.mark.parametrize(
    ("customers", "weight"),
    [(2, 0.3), (40, 2.0), (256, 30.0), (900, 0.5), (900, 40.0), (900, 3e3)],
)
def test_table_counts_follow_conditional_distribution(customers, weight):
    params = PitmanYorParams(0.7, 1.0)
    table_counts = np.arange(customers + 1)
    log_weights = params.log_stirling(customers)[customers] + table_counts * np.log(
        weight
    )
    mean = np.average(table_counts, weights=np.exp(log_weights - log_weights.max()))
    std = (
        np.average(
            (table_counts - mean) ** 2, weights=np.exp(log_weights - log_weights.max())
        )
        ** 0.5
    )
    dishes = np.full(20_000, customers), np.full(20_000, weight)
    samples = params.draw_tables(np.random.default_rng(1), *dishes)
    assert samples.mean() == pytest.approx(mean, rel=0.02)
    assert samples.std() == pytest.approx(std, rel=0.05)


def test_sweeps_converge_to_same_means_as_reference_sampler():
    bigram_counts = {(0, 0): 2, (0, 1): 14, (1, 2): 9, (1, 0): 3, (2, 0): 20, (2, 1): 4}
    summary = ModelSummary(
        52, 3, 1, 1, PitmanYorParams(0.6, 2.0), PitmanYorParams(0.4, 3.0), []
    )
    expected = [
        [
            *(len(contexts[u].tables[w]) for u, w in bigram_counts),
            contexts[0].parent.table_count(),
        ]
        for contexts in sample_seating_arrangements(
            summary, list(Counter(bigram_counts).elements()), 2_000
        )
    ]

    def make_bucket(**columns):
        payload = pack({name: np.array(values) for name, values in columns.items()})
        return parcels.rows([0], [None], [payload])

    context, dish = zip(*bigram_counts)
    bigram_bucket = make_bucket(
        context=context, dish=dish, count=list(bigram_counts.values())
    )
    fixed_counts = make_bucket(own=[0] * 3, serving=[0] * 3)
    replies = []
    totals = (3, 1.0)
    samples = []
    for iteration in range(1_200):
        sweep = sweeps.Sweep(summary, 0, iteration, 0, *totals)
        bigram_output = sweeps.resample_bigram_tables(sweep, bigram_bucket, replies)
        parent_output = sweeps.reseat_parent(sweep, fixed_counts, bigram_output[:1])
        replies = parent_output[1:]
        totals = (parent_output["tables"][0].as_py(), parent_output["mass"][0].as_py())
        samples.append(
            [*parcels.merge_state_columns(bigram_output[1:])["tables_0"], totals[0]]
        )
    assert np.mean(samples, axis=0) == pytest.approx(np.mean(expected, axis=0), rel=0.1)


def test_predictions_are_normalized_and_match_reference_sampler(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(parcels, "MOST_DIRECT_BUCKETS", 3)
    rng = random.Random(1)
    texts = list(generate_markov_texts(rng, 60))
    path = str(tmp_path / "model")
    settings = training.TrainingSettings(burn_in=2, samples=5)
    training.fit(documents(spark, list(enumerate(texts))), path, settings, 2_000, 100)
    model = PitmanYorModel(spark, path)
    vocabulary = [*(f"w{i}" for i in range(9)), "unseen"]
    eval_texts = [
        "",
        *vocabulary,
        *(f"{first} {second}" for first in vocabulary for second in vocabulary),
    ]
    scored = model.score(documents(spark, list(enumerate(eval_texts)))).collect()
    probs = {eval_texts[row.doc_id]: 10**row.score for row in scored}

    def get_bigrams(text):
        return list(zip([b"", *tokens(text)], tokens(text)))

    samples = [
        [
            math.prod(contexts[u].predict(w) for u, w in get_bigrams(text))
            for text in eval_texts
        ]
        for contexts in sample_seating_arrangements(
            model.summary, sum(map(get_bigrams, texts), []), 100
        )
    ]
    errors = [probs[text] for text in eval_texts] - np.mean(samples, axis=0)
    assert np.all(np.abs(errors) < 3 * np.std(samples, axis=0))

    # The probabilities of one- and two-word texts determine all longer ones via a geometric series.
    one_word_probs = np.array([probs[word] for word in vocabulary])
    two_word_probs = np.reshape([probs[text] for text in eval_texts[-100:]], (10, 10))
    multi_word_probs = two_word_probs @ np.linalg.inv(
        np.eye(10) - two_word_probs / one_word_probs[:, None]
    )
    assert probs[""] + one_word_probs.sum() + multi_word_probs.sum() == pytest.approx(1)


@pytest.mark.parametrize(
    "trained", [make_edge_case_rows()[::2], []], ids=["odd", "empty"]
)
def test_edge_case_rows_have_expected_counts_and_finite_scores(spark, trained):
    settings = training.TrainingSettings(burn_in=0, samples=1)
    model = training.fit(documents(spark, trained), None, settings, 3_000, 10)
    scored = model.score(documents(spark, make_edge_case_rows()), 3_000).collect()
    assert to_multiset(
        [(*row[:3], round(row.base_score, 5)) for row in scored]
    ) == to_multiset(
        list(
            expected_unigram_rows([text for _, text in trained], make_edge_case_rows())
        )
    )
    assert all(-math.inf < row.score <= 0 and row.perplexity >= 1 for row in scored)
    assert model.score(documents(spark, [])).count() == 0


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    rows = sorted(
        collect_tuples(read_documents(spark, medium_dir).select("doc_id", "text"))
    )
    training_texts = [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 10]
    result = sorted(queries.language_model_scores(spark, medium_dir).collect())
    unigram_rows = [
        (row.doc_id, row.n_tokens, row.n_known, round(row.base_score, 5))
        for row in result
    ]
    assert unigram_rows == list(expected_unigram_rows(training_texts, rows))
    assert {row.train_tokens for row in result} == {
        sum(len(tokens(text)) for text in training_texts)
    }
    held_out = [row for row in result if row.held_out]
    assert len(held_out) == len(rows) - len(training_texts)
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.8
