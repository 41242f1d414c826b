"""Test similarity sketch properties, and duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from cinetally.llm import queries
from cinetally.llm.near_duplicates import grouping
from cinetally.llm.near_duplicates.sketching import (
    EMPTY_SLOT,
    compute_similarity_sketches,
)
from cinetally.llm.tables import read_documents
from cinetally.storage.scratch import Workspace
from tests.helpers import create_df, collect_tuples
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
    get_shingles,
)


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    expected = []
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        min_id = min(
            (rows[i][0] for i in group if rows[i][0] is not None), default=None
        )
        expected.append((doc_id, len(shingles), min_id, doc_id == min_id, len(group)))
    return expected


def generate_near_duplicate_texts(rng):
    """Generate texts by repeated small edits, so many pairs are near the similarity threshold."""
    texts = [generate_words(rng, size) for size in (12, 60, 150)]
    while len(texts) < 260:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = generate_words(rng, 1)[0]
        texts.append(words)
    return list(zip(rng.sample(range(100, 10_000), len(texts)), map(" ".join, texts)))


def test_sketch_fills_every_bin_and_union_is_elementwise_minimum():
    hashes = np.random.default_rng(1).integers(2**63, size=5_000).astype(np.uint64)
    empty, singleton, head, tail, union = compute_similarity_sketches(
        [hashes[:0], hashes[:1], hashes[:30], hashes[30:], hashes], 200
    )
    assert (empty == EMPTY_SLOT).all() and EMPTY_SLOT not in np.concatenate(
        [singleton, head, tail]
    )
    assert np.array_equal(np.minimum(head, tail), union)


@pytest.mark.parametrize("size", [5, 100, 5_000])
def test_sketch_match_rate_concentrates_around_jaccard_index(size):
    hashes = (
        np.random.default_rng(size).integers(2**63, size=(200, size)).astype(np.uint64)
    )
    subsets = hashes[:, : size * 4 // 5]
    matches = compute_similarity_sketches(hashes, 200) == compute_similarity_sketches(
        subsets, 200
    )
    assert matches.mean() == pytest.approx(0.8, abs=0.01)
    assert matches.mean(axis=1).std() < 1.15 * np.sqrt(0.8 * 0.2 / 200)


def test_groups_match_brute_force_with_small_blocks(spark):
    threshold_rows = [
        (50, "a b c d e f g h"),
        (51, "A b c d e f g\th i"),
        (52, "b c d e f g h i j"),
    ]
    rows = [
        *make_edge_case_rows(),
        *threshold_rows,
        *generate_near_duplicate_texts(random.Random(8)),
    ]
    groups_df = grouping.find_duplicate_groups(
        documents(spark, rows), block_bytes=12_000
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_near_duplicates(rows, 5))


def test_texts_sharing_only_boilerplate_are_pruned_before_pairwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(3)
    passage = generate_words(rng, 64)
    template = generate_words(rng, 104)

    def make_row(shared_words, doc_id, n_unique_words):
        return doc_id, " ".join(
            [*shared_words, *(f"w{doc_id}x{i}" for i in range(n_unique_words))]
        )

    rows = [make_row(passage, doc_id, 20) for doc_id in range(150)]
    rows += [make_row(template, doc_id, 13) for doc_id in range(150, 300)]
    original_visits, counts = grouping._visits, []

    def spy_visits(members):
        counts.append(original_visits(members).count())
        return original_visits(members)

    monkeypatch.setattr(grouping, "_visits", spy_visits)
    groups_df = grouping.find_duplicate_groups(
        documents(spark, rows), block_bytes=12_000
    )
    assert to_multiset(groups_df) == to_multiset(brute_force_near_duplicates(rows, 5))
    assert counts == [0]


def test_unique_shingle_bound_keeps_pairs_exactly_at_threshold(spark):
    # Text n has eight shared one-word shingles plus n shingles that are unique to it.
    rows = [
        (n, n, "a b c d e f g h" + "".join(f" {n}.{i}" for i in range(n)))
        for n in range(4)
    ]
    texts_df = create_df(spark, rows, "node bigint, group bigint, text string")
    with Workspace(spark) as workspace:
        candidates_df = grouping._find_candidate_nodes(
            workspace, texts_df, grouping.DedupSettings(shingle_words=1)
        )
        assert dict(collect_tuples(candidates_df)) == {0: True, 1: True, 2: False}


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    expected_rows = [
        (1, "a b"),
        (1, "c d"),
        (None, "e f"),
        (5, None),
        (5, None),
        (6, " "),
    ]
    corpus_df = documents(
        spark, [*expected_rows, (1, "a b"), (2, "A  b"), (None, "c d"), (None, "e f")]
    )
    assert to_multiset(grouping.drop_near_duplicates(corpus_df)) == to_multiset(
        documents(spark, expected_rows)
    )


def test_empty_input_returns_no_groups(spark):
    assert grouping.find_duplicate_groups(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_dir):
    rows = collect_tuples(read_documents(spark, small_dir).select("doc_id", "text"))
    assert to_multiset(queries.near_duplicates(spark, small_dir)) == to_multiset(
        brute_force_near_duplicates(rows, 4)
    )
