"""Test bottom-k sketches against exact shingle sets."""

import random

import pytest
from pyspark.sql.functions import array, col, lit

from cinetally.llm import fingerprints
from tests.helpers import create_df, collect_tuples
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
    get_shingles,
)


def estimate_pair_metrics(spark, pairs):
    pairs_df = create_df(spark, pairs, "one string, other string")
    sketches_df = pairs_df.select(
        *(fingerprints.compute_sketch(name).alias(name) for name in pairs_df.columns)
    )
    left, right = col("one"), col("other")
    return collect_tuples(
        sketches_df.select(
            fingerprints.resemblance(left, right),
            fingerprints.containment(left, right),
            fingerprints.estimate_distinct_count(left),
        )
    )


def compute_exact_metrics(left, right):
    left = get_shingles(left, 5)
    right = get_shingles(right, 5)
    n_shared = len(left & right)
    n_union = len(left | right)
    return (
        n_shared / n_union if n_union else 1,
        n_shared / len(left) if left else 1,
        len(left),
    )


def test_metrics_are_exact_for_small_sets(spark):
    texts = [text for _, text in make_edge_case_rows() if len(text or "") < 10_000]
    texts += ["a b c d e f g", "A  b\nc d e F h", "b c d e f", "b c d e"]
    pairs = [(left, right) for left in texts for right in texts]
    assert estimate_pair_metrics(spark, pairs) == [
        compute_exact_metrics(*pair) for pair in pairs
    ]


def test_estimates_for_large_sets_are_within_four_standard_errors(spark):
    words = generate_words(random.Random(1), 40_000)
    windows = [
        " ".join(words[start : start + 20_000]) for start in range(0, 20_001, 4_000)
    ]
    pairs = [(windows[0], window) for window in windows]
    for estimated, pair in zip(estimate_pair_metrics(spark, pairs), pairs):
        exact = compute_exact_metrics(*pair)
        assert estimated[:2] == pytest.approx(exact[:2], abs=0.18)
        assert estimated[2] == pytest.approx(exact[2], rel=0.36)


def test_merged_sketches_of_overlapping_chunks_equal_full_document_sketch(spark):
    words = generate_words(random.Random(2), 3_004)
    chunks = [
        (1, " ".join(words[start : start + 304])) for start in range(0, 3_000, 300)
    ]
    full_docs = [(1, " ".join(words)), (2, None), (None, "a b")]
    sketches_df = fingerprints.fingerprint_documents(
        documents(spark, [*chunks, *chunks, *full_docs[1:]])
    )
    expected_df = fingerprints.fingerprint_documents(documents(spark, full_docs))
    assert to_multiset(
        fingerprints.merge_sketches_by_key(sketches_df, "doc_id")
    ) == to_multiset(expected_df.drop("distinct_shingles"))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_row_has_a_sketch_that_round_trips_through_hex(spark, rows):
    sketches_df = fingerprints.fingerprint_documents(documents(spark, rows))
    decoded = fingerprints.from_text(fingerprints.sketch_to_hex(col("sketch")))
    assert to_multiset(
        sketches_df.select("doc_id", decoded == col("sketch"))
    ) == to_multiset([(doc_id, True) for doc_id, _ in rows])


def test_null_sketch_propagates_null(spark):
    null = lit(None).cast("array<bigint>")
    non_null = array(lit(1).cast("bigint"))
    operations = [
        fingerprints.resemblance,
        fingerprints.containment,
        fingerprints.merge,
    ]
    results = [
        op(*pair) for op in operations for pair in [(null, non_null), (non_null, null)]
    ]
    assert set(
        spark.range(1)
        .select(*results, fingerprints.estimate_distinct_count(null))
        .first()
    ) == {None}
