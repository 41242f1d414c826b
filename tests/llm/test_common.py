"""Tests for word splitting, rebatching and bucketed message exchange."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cinetally.llm.common import parcels, words
from cinetally.llm.common.batches import rebatch
from tests.llm.corpora import get_shingles

TEXTS_STRATEGY = st.lists(
    st.text("ab é\t\n\x0b\x1c ", max_size=30), min_size=1, max_size=8
)
HYPOTHESIS_SETTINGS = settings(database=None, deadline=None, derandomize=True)


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_words_and_shingles_match_reference_on_sliced_array(texts):
    tokenized = words.split(pa.array(["not these", *texts, "nor these"])[1:-1])
    expected = [text.encode().split() for text in texts]
    assert tokenized.lengths.tolist() == [len(doc_words) for doc_words in expected]
    assert tokenized.dictionary.take(tokenized.codes).cast(
        pa.binary()
    ).to_pylist() == sum(expected, [])

    expected_sets = [get_shingles(text, 3) for text in texts]
    for shingle_fn in (words.shingle_hashes, words.shingle_numbers):
        actual_sets = [set(shingles.tolist()) for shingles in shingle_fn(tokenized, 3)]
        overlaps = [
            [len(a & b) for a in sets for b in sets]
            for sets in (actual_sets, expected_sets)
        ]
        assert overlaps[0] == overlaps[1]


@HYPOTHESIS_SETTINGS
@given(st.lists(TEXTS_STRATEGY, max_size=5), st.integers(1, 900))
def test_rebatch_preserves_order_and_exceeds_size_by_at_most_one_text(batches, size):
    rebatched = rebatch((pa.record_batch({"text": texts}) for texts in batches), size)
    batch_texts = [batch["text"].to_pylist() for batch in rebatched]
    assert sum(batch_texts, []) == sum(batches, [])
    assert all(
        texts and len("".join(texts[:-1]).encode()) < size for texts in batch_texts
    )


def test_records_of_all_types_round_trip_through_buckets_in_order():
    records = {
        "small": np.array([3, 0, 255, 7, 1]),
        "wide": np.array([-1, 2**62, 5, 0, -(2**63)]),
        "share": np.array([0.5, -1, np.inf, 0, 3], np.float32),
        "word": pa.array(["é", "", "a b", "\n", "é"], pa.large_string()),
        "ids": pa.array([[1, 70_000], [], [2], [], [0]], pa.list_(pa.int32())),
    }
    target_buckets = np.array([300, 2, 300, 0, 2])
    messages = parcels.send(9, target_buckets, records, 400)
    received, sizes = parcels.unpack_messages(messages)
    replies = parcels.build_replies(messages, sizes, received).take([2, 0, 1])
    assert pa.table(parcels.gather_replies(replies, target_buckets, 400)) == pa.table(
        records
    )
    with pytest.raises(RuntimeError, match="5 records were sent"):
        parcels.gather_replies(replies[1:], target_buckets, 400)
