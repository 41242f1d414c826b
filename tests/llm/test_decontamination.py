"""Test spaced-seed decontamination against a brute-force check of every alignment."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from cinetally.llm import decontamination, queries
from cinetally.llm.tables import read_benchmark, read_documents
from tests.helpers import create_df, settings, collect_tuples
from tests.llm.corpora import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_words,
)


def create_benchmark_df(spark, items):
    return create_df(
        spark, items, "item_id bigint, text string, words string, seed string"
    )


def has_overlap(text, item):
    doc_words, item_words = (
        np.array(re.findall(r"[^\W_]+", (x or "").lower()), str) for x in (text, item)
    )
    if len(item_words) < 8:
        return (
            len(item_words) > 0
            and f" {' '.join(item_words)} " in f" {' '.join(doc_words)} "
        )
    window = min(len(item_words), 16)
    matches = np.pad(doc_words[:, None] == item_words, [(window, window), (0, 0)])
    n_rows = matches.shape[0] - window + 1
    n_cols = matches.shape[1] - window + 1
    match_counts = sum(
        matches[i : i + n_rows, i : i + n_cols].astype(int) for i in range(window)
    )
    return bool(match_counts.max() >= math.ceil(window * 4 / 5))


def format_word_spans(item_id, word, text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return ",".join(
        f"{item_id}:{i}:{i}" for i, token in enumerate(words) if token == word
    )


def test_at_least_one_seed_matches_for_any_allowed_mismatches():
    for size in range(decontamination.MIN_ITEM_WORDS, decontamination.WINDOW_WORDS + 1):
        max_mismatches = size - math.ceil(
            size * decontamination.MIN_MATCH_PERCENT / 100
        )
        for mismatches in combinations(range(size), max_mismatches):
            assert any(
                all(
                    start + i not in mismatches
                    for i, bit in enumerate(mask)
                    if bit == "1"
                )
                for mask in decontamination.SEED_MASKS
                for start in range(size - len(mask) + 1)
            )


def test_overlaps_match_brute_force_for_edited_and_truncated_items(spark):
    rng = random.Random(9)
    items = [
        (item_id, " ".join(generate_words(rng, size)))
        for item_id, size in enumerate(range(6, 40, 2))
    ]
    rows = []
    for doc_id in range(300):
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 9]) :]
        edit_rate = rng.choice([0, 0.1, 0.2, 0.35])
        reformatted = [rng.choice([word, word.upper() + ","]) for word in words]
        edited = [word if rng.random() >= edit_rate else "zz" for word in reformatted]
        prefix, suffix = (generate_words(rng, rng.choice([0, 25])) for _ in range(2))
        rows.append((doc_id, " ".join(prefix + edited + suffix)))
    expected = {
        (d, i) for d, text in rows for i, item in items if has_overlap(text, item)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overlaps_df = decontamination.find_overlaps(
            documents(spark, rows), create_benchmark_df(spark, items)
        )
        assert {row[:2] for row in collect_tuples(overlaps_df)} == expected
    assert 100 < len(expected) < 250


def test_short_items_of_every_length_require_a_full_match(spark):
    items = {size: [f"w{size}x{i}" for i in range(size)] for size in range(1, 8)}
    matching_rows = [
        (size, f"So: {', '.join(words).upper()}!") for size, words in items.items()
    ]
    edited_rows = [
        (10 + size, " ".join([*words[:-1], "zz"])) for size, words in items.items()
    ]
    corpus_df = documents(spark, matching_rows + edited_rows)
    benchmark_df = create_benchmark_df(
        spark, [(size, " ".join(words)) for size, words in items.items()]
    )
    assert sorted(
        collect_tuples(decontamination.contamination_report(corpus_df, benchmark_df))
    ) == (
        [(size, False, 0, 0, "", f"{size}:1:{size}") for size in range(1, 5)]
        + [(size, True, 1, size, f"{size}:1:{size}", "") for size in range(5, 8)]
        + [(doc_id, False, 0, 0, "", "") for doc_id, _ in edited_rows]
    )
    clean_df = decontamination.remove_contaminated(corpus_df, benchmark_df)
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        1,
        2,
        3,
        4,
        *range(11, 18),
    ]


def test_handles_edge_cases_in_corpus_and_benchmark(spark):
    item = "which river runs through the old town of a city in the north"
    cjk_item = "这是一个没有空格的测试问题"
    items = [(1, item), (1, item), (None, cjk_item), (2, None), (3, ""), (4, "one")]
    contaminated_rows = [(None, f"Q: {item}?")] * 2 + [
        (4, "x " * 50_000 + item),
        (50, f"问:{cjk_item}"),
    ]
    corpus_df = documents(spark, make_edge_case_rows() + contaminated_rows)
    benchmark_df = create_benchmark_df(spark, items)
    assert to_multiset(
        decontamination.contamination_report(corpus_df, benchmark_df)
    ) == to_multiset(
        [
            (doc_id, False, 0, 0, "", format_word_spans(4, "one", text))
            for doc_id, text in make_edge_case_rows()
        ]
        + [(None, True, 1, 13, "1:1:13", "")] * 2
        + [(4, True, 1, 13, "1:50000:50012", ""), (50, True, 1, 13, ":1:13", "")]
    )
    clean_df = decontamination.remove_contaminated(corpus_df, benchmark_df)
    assert clean_df.columns == corpus_df.columns
    assert to_multiset(clean_df) == to_multiset(documents(spark, make_edge_case_rows()))


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a " * 9)]), ([(1, "a " * 9)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    report_df = decontamination.contamination_report(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert collect_tuples(report_df) == [
        (doc_id, False, 0, 0, "", "") for doc_id, _ in rows
    ]


def test_query_flags_contaminated_documents(spark, small_dir):
    items = [row.text for row in read_benchmark(spark, small_dir).collect()]
    expected = {
        row.doc_id: any(has_overlap(row.text, item) for item in items)
        for row in read_documents(spark, small_dir).collect()
    }
    report_df = queries.benchmark_contamination(spark, small_dir)
    assert dict(collect_tuples(report_df.select("doc_id", "contaminated"))) == expected
    assert any(expected.values())
