"""Test movie similarity against a brute-force implementation and hand-computed examples."""

import itertools
import math
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql.functions import lit

from cinetally.jobs import similarity as jobs
from cinetally.operators.history import RatingHistory
from cinetally.operators.similarity import anchored, incremental, matrix, neighbours
from cinetally.operators.similarity.incremental import SimilarityMatrixStore
from cinetally.operators.similarity.sums import Thresholds
from tests.helpers import (
    SimulatedJobFailure,
    with_read_counter,
    get_final_plan,
    create_df,
    create_ratings_df,
    stop_before_commit,
    collect_tuples,
    write_lines,
)

EXAMPLE_RATINGS = [
    *[(1, 10, 5.0), (1, 20, 5.0), (1, 30, 1.0)],
    *[(2, 10, 3.0), (2, 20, 4.0), (2, 30, 5.0)],
    *[(3, 10, 4.0), (3, 20, 3.0)],
    *[(4, 10, 0.0), (4, 40, 2.0)],
    (5, 50, 4.0),
]
ALL_PAIRS_THRESHOLDS = Thresholds(score=-2, support=0)


def generate_random_ratings(seed, size, values=(0.0, 1.0, 3.5, 5.0)):
    rng = random.Random(seed)
    users = [1] * 5 + list(range(2, 12))
    return [
        (rng.choice(users), rng.randrange(12), rng.choice(values)) for _ in range(size)
    ]


def compute_co_ratings(ratings):
    pairs = defaultdict(list)
    for (user, item_a, rating_a), (other_user, item_b, rating_b) in itertools.product(
        ratings, ratings
    ):
        if user == other_user and item_a < item_b:
            pairs[item_a, item_b].append((rating_a, rating_b))
    return pairs


def brute_force_matrix(ratings):
    def cosine_similarity(pairs):
        norm_product = math.prod(math.hypot(*vector) for vector in zip(*pairs))
        return sum(x * y for x, y in pairs) / norm_product if norm_product else 0.0

    entries = compute_co_ratings(ratings).items()
    return {
        key: pytest.approx((cosine_similarity(pairs), len(pairs)))
        for key, pairs in entries
    }


def collect_scores_by_pair(pairs_df):
    return {
        (row.item_a, row.item_b): (row.score, row.support) for row in pairs_df.collect()
    }


def test_cosine_matrix_matches_hand_computed_scores(spark):
    assert collect_scores_by_pair(
        matrix.compute_cosine_matrix(create_ratings_df(spark, EXAMPLE_RATINGS))
    ) == {
        (10, 20): pytest.approx((0.98, 3)),
        (10, 30): pytest.approx((0.672673, 2)),
        (10, 40): (0.0, 1),
        (20, 30): pytest.approx((0.765705, 2)),
    }


@pytest.mark.parametrize(
    ("thresholds", "expected"),
    [(Thresholds(0.97, 2), [20]), (Thresholds(0.97, 3), []), (Thresholds(0.98, 2), [])],
)
def test_score_and_support_thresholds_are_exclusive(spark, thresholds, expected):
    similar_df = anchored.find_similar_items(
        create_ratings_df(spark, EXAMPLE_RATINGS), 10, thresholds
    )
    assert [row.item_id for row in similar_df.collect()] == expected


def test_single_item_similarity_matches_full_matrix_row(spark):
    rows = generate_random_ratings(1, 200)
    ratings_df = create_ratings_df(spark, rows)
    pairs_df = matrix.compute_cosine_matrix(ratings_df)
    assert collect_scores_by_pair(pairs_df) == brute_force_matrix(rows)
    assert sorted(
        collect_tuples(anchored.find_similar_items(ratings_df, 5, ALL_PAIRS_THRESHOLDS))
    ) == sorted(collect_tuples(neighbours.get_item_neighbours(pairs_df, 5)))


def test_pruning_keeps_single_rating_item_with_support_from_duplicates(spark):
    ratings_df = create_ratings_df(
        spark, [(1, 1, 4.0)] * 6 + [(1, 2, 4.0), (2, 3, 4.0), (2, 4, 4.0)]
    )
    assert collect_scores_by_pair(
        matrix.compute_cosine_matrix(ratings_df, min_support=5)
    ) == {(1, 2): pytest.approx((1, 6))}


@pytest.mark.parametrize("scale_size", [3, 64, 65])
def test_value_jaccard_on_coarse_and_fine_rating_scales(spark, scale_size):
    scale = [n / 16 for n in range(scale_size)]
    rows = generate_random_ratings(2, 120, [*scale, -0.0]) + [
        (1, 0, value) for value in scale
    ]
    expected = {}
    for key, pairs in compute_co_ratings(rows).items():
        values_a, values_b = map(set, zip(*pairs))
        expected[key] = (
            len(values_a & values_b) / len(values_a | values_b),
            len(pairs),
        )
    assert (
        collect_scores_by_pair(
            matrix.value_jaccard_matrix(create_ratings_df(spark, rows))
        )
        == expected
    )


def test_genre_filter_is_applied_before_top_k_limit(spark):
    ratings_df = create_ratings_df(
        spark, [(1, item, 4.0) for item in range(1, 6)] + [(1, 6, 2.0)]
    )
    movies = [
        (1, "A", [0, 1]),
        (2, "B", [2]),
        (3, "C", []),
        (5, "E", [1]),
        (6, "F", [1]),
    ]
    catalog_df = create_df(
        spark, movies, "item_id bigint, title string, genres array<int>"
    )
    top_df = anchored.get_top_similar_in_genre(
        ratings_df, catalog_df, 1, k=2, thresholds=ALL_PAIRS_THRESHOLDS
    )
    assert collect_tuples(top_df) == [(1, 5, "E", 1.0, 1)]


def test_matrix_store_ingests_each_file_exactly_once_after_failure(spark, tmp_path):
    def create_file_df(file_name, rows):
        return create_ratings_df(spark, rows).withColumn("file_name", lit(file_name))

    def open_store():
        return SimilarityMatrixStore(spark, str(tmp_path))

    base = generate_random_ratings(3, 60)
    monday = generate_random_ratings(4, 15)
    tuesday = generate_random_ratings(5, 15)
    open_store().create(create_ratings_df(spark, base))
    with stop_before_commit("/sums/"), pytest.raises(SimulatedJobFailure):
        open_store().add_files(create_file_df("monday", monday))
    assert collect_scores_by_pair(open_store().pairs()) == brute_force_matrix(base)

    for _ in range(2):
        open_store().add_files(
            create_file_df("monday", monday).union(create_file_df("tuesday", tuesday))
        )
    updated_df = open_store().pairs_with_history()
    assert collect_scores_by_pair(updated_df) == brute_force_matrix(
        base + monday + tuesday
    )
    base_co_ratings = compute_co_ratings(base)
    assert all(
        row.previous_support == len(base_co_ratings[row[:2]])
        for row in updated_df.collect()
    )


def test_ratings_are_counted_and_hashed_in_one_pass(spark, tmp_path, monkeypatch):
    input_reads, history_reads, cell_reads = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    original_read_change = RatingHistory.read_change
    original_store = matrix.store
    monkeypatch.setattr(
        RatingHistory,
        "read_change",
        lambda *args: with_read_counter(original_read_change(*args), history_reads),
    )
    monkeypatch.setattr(
        matrix, "store", lambda df: with_read_counter(original_store(df), cell_reads)
    )
    matrix_store = SimilarityMatrixStore(spark, str(tmp_path))
    matrix_store.create(
        with_read_counter(create_ratings_df(spark, EXAMPLE_RATINGS), input_reads)
    )
    assert [
        reads.value / len(EXAMPLE_RATINGS)
        for reads in (input_reads, history_reads, cell_reads)
    ] == [2, 2, 1]
    assert collect_scores_by_pair(matrix_store.pairs()) == brute_force_matrix(
        EXAMPLE_RATINGS
    )


def test_min_support_filter_is_pushed_down_to_scan(spark, tmp_path):
    support_splits = list(itertools.product(range(5), repeat=2))

    def create_batch_df(batch):
        item_users = [
            (item, user)
            for item, split in enumerate(support_splits)
            for user in range(split[batch])
        ]
        rows = [
            (item * 10 + batch * 5 + user, item + offset, 4.0)
            for item, user in item_users
            for offset in (0, 100)
        ]
        return create_ratings_df(spark, rows).withColumn("file_name", lit("monday"))

    matrix_store = SimilarityMatrixStore(spark, str(tmp_path))
    matrix_store.create(create_batch_df(0))
    matrix_store.add_files(create_batch_df(1))
    for min_support in (4, 5):
        with mock.patch.object(
            incremental, "sized_for_join", wraps=matrix.sized_for_join
        ) as sizing_spy:
            pairs_df = matrix_store.pairs_with_history(min_support).select(
                "item_a", "support", "previous_support"
            )
        expected = [
            (item, old + new, old) for item, (old, new) in enumerate(support_splits)
        ]
        assert sorted(collect_tuples(pairs_df)) == [
            row for row in expected if row[1] > min_support
        ]
        assert "GreaterThan(support,2)" in get_final_plan(sizing_spy.call_args.args[0])


@pytest.mark.parametrize("base", [[], EXAMPLE_RATINGS])
def test_invalid_rows_and_failed_file_list_commit_do_not_affect_sums(
    spark, tmp_path, base
):
    invalid_rows = [
        (None, 10, 4.0),
        (1, None, 4.0),
        (1, 60, None),
        (1, 60, float("nan")),
    ]
    monday = [(1, 10, 2.0), (1, 10, 2.0), (1, 70, 0.5)]
    rows_by_file = {
        "monday": monday + invalid_rows,
        "void": invalid_rows,
        None: monday,
        "": base,
    }
    rows = [
        (*row, file_name)
        for file_name, file_rows in rows_by_file.items()
        for row in file_rows
    ]
    input_df = create_df(
        spark, rows, "user_id bigint, item_id bigint, rating double, file_name string"
    )
    matrix_store = SimilarityMatrixStore(spark, str(tmp_path))
    matrix_store.create(create_ratings_df(spark, base + invalid_rows))
    with stop_before_commit("/files/"), pytest.raises(SimulatedJobFailure):
        matrix_store.add_files(input_df)
    matrix_store.create(create_ratings_df(spark, monday))
    matrix_store.add_files(input_df)
    assert collect_scores_by_pair(matrix_store.pairs()) == brute_force_matrix(
        base + monday
    )


def test_same_name_files_are_all_ingested_and_compaction_preserves_base_support(
    spark, tmp_path
):
    def write_ratings_file(directory, rows):
        return write_lines(
            tmp_path / directory / "r.tsv", ["\t".join(map(str, row)) for row in rows]
        )

    store_path = str(tmp_path / "store")
    base = generate_random_ratings(3, 60)
    monday = generate_random_ratings(4, 15)
    jobs.create_matrix(spark, write_ratings_file("base", base), store_path)
    jobs.update_matrix(spark, write_ratings_file("in/d1", monday), store_path)
    write_ratings_file("in/d2", monday)
    jobs.update_matrix(spark, str(tmp_path / "in"), store_path)
    late_df = create_ratings_df(spark, monday[:3]).withColumn("file_name", lit("late"))
    SimilarityMatrixStore(spark, store_path, compact_after=2).add_files(late_df)
    assert list(tmp_path.glob("store/sums/*-snapshot-*"))

    # Corrupt the stored ratings to verify that replayed files are detected without reading them.
    for path in tmp_path.glob("store/ratings/**/*.parquet"):
        path.write_bytes(b"ruined")
    updated_df = jobs.update_matrix(
        spark, str(tmp_path / "in"), store_path, min_support=12
    )
    rows = base + monday + monday + monday[:3]
    supported_pairs = {
        pair
        for pair, co_ratings in compute_co_ratings(rows).items()
        if len(co_ratings) > 12
    }
    expected = brute_force_matrix(rows)
    assert supported_pairs and collect_scores_by_pair(updated_df) == {
        pair: expected[pair] for pair in supported_pairs
    }
    assert all(
        row.previous_support == len(compute_co_ratings(base)[row[:2]])
        for row in updated_df.collect()
    )
