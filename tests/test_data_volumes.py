"""Intermediate data that outgrows the input, such as pairs, votes and sketches, stays task-local."""

from collections import Counter
from itertools import combinations, groupby, product
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql.functions import expr, input_file_name, spark_partition_id

from cinetally.jobs.similarity import export_matrix
from cinetally.operators import stripes
from cinetally.operators.factors import recommend
from cinetally.operators.graph import reach
from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.operators.similarity import matrix, neighbours, rules
from cinetally.operators.similarity.incremental import compute_delta_sums
from cinetally.operators.similarity.sums import Thresholds
from cinetally.operators.stripes import aggregate_pairs
from cinetally.sources import sinks
from cinetally.storage import files
from tests.helpers import (
    assert_same_table,
    with_read_counter,
    get_final_plan,
    create_df,
    create_ratings_df,
    settings,
    get_max_shuffle_rows,
    collect_tuples,
    write_lines,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
RATING_COUNT = 2_000
FILM_COUNT = 2_000


def long_history_ratings(spark):
    """Return ratings for 20 users with 100 films each, yielding 99,000 mostly distinct pairs."""
    return spark.range(RATING_COUNT).selectExpr(
        "id div 100 AS user_id",
        f"pmod(xxhash64(id), {FILM_COUNT}) AS item_id",
        "double(id % 5 + 1) AS rating",
    )


def test_sends_only_changed_sketches_and_deletes_their_files(spark, monkeypatch):
    sent_counts = []
    input_files = []
    original_send = PartitionedEdges.send

    def send_spy(partitioned_edges, nodes_df):
        sent_counts.append(nodes_df.count())
        input_files.extend(nodes_df.inputFiles())
        return original_send(partitioned_edges, nodes_df)

    monkeypatch.setattr(PartitionedEdges, "send", send_spy)
    profile_df = reach.estimate_neighbourhood_function(
        spark.range(3).selectExpr("id AS src", "id + 1 AS dst")
    )
    assert [row.est_pairs for row in profile_df.collect()] == [7, 9] + [10] * 8
    assert sent_counts == [4, 3, 2, 1]
    assert input_files and not any(files.exists(spark, path) for path in input_files)


@pytest.mark.parametrize(
    ("lead", "task_size"), [(None, 10**6), (None, 300), ("is_lead", 10**6)]
)
def test_aggregates_each_pair_once_with_exact_values(spark, lead, task_size):
    rows = [
        (size, 2**60 + n // 2, n % 2 * 0.1, n * 1000, n / 4, n % 5 == 0)
        for size in (1, 4, 9, 60)
        for n in range(size)
    ]
    schema = (
        "owner bigint, member bigint, tag double, w bigint, x double, is_lead boolean"
    )
    expected = Counter()
    for a, b in product(rows, rows):
        if a[0] == b[0] and a[1] < b[1] and (not lead or a[5] or b[5]):
            expected[a[1], b[1], a[2], b[2]] += a[3] * b[4] + 1
    agg_exprs = [expr("sum(w_a * x_b + 1)")]
    df = create_df(spark, rows, schema)
    pairs_df = aggregate_pairs(
        df, "owner", "member", agg_exprs, ["tag"], lead, task_size
    )
    assert sorted(collect_tuples(pairs_df)) == sorted(
        (*key, value) for key, value in expected.items()
    )


def test_neighbour_recommendations_do_not_shuffle_votes(spark):
    neighbours_df = spark.range(10 * FILM_COUNT).selectExpr(
        "id div 10 AS item_id", f"{FILM_COUNT} + id AS similar_id", "1D AS score"
    )
    assert (
        get_max_shuffle_rows(
            neighbours.recommend(long_history_ratings(spark), neighbours_df)
        )
        <= RATING_COUNT
    )


def test_compare_measures_does_not_shuffle_pairs(spark):
    assert (
        get_max_shuffle_rows(matrix.compare_measures(long_history_ratings(spark), 0))
        <= RATING_COUNT
    )


def test_delta_sums_do_not_shuffle_per_user_pairs(spark):
    ratings_df = spark.range(200_000).selectExpr(
        "id div 40 user_id", "id % 40 item_id", "4D rating"
    )
    delta_df = compute_delta_sums(
        ratings_df.filter("item_id < 20"), ratings_df.filter("item_id >= 20")
    )
    assert "SortMergeJoin" not in get_final_plan(delta_df)
    assert [row.support for row in delta_df.collect()] == [5_000] * (
        20 * 20 + 20 * 19 // 2
    )


def test_sorted_export_computes_matrix_once(spark, tmp_path):
    ratings_path = write_lines(
        tmp_path / "ratings.tsv", [f"1\t{item}\t4" for item in (10, 9, 100)]
    )
    with mock.patch.object(
        sinks, "write_sorted_text", wraps=sinks.write_sorted_text
    ) as write_spy:
        exported_df = export_matrix(spark, ratings_path, str(tmp_path / "out"))
    assert (
        "Aggregate"
        not in write_spy.call_args.args[0]._jdf.queryExecution().analyzed().toString()
    )
    assert sorted(collect_tuples(exported_df)) == [
        (1, 9, 10, 1, 1),
        (2, 9, 100, 1, 1),
        (3, 10, 100, 1, 1),
    ]


def test_sorted_export_scans_materialized_cells_only_for_pair_generation(
    spark, tmp_path, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_store = matrix.store
    monkeypatch.setattr(
        matrix,
        "store",
        lambda cells_df: with_read_counter(original_store(cells_df), rows_read),
    )
    identical_ratings(spark).write.parquet(str(tmp_path / "ratings"))
    assert (
        export_matrix(spark, str(tmp_path / "ratings"), str(tmp_path / "out")).count()
        == 3
    )
    assert rows_read.value == 180


@pytest.mark.parametrize("stars", [None, float("nan"), -128.0, 0.5, 0.1, 2.0**24 + 1])
def test_sorted_export_skips_invalid_rows_and_preserves_edge_case_values(
    spark, tmp_path, stars
):
    invalid_rows = [
        (None, 7, 4.0),
        (None, 8, 4.0),
        (1, None, 4.0),
        (1, 9, float("inf")),
    ]
    pair = (-(2**63), 2**63 - 1)
    is_valid_rating = stars is not None and np.isfinite(stars)
    rows = [*invalid_rows, (1, pair[0], stars), (1, pair[0], stars)]
    rows += (
        [(1, pair[1], 1.0), (2, pair[0], 3.0), (2, pair[1], 5.0)]
        if is_valid_rating
        else []
    )
    create_ratings_df(spark, rows).write.parquet(str(tmp_path / "ratings"))
    exported_rows = collect_tuples(
        export_matrix(spark, str(tmp_path / "ratings"), str(tmp_path / "out"))
    )
    if is_valid_rating:
        score = (2 * stars + 15) / np.sqrt((2 * stars**2 + 9) * 27)
        assert exported_rows == [(1, *pair, pytest.approx(score, rel=1e-13), 3)]
    else:
        assert exported_rows == []


def test_observed_metrics_include_cells_of_skewed_user(spark, monkeypatch):
    monkeypatch.setattr(matrix, "_MOST_RATINGS_PER_TASK", 1_000)
    skewed_df = spark.range(5_000).selectExpr(
        "0L user_id", "id % 5 item_id", "4D rating"
    )
    observation = Observation()
    cells_df = matrix.materialize_cells(
        identical_ratings(spark).union(skewed_df), measured=observation
    )
    assert (observation.get["row_count"], observation.get["pair_count"]) == (
        59 * 3 + 5,
        59 * 3 + 10,
    )
    pairs_df = matrix.aggregate_pair_sums(cells_df, measured=observation)
    assert_same_table(
        pairs_df.toArrow(), matrix.aggregate_pair_sums(cells_df).toArrow()
    )


def test_counts_frequent_itemsets_of_all_sizes_without_shuffling_fp_trees(spark):
    baskets = [{1, 2, 3, 4, 5}] * 3 + [{1, 2, 3}, {2, 4, 6}, {2, 4, 6}, {1, 6}, {7}]
    likes = [
        (user, item, 4.0) for user, basket in enumerate(baskets) for item in basket
    ]
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for n in range(2, 6)
        for itemset in combinations(sorted(basket), n)
    )
    with mock.patch("pyspark.ml.fpm.FPGrowth.fit", side_effect=AssertionError):
        rules_df = rules.mine_association_rules(
            create_ratings_df(spark, likes), least_fans=2, confidence=0
        )
    assert sorted(row[:3] for row in rules_df.collect()) == sorted(
        (",".join(str(other) for other in itemset if other != item), item, count)
        for itemset, count in itemset_counts.items()
        for item in itemset
        if count >= 2
    )


def test_co_rating_counts_do_not_shuffle_pairs(spark):
    assert (
        get_max_shuffle_rows(matrix.co_rating_counts(long_history_ratings(spark)))
        <= RATING_COUNT
    )


def test_cosine_matrix_does_not_shuffle_pairs(spark):
    assert (
        get_max_shuffle_rows(matrix.compute_cosine_matrix(long_history_ratings(spark)))
        <= RATING_COUNT
    )


def test_threshold_sweep_shuffles_only_partial_counts_per_film(spark):
    sweep_df = matrix.sweep_thresholds(long_history_ratings(spark), supports=(0, 1))
    assert get_max_shuffle_rows(sweep_df) <= 3 * FILM_COUNT


def test_neighbour_lists_shuffle_only_top_k_pairs(spark):
    pairs_df = matrix.similar_pairs(long_history_ratings(spark), Thresholds(support=0))
    assert (
        get_max_shuffle_rows(neighbours.build_neighbour_lists(pairs_df, k=1))
        <= 3 * FILM_COUNT
    )


def test_pairs_below_clustering_threshold_are_not_shuffled(spark):
    pairs_df = matrix.similar_pairs(
        long_history_ratings(spark), Thresholds(score=1, support=0)
    )
    assert get_max_shuffle_rows(pairs_df) <= RATING_COUNT
    assert neighbours.find_clusters(pairs_df).isEmpty()


def test_value_jaccard_matrix_does_not_shuffle_pairs(spark):
    assert (
        get_max_shuffle_rows(matrix.value_jaccard_matrix(long_history_ratings(spark)))
        <= RATING_COUNT
    )


def identical_ratings(spark):
    """Return ratings for 60 users who each rated the same three films once, with four stars."""
    return spark.range(180).selectExpr(
        "id div 3 user_id", "id % 3 item_id", "4D rating"
    )


def run_capturing_list_columns(transform, ratings_df):
    """Run a transform and return its result and the names of the list columns sent to stripes."""
    with mock.patch.object(stripes, "_pairs", wraps=stripes._pairs) as pairs_spy:
        result_df = transform(ratings_df)
    sent_rows = [row.asDict() for row in pairs_spy.call_args.args[0].collect()]
    return result_df, {
        name for row in sent_rows for name in row if isinstance(row[name], list)
    }


def test_columns_derivable_from_single_rating_are_not_sent_to_stripes(spark):
    measures_df, sent_columns = run_capturing_list_columns(
        matrix.compare_measures, identical_ratings(spark)
    )
    assert sent_columns == {"item", "total"}
    assert sorted(collect_tuples(measures_df)) == [
        (*pair, 60, pytest.approx(1), None, 1) for pair in combinations(range(3), 2)
    ]


def test_co_rating_counts_are_balanced_across_stripes(spark):
    ratings_df = spark.range(FILM_COUNT).selectExpr(
        "1L user_id", "id item_id", "4D rating"
    )
    partition_counts_df = (
        matrix.co_rating_counts(ratings_df).groupBy(spark_partition_id()).count()
    )
    sizes = [size for _, size in partition_counts_df.collect()]
    assert sum(sizes) == FILM_COUNT * (FILM_COUNT - 1) // 2
    assert max(sizes) < 1.4 * np.mean(sizes)


def test_cells_are_partitioned_by_user_without_stripe_column(spark):
    plan = get_final_plan(matrix.compute_cosine_matrix(identical_ratings(spark)))
    _, upstream_plan = plan.split("Exchange hashpartitioning(user_id")
    assert "stripe#" not in upstream_plan


def test_threshold_sweep_skips_user_join_for_frequently_rated_films(spark):
    with mock.patch.object(matrix, "sized_for_join", side_effect=AssertionError):
        sweep_df = matrix.sweep_thresholds(
            identical_ratings(spark), scores=[0.9], supports=[10, 60]
        )
    assert sorted(row[1:] for row in sweep_df.collect()) == [(10, 3, 3), (60, 0, 0)]


def test_neighbour_lists_send_only_items_and_ratings_to_stripes(spark):
    rare_film_df = spark.range(50).selectExpr("id user_id", "9L item_id", "4D rating")
    pairs_df, sent_columns = run_capturing_list_columns(
        matrix.similar_pairs, identical_ratings(spark).union(rare_film_df)
    )
    assert sent_columns == {"item", "total"}
    neighbours_df = neighbours.build_neighbour_lists(pairs_df, k=1).select(
        "item_id", "similar_id", "support"
    )
    assert sorted(collect_tuples(neighbours_df)) == [(0, 1, 60), (1, 0, 60), (2, 0, 60)]


def test_similar_pairs_skip_join_for_frequently_rated_films(spark):
    pairs_df = matrix.similar_pairs(identical_ratings(spark))
    assert "Join" not in pairs_df._jdf.queryExecution().analyzed().toString()
    assert sorted(collect_tuples(neighbours.find_clusters(pairs_df))) == [
        (film, 0, 3) for film in range(3)
    ]


def test_value_jaccard_matrix_prunes_unused_columns(spark):
    with mock.patch.object(matrix, "store", wraps=matrix.store) as store_spy:
        jaccard_df, sent_columns = run_capturing_list_columns(
            matrix.value_jaccard_matrix, identical_ratings(spark)
        )
    assert store_spy.call_args.args[0].columns == ["user_id", "item", "n", "stars"]
    assert sent_columns == {"item", "stars"}
    assert sorted(collect_tuples(jaccard_df)) == [
        (*pair, 1, 60) for pair in combinations(range(3), 2)
    ]


def run_capturing_aggregated_ratings(transform, ratings_df):
    """Run a transform and return its result and the aggregated ratings it materializes."""
    with mock.patch.object(matrix, "store", wraps=matrix.store) as store_spy:
        result_df = transform(ratings_df)
    return result_df, store_spy.call_args.args[0]


@pytest.mark.parametrize(
    "analysis",
    [matrix.similar_pairs, matrix.co_rating_counts, matrix.value_jaccard_matrix],
)
def test_duplicate_ratings_are_not_aggregated_map_side(spark, analysis):
    _, aggregated_df = run_capturing_aggregated_ratings(
        analysis, identical_ratings(spark)
    )
    _, map_side_plan = get_final_plan(aggregated_df).split("Exchange hashpartitioning")
    assert "Aggregate" not in map_side_plan


def test_aggregation_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(matrix, "_MOST_RATINGS_PER_TASK", 1_000)
    ratings_df = spark.range(30_000).selectExpr(
        "id % 6000 user_id", "id % 7 item_id", "4D rating"
    )
    cells_df = matrix.materialize_cells(ratings_df)
    sizes = [size for _, size in cells_df.groupBy(input_file_name()).count().collect()]
    assert sum(sizes) == 30_000
    assert max(sizes) < 1_500


def test_skewed_user_ratings_are_aggregated_before_shuffle_and_fully_counted(spark):
    skewed_df = spark.range(1_200_000).selectExpr(
        "0L user_id", "id % 2 item_id", "4D rating"
    )
    pairs_df, aggregated_df = run_capturing_aggregated_ratings(
        matrix.similar_pairs, identical_ratings(spark).union(skewed_df)
    )
    assert get_max_shuffle_rows(aggregated_df) <= RATING_COUNT
    assert sorted(collect_tuples(pairs_df.drop("score"))) == [
        (0, 1, 600_001**2 + 59),
        (0, 2, 600_001 + 59),
        (1, 2, 600_001 + 59),
    ]


def test_similar_pairs_materialize_cells_clustered_by_user(spark):
    ratings_df = spark.range(3_000).selectExpr(
        "id % 600 user_id", "id div 600 item_id", "4D rating"
    )
    pairs_df = matrix.similar_pairs(ratings_df)
    user_ids_per_file = [
        spark.read.parquet(path).toArrow()["user_id"] for path in pairs_df.inputFiles()
    ]
    user_runs = [
        user
        for user_ids in user_ids_per_file
        for user, _ in groupby(user_ids.to_pylist())
    ]
    assert sorted(user_runs) == list(range(600))
    assert sorted(collect_tuples(neighbours.find_clusters(pairs_df))) == [
        (film, 0, 5) for film in range(5)
    ]
