"""Check that approximate queries stay within their stated error bounds."""

import bisect
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from cinetally.operators.pairs import generate_pairs
from cinetally.operators.purchases import estimate_spend_quantiles
from cinetally.operators.similarity.approximate import (
    estimate_similar_pairs,
    sample_co_ratings,
)
from cinetally.operators.similarity.matrix import materialize_cells
from cinetally.plans import common_sql, graph, purchases, ratings, similarity, text
from cinetally.plans.inputs import read_site_ratings
from tests.helpers import create_df, run_sql_as_tuples, collect_tuples

USER_ITEM_SQL = "SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_pair(rows):
    return {row[:2]: row[2:] for row in rows}


def test_distinct_raters(spark, data_dir):
    exact = run_sql_as_tuples(
        data_dir,
        f"SELECT item_id, count(*), count(DISTINCT user_id) FROM ({USER_ITEM_SQL})"
        " GROUP BY ROLLUP (item_id)",
    )
    estimates = {
        row[0]: row[1:]
        for row in collect_tuples(ratings.approx_distinct_raters(spark, data_dir))
    }
    assert estimates == {
        item: (row_count, pytest.approx(rater_count, rel=0.1, abs=2))
        for item, row_count, rater_count in exact
    }


def test_frequent_words(spark, data_dir):
    exact = Counter(dict(run_sql_as_tuples(data_dir, text.WORD_COUNT_NORMALIZED_SQL)))
    del exact[""]
    total = exact.total()
    actual = collect_tuples(text.approx_frequent_words(spark, data_dir))
    assert {word for word in exact if exact[word] >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact[word] >= 0.001 * total
        assert abs(estimate - exact[word]) <= math.ceil(0.001 * total)


def test_spend_quantiles(spark, data_dir):
    queries = {
        "purchase": f"SELECT amount FROM {common_sql.PURCHASES}",
        "customer": f"SELECT total FROM ({purchases.CUSTOMER_TOTALS_SQL})",
    }
    actual = collect_tuples(purchases.approx_spend_quantiles(spark, data_dir))
    for measure, query in queries.items():
        values = sorted(value for (value,) in run_sql_as_tuples(data_dir, query))
        estimates = dict(sorted(row[1:] for row in actual if row[0] == measure))
        assert list(estimates) == [10, 25, 50, 75, 90, 99]
        assert list(estimates.values()) == sorted(estimates.values())
        rank_tolerance = 0.005 * len(values) + 1
        for percentile, estimate in estimates.items():
            min_rank = bisect.bisect_left(values, estimate) + 1
            max_rank = bisect.bisect(values, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= len(values) * percentile / 100
                <= max_rank + rank_tolerance
            )


def test_spend_quantiles_preserve_decimals_beyond_double_precision(spark):
    totals = [301 * Decimal("999999999999.99") + Decimal(n) / 100 for n in range(20)]
    purchases_df = create_df(
        spark, list(enumerate(totals)), "customer_id bigint, amount decimal(18,2)"
    )
    estimates_df = (
        estimate_spend_quantiles(purchases_df, (10, 50, 99))
        .filter("measure = 'customer'")
        .drop("measure")
    )
    assert sorted(collect_tuples(estimates_df)) == [
        (10, totals[1]),
        (50, totals[9]),
        (99, totals[19]),
    ]


def test_sampling_generates_far_fewer_pairs_than_exact_computation(spark, medium_dir):
    ratings_df = read_site_ratings(spark, medium_dir)
    exact_count = generate_pairs(
        materialize_cells(ratings_df, min_support=100), "user_id", "item"
    ).count()
    assert sample_co_ratings(ratings_df, min_support=100).count() < 0.45 * exact_count


def test_sampled_pair_count_does_not_grow_with_user_count(spark):
    def count_sampled_pairs(user_count):
        ratings_df = spark.range(10 * user_count).selectExpr(
            "id div 10", "id % 10", "4D"
        )
        return sample_co_ratings(
            ratings_df.toDF("user_id", "item_id", "rating"), 100
        ).count()

    assert count_sampled_pairs(20_000) < 1.3 * count_sampled_pairs(1_000) < 45 * 150


def test_finds_pairs_across_large_nearly_disjoint_audiences(spark):
    def create_audience_ratings(first_user_id, user_count, item_ids):
        users_df = spark.range(first_user_id, first_user_id + user_count)
        return users_df.selectExpr(
            "id user_id", f"explode(array{item_ids}) item_id", "4D rating"
        )

    ratings_df = (
        create_audience_ratings(0, 30_000, (1, 2, 3, 4, 5))
        .union(create_audience_ratings(30_000, 30_000, (11, 12, 13, 14, 15)))
        .union(create_audience_ratings(60_000, 150, (1, 2, 3, 11, 12, 13)))
        .union(create_audience_ratings(61_000, 30, (4, 5, 14, 15)))
    )
    actual = index_by_pair(collect_tuples(estimate_similar_pairs(ratings_df)))
    cross_audience_support = {
        (a, b): support for (a, b), (_, support) in actual.items() if a < 10 < b
    }
    assert cross_audience_support == {
        (a, b): pytest.approx(150, rel=0.3) for a in (1, 2, 3) for b in (11, 12, 13)
    }
    assert len(actual) - len(cross_audience_support) == 20


def test_similar_pairs(spark, data_dir):
    exact = index_by_pair(
        run_sql_as_tuples(data_dir, similarity.ITEM_COSINE_SIMILARITY_SQL)
    )
    actual = index_by_pair(
        collect_tuples(similarity.approx_similar_pairs(spark, data_dir))
    )
    strong_pairs = {
        pair
        for pair, (score, support) in exact.items()
        if score > 0.98 and support > 100
    }
    accurate_pairs = [
        pair
        for pair, (score, support) in actual.items()
        if abs(score - exact[pair][0]) <= 0.01
        and abs(support / exact[pair][1] - 1) <= 0.3
    ]
    assert strong_pairs
    assert all(score > 0.97 and support > 50 for score, support in actual.values())
    assert len(strong_pairs & actual.keys()) >= 9 * len(strong_pairs) // 10
    assert len(accurate_pairs) >= 9 * len(actual) // 10


def test_audience_overlap(spark, data_dir):
    overlap_sql = f"""
        WITH seen AS (SELECT *, count(*) OVER (PARTITION BY item_id) AS n
                      FROM (SELECT DISTINCT * FROM ({USER_ITEM_SQL})) QUALIFY n >= 10)
        SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) / (a.n + b.n - count(*))
        FROM seen a JOIN seen b USING (user_id) WHERE item_a < item_b GROUP BY 1, 2, a.n, b.n"""
    exact = {row[:2]: row[2] for row in run_sql_as_tuples(data_dir, overlap_sql)}
    actual = index_by_pair(
        collect_tuples(similarity.approx_audience_overlap(spark, data_dir))
    )
    high_overlap_pairs = {pair for pair, overlap in exact.items() if overlap >= 0.5}
    assert high_overlap_pairs
    assert len(high_overlap_pairs & actual.keys()) >= 9 * len(high_overlap_pairs) // 10
    for pair, (estimate,) in actual.items():
        assert exact[pair] >= 0.3
        assert estimate <= 1 and abs(estimate - exact[pair]) <= 0.15


def test_separation_profile(spark, data_dir):
    nodes = [row[0] for row in run_sql_as_tuples(data_dir, graph.NODE_DEGREES_SQL)]
    edges = run_sql_as_tuples(data_dir, f"FROM {common_sql.EDGES}")
    reachable = {node: 1 << bit for bit, node in enumerate(nodes)}
    expected = []
    for hops in range(1, 11):
        next_reachable = defaultdict(int, reachable)
        for src, dst in edges:
            next_reachable[src] |= reachable[dst]
        reachable = next_reachable
        pair_count = sum(mask.bit_count() for mask in reachable.values())
        expected.append((hops, pytest.approx(pair_count, rel=0.15), len(nodes)))
    actual = collect_tuples(graph.approx_separation_profile(spark, data_dir))
    assert actual == expected
    assert [row[1] for row in actual] == sorted(row[1] for row in actual)
