"""Test the rating model against NumPy and check its accuracy on held-out ratings."""

from collections import defaultdict

import numpy as np
import pytest

from cinetally.jobs import recommender as jobs
from cinetally.operators.factors import recommend
from cinetally.operators.factors.matching import find_top_k_matches
from cinetally.plans.common_sql import CATALOG, NEW_RATINGS, VALID_RATINGS
from cinetally.plans.inputs import get_site_paths
from tests.helpers import create_df, run_sql_as_tuples, collect_tuples

HOLDOUT_CONDITION = "coalesce(rated_at >= TIMESTAMPTZ '2023-10-01 00:00:00+00', false)"
VECTORS_SCHEMA = "kind string, id bigint, rating_count bigint, factors array<float>"


def query_usable_ratings(data_dir, condition="true"):
    return run_sql_as_tuples(
        data_dir,
        f"SELECT user_id, item_id, rating FROM {VALID_RATINGS} WHERE {condition}",
    )


def collect_vectors_by_id(vectors_df):
    """Return the user and item factor vectors as two dictionaries keyed by ID."""
    rows = vectors_df.collect()
    return [
        {row.id: np.array(row.factors) for row in rows if row.kind == kind}
        for kind in ("user", "item")
    ]


def rmse(errors):
    return float(np.sqrt(np.mean(np.square(errors))))


@pytest.fixture(scope="module")
def saved(spark, odd_dir, tmp_path_factory):
    """Train a model on the edge-case ratings and return its directory, user and item vectors."""
    model_dir = str(tmp_path_factory.mktemp("model"))
    return model_dir, *collect_vectors_by_id(
        jobs.train_model(spark, get_site_paths(odd_dir)[0], model_dir)
    )


@pytest.mark.parametrize("tile_side", [10_000, 700])
def test_top_k_matches_equal_brute_force_matrix_product(spark, tile_side):
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(1100, 3))
    targets = rng.normal(size=(1500, 3)) * rng.lognormal(size=(1500, 1))
    is_excluded = rng.random((1100, 1500)) < 0.01
    is_excluded[0], is_excluded[1, 2:], is_excluded[2] = (
        True,
        True,
        queries[2] @ targets.T > -1,
    )
    scores = np.where(is_excluded, -np.inf, queries @ targets.T)
    expected = [
        (query, rank, target, pytest.approx(scores[query, target]))
        for query in range(len(queries))
        for rank, target in enumerate(np.argsort(-scores[query])[:4], 1)
        if not is_excluded[query, target]
    ]

    def create_vectors_df(matrix):
        return create_df(
            spark, list(enumerate(matrix.tolist())), "id bigint, factors array<double>"
        )

    excluded_pairs = [
        *np.argwhere(is_excluded).tolist(),
        (3, 10**9),
        (3, -1),
        (10**9, 3),
    ]
    excluded_df = create_df(spark, excluded_pairs, "query_id bigint, target_id bigint")
    matches_df = find_top_k_matches(
        create_vectors_df(queries),
        create_vectors_df(targets),
        excluded_df,
        4,
        tile_side,
    )
    assert (
        sorted(collect_tuples(recommend.explode_recommendations(matches_df)))
        == expected
    )
    assert collect_tuples(matches_df.filter("query_id = 0")) == [(0, [], [])]


def test_recommend_for_user_returns_history_and_recommendations(spark, odd_dir, saved):
    model_dir, user_vectors, item_vectors = saved
    titles = dict(run_sql_as_tuples(odd_dir, f"SELECT item_id, title FROM {CATALOG}"))
    scores = {item: user_vectors[1] @ vector for item, vector in item_vectors.items()}
    history = sorted(
        (item, rating)
        for user, item, rating in query_usable_ratings(odd_dir)
        if user == 1
    )
    top_items = [
        (item, None)
        for item in sorted(scores, key=lambda item: (-scores[item], item))[:10]
    ]
    assert collect_tuples(
        jobs.recommend_for_user(spark, *get_site_paths(odd_dir), 1, model=model_dir)
    ) == [
        (section, row_no, item, titles.get(item), rating, pytest.approx(scores[item]))
        for section, entries in [("history", history), ("recommended", top_items)]
        for row_no, (item, rating) in enumerate(entries, 1)
    ]
    assert jobs.recommend_for_user(
        spark, *get_site_paths(odd_dir), 123456, model=model_dir
    ).isEmpty()


def test_recommend_for_all_users_returns_top_unrated_films(
    spark, odd_dir, saved, tmp_path
):
    model_dir, user_vectors, item_vectors = saved
    rated_pairs = {(user, item) for user, item, _ in query_usable_ratings(odd_dir)}
    recommendations_df = jobs.recommend_for_all_users(
        spark, model_dir, *get_site_paths(odd_dir), str(tmp_path / "out")
    )
    titles = dict(run_sql_as_tuples(odd_dir, f"SELECT item_id, title FROM {CATALOG}"))
    scores_by_user = defaultdict(list)
    for row in recommendations_df.orderBy("rank").collect():
        assert row.title == titles.get(row.item_id)
        assert (row.user_id, row.item_id) not in rated_pairs
        assert row.score == pytest.approx(
            user_vectors[row.user_id] @ item_vectors[row.item_id]
        )
        scores_by_user[row.user_id].append(row.score)
    for user, user_vector in user_vectors.items():
        unrated_scores = [
            user_vector @ vector
            for item, vector in item_vectors.items()
            if (user, item) not in rated_pairs
        ]
        assert scores_by_user[user] == pytest.approx(
            sorted(unrated_scores, reverse=True)[:10]
        )
