"""The ALS half-step: solve for one side's factors while holding the other side fixed.

Each vector u minimizes ``sum((rating - u.v) ** 2) + regularization * rating_count * |u| ** 2`` over
its ratings whose fixed vector v is known. The normal equations are sums, so Spark builds them with
partial aggregation regardless of key skew; NumPy only solves the resulting small systems.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, expr, lit

from cinetally.operators.factors import kernels
from cinetally.operators.factors.model import ITEM, USER, RatingModel, Settings
from cinetally.operators.partitioning import join_dimension
from cinetally.operators.ratings import filter_valid_ratings


def build_normal_equations(
    ratings: DataFrame, kind: str, fixed_factors: DataFrame, rank: int
) -> DataFrame:
    """Aggregate ``id, rating_count`` and the normal equation terms for one ``kind``.

    ``fixed_factors`` holds the other side's ``id, factors``. A row with a ``sign`` of -1 subtracts
    that vector's earlier contribution.
    """
    join_key = "item_id" if kind == USER else "user_id"
    signed_factors = fixed_factors.selectExpr(
        f"id AS {join_key}",
        "CAST(factors AS array<double>) AS v",
        "sign" if "sign" in fixed_factors.columns else "1 AS sign",
    )
    index_pairs = combinations_with_replacement(range(rank), 2)
    return (
        join_dimension(ratings, signed_factors, join_key, "inner")
        .groupBy(col(f"{kind}_id").alias("id"))
        .agg(
            F.sum("sign").alias("rating_count"),
            *(
                expr(f"sum(sign * v[{i}] * v[{j}]) AS left_{i}_{j}")
                for i, j in index_pairs
            ),
            *(expr(f"sum(sign * rating * v[{i}]) AS right_{i}") for i in range(rank)),
        )
    )


def solve_normal_equations(
    equations: DataFrame, kind: str, settings: Settings
) -> DataFrame:
    """Solve the output of :func:`build_normal_equations` into ``kind, id, rating_count, factors``."""
    dims = range(settings.rank)
    ridge = settings.regularization * col("rating_count")
    upper_triangle = [
        col(f"left_{i}_{j}") + (ridge if i == j else 0)
        for i, j in combinations_with_replacement(dims, 2)
    ]
    factors = arrow_udf(kernels.solve_symmetric, "array<float>")(
        array(*upper_triangle), array(*(f"right_{i}" for i in dims))
    )
    return equations.select(
        lit(kind).alias("kind"), "id", "rating_count", factors.alias("factors")
    )


def solve_vectors(
    ratings: DataFrame, kind: str, fixed_factors: DataFrame, settings: Settings
) -> DataFrame:
    """Solve for the factors of one ``kind``, given the other side's ``id, factors``."""
    return solve_normal_equations(
        build_normal_equations(ratings, kind, fixed_factors, settings.rank),
        kind,
        settings,
    )


def fold_in_users(model: RatingModel, ratings: DataFrame) -> DataFrame:
    """Compute factors for users missing from ``model``, using their ratings of known items."""
    known_users = model.of_kind(USER).selectExpr("id AS user_id")
    new_user_ratings = join_dimension(
        filter_valid_ratings(ratings), known_users, "user_id", "left_anti"
    )
    return solve_vectors(new_user_ratings, USER, model.of_kind(ITEM), model.settings)
