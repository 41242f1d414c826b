"""Additive aggregates for cosine similarity, shared by batch, incremental and streaming jobs.

Every rating x of one film is paired with every rating y of the other by the same user. ``support``
counts these pairs, and ``score`` is ``sum_xy / (sqrt(sum_xx) * sqrt(sum_yy))`` over them. Ratings
are not mean-centred, and users who rated only one of the films do not contribute.

A *cell* aggregates one user's ratings of one film: their count ``n``, their sum ``total`` and their
sum of ``squares``. The sums over all rating pairs of two cells have a closed form, so pairing a
rating that a client sent a million times costs no more than pairing one that was sent once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cinetally.functions.numbers import cosine_similarity

# The contribution of a pair of cells, with columns suffixed _a and _b, to each sum.
PAIR_TERMS = {
    "support": "n_a * n_b",
    "sum_xy": "total_a * total_b",
    "sum_xx": "squares_a * n_b",
    "sum_yy": "n_a * squares_b",
}

# Column values derived from the total when a cell has a single rating, as nearly all cells do.
SINGLE_RATING_EXPRS = {
    "n": "1",
    "squares": "{total} * {total}",
    "low": "{total}",
    "high": "{total}",
}

# Round scores before comparing them, so that floating-point summation order cannot affect ranking.
_SCORE_DECIMALS = 12


def to_single_rating_cells(ratings: DataFrame) -> DataFrame:
    """Convert each rating to its own cell, without a shuffle."""
    return ratings.selectExpr(
        "user_id",
        "item_id AS item",
        "1L AS n",
        "rating AS total",
        "rating * rating AS squares",
    )


def cells(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``user_id, item, n, total, squares`` and any ``extra_aggs`` per user and film."""
    return ratings.groupBy("user_id", col("item_id").alias("item")).agg(
        expr("count(*) AS n"),
        expr("sum(rating) AS total"),
        expr("sum(rating * rating) AS squares"),
        *extra_aggs,
    )


def pair_sum_aggregates(weight: str | None = None) -> list[Column]:
    """Build the sums over cell pairs, optionally scaling each pair by the expression ``weight``."""
    weight_sql = f" * ({weight})" if weight else ""
    return [
        expr(f"sum({term}{weight_sql}) AS {name}") for name, term in PAIR_TERMS.items()
    ]


def score() -> Column:
    """Compute the cosine similarity ``score`` column from the pair sums."""
    return cosine_similarity(col("sum_xy"), col("sum_xx"), col("sum_yy")).alias("score")


def rounded_score() -> Column:
    """Round ``score`` for use in threshold checks and rankings."""
    return F.round("score", _SCORE_DECIMALS)


@dataclass(frozen=True)
class Thresholds:
    """Score and support thresholds that two films must strictly exceed to count as similar."""

    score: float = 0.97
    support: int = 50

    def met(self) -> Column:
        """Return a predicate that is true where ``score`` and ``support`` exceed the thresholds."""
        return (col("support") > self.support) & (rounded_score() > self.score)
