"""Similarity search for a single query film, the anchor.

Only the anchor's raters matter, and each of their other ratings joins to exactly one anchor cell.
The cost is therefore linear in the ratings, whereas the full matrix is quadratic in ratings per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from cinetally.functions import reports
from cinetally.functions.genres import genres_overlap
from cinetally.operators.partitioning import join_dimension, sized_for_join
from cinetally.operators.ranking import top_k
from cinetally.operators.ratings import (
    MIN_GOOD_RATING,
    filter_by_min_rating,
    filter_valid_ratings,
    with_titles,
)
from cinetally.operators.similarity import sums
from cinetally.operators.similarity.sums import Thresholds


def compute_anchor_sums(
    anchor_source: DataFrame, other_source: DataFrame, anchor: int
) -> DataFrame:
    """Compute cosine sums per ``item_id`` between the anchor in one table and other films in another."""
    anchor_cells = sums.cells(anchor_source.filter(col("item_id") == anchor))
    other_cells = sums.to_single_rating_cells(
        other_source.filter(col("item_id") != anchor)
    )
    paired = _add_column_suffix(other_cells, "_b").join(
        sized_for_join(_add_column_suffix(anchor_cells, "_a")), "user_id"
    )
    return paired.groupBy(col("item_b").alias("item_id")).agg(
        *sums.pair_sum_aggregates()
    )


def _add_column_suffix(cells: DataFrame, suffix: str) -> DataFrame:
    return cells.toDF(
        *(name if name == "user_id" else name + suffix for name in cells.columns)
    )


def score_anchor_sums(item_sums: DataFrame) -> DataFrame:
    """Compute ``item_id, score, support`` from the output of :func:`compute_anchor_sums`."""
    return item_sums.select("item_id", sums.score(), "support")


def score_co_rated_items(ratings: DataFrame, anchor: int) -> DataFrame:
    """Return ``item_id, score, support`` for every film that shares a rater with the anchor."""
    valid_ratings = filter_valid_ratings(ratings)
    return score_anchor_sums(compute_anchor_sums(valid_ratings, valid_ratings, anchor))


def find_similar_items(
    ratings: DataFrame, anchor: int, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the films from :func:`score_co_rated_items` that pass the thresholds."""
    return score_co_rated_items(ratings, anchor).filter(thresholds.met())


def with_genre_overlap(items: DataFrame, catalog: DataFrame, anchor: int) -> DataFrame:
    """Add ``shares_genre``: whether the film ``item_id`` has a genre in common with the anchor."""
    anchor_rows = catalog.filter(col("item_id") == anchor).collect()
    anchor_genres = lit(anchor_rows[0].genres if anchor_rows else []).cast("array<int>")
    shares_genre = genres_overlap(col("genres"), anchor_genres).alias("shares_genre")
    with_genres = join_dimension(items, catalog.select("item_id", "genres"), "item_id")
    return with_genres.select(*items.columns, shares_genre)


def get_top_similar_items(
    ratings: DataFrame,
    catalog: DataFrame,
    anchor: int,
    k: int = 10,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return ``rank, item_id, title, score, support`` for the ``k`` films most similar to the anchor."""
    return top_k_with_titles(
        find_similar_items(ratings, anchor, thresholds), catalog, k
    )


def get_top_similar_in_genre(
    ratings: DataFrame,
    catalog: DataFrame,
    anchor: int,
    k: int = 10,
    thresholds: Thresholds = Thresholds(),
    min_rating: float = MIN_GOOD_RATING,
) -> DataFrame:
    """Return the top ``k`` similar films sharing a genre with the anchor, using only good ratings."""
    similar_items = find_similar_items(
        filter_by_min_rating(ratings, min_rating), anchor, thresholds
    )
    same_genre_items = with_genre_overlap(similar_items, catalog, anchor).filter(
        "shares_genre"
    )
    return top_k_with_titles(same_genre_items, catalog, k)


def top_k_with_titles(
    similar_items: DataFrame, catalog: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` rows of an ``item_id, score, support`` table, with ranks and titles."""
    top_items = top_k(
        similar_items, [sums.rounded_score().desc(), desc("support"), "item_id"], k
    )
    ranked = top_items.select("rank", "item_id", "score", "support")
    return with_titles(ranked, catalog).orderBy("rank").limit(k)


def report(ranked: DataFrame, catalog: DataFrame, anchor: int, k: int) -> DataFrame:
    """Format :func:`get_top_similar_items` output as ``rank, report_line``, with a heading at rank 0."""
    heading = catalog.filter(col("item_id") == anchor).agg(
        lit(0).alias("rank"),
        reports.similar_films_heading(k, F.max("title"), anchor).alias("report_line"),
    )
    lines = heading.union(ranked.select("rank", reports.similar_film_line()))
    return lines.orderBy("rank").limit(k + 1)
