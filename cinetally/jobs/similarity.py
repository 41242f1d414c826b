"""Jobs that compute, export and maintain film similarities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinetally.functions import reports
from cinetally.operators.ratings import MIN_GOOD_RATING, with_titles
from cinetally.operators.similarity import anchored, matrix, neighbours
from cinetally.operators.similarity.incremental import SimilarityMatrixStore
from cinetally.operators.similarity.sums import Thresholds
from cinetally.sources import sinks
from cinetally.sources.catalog import read_catalog
from cinetally.sources.feeds import ARCHIVE_RATINGS, RATINGS, read_feed, read_ratings
from cinetally.sources.lines import read_lines
from cinetally.storage import files
from cinetally.storage.scratch import Workspace, checkpoint


def similar_items(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    item_id: int,
    k: int = 10,
    thresholds: Thresholds = Thresholds(),
    report: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find a film's most similar films from tab-separated ratings and a pipe-delimited catalog."""
    ratings_df = read_ratings(spark, ratings, rejects, strict)
    catalog_df = read_catalog(spark, catalog, "|", rejects, strict)
    ranked_df = anchored.get_top_similar_items(
        ratings_df, catalog_df, item_id, k, thresholds
    )
    return _format_similar_items(ranked_df, catalog_df, item_id, k, report)


def similar_items_large(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    item_id: int,
    k: int = 50,
    thresholds: Thresholds = Thresholds(support=1000),
    report: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find a film's most similar films from large double-colon-delimited ratings and catalogs."""
    ratings_df = read_feed(
        spark, ratings, ARCHIVE_RATINGS, rejects, strict, stored=True
    )
    catalog_df = read_catalog(spark, catalog, "::", rejects, strict)
    ranked_df = anchored.get_top_similar_items(
        ratings_df, catalog_df, item_id, k, thresholds
    )
    return _format_similar_items(ranked_df, catalog_df, item_id, k, report)


def similar_items_same_genre(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    item_id: int = 50,
    k: int = 10,
    thresholds: Thresholds = Thresholds(),
    min_rating: float = MIN_GOOD_RATING,
    report: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Find a film's most similar films with a shared genre, ignoring ratings below a minimum."""
    ratings_df = read_ratings(spark, ratings, rejects, strict)
    catalog_df = checkpoint(read_catalog(spark, catalog, "|", rejects, strict))
    ranked_df = anchored.get_top_similar_in_genre(
        ratings_df, catalog_df, item_id, k, thresholds, min_rating
    )
    return _format_similar_items(ranked_df, catalog_df, item_id, k, report)


def _format_similar_items(
    ranked_df: DataFrame,
    catalog_df: DataFrame,
    item_id: int,
    k: int,
    report: str | None,
) -> DataFrame:
    if report is not None:
        ranked_df = checkpoint(ranked_df)
        sinks.write_report(anchored.report(ranked_df, catalog_df, item_id, k), report)
    return ranked_df


def write_neighbour_lists(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    output: str,
    k: int = 10,
    thresholds: Thresholds = Thresholds(),
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each film's top-k most similar films as a lookup table."""
    pairs_df = matrix.similar_pairs(
        read_ratings(spark, ratings, rejects, strict), thresholds
    )
    catalog_df = read_catalog(spark, catalog, "|", rejects, strict)
    neighbours_df = with_titles(
        neighbours.build_neighbour_lists(pairs_df, k),
        catalog_df,
        "similar_id",
        "similar_title",
    )
    return sinks.write_table(neighbours_df, output)


def export_matrix(
    spark: SparkSession,
    ratings: str,
    output: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the full similarity matrix as text files sorted by film pair, and read them back."""
    files.require_absent(spark, output)
    pairs_df = matrix.compute_cosine_matrix(
        read_ratings(spark, ratings, rejects, strict)
    )
    with Workspace(spark) as workspace:
        # Materialize the pairs because the sort scans them twice, first to sample range boundaries.
        sinks.write_sorted_text(
            workspace.store(pairs_df),
            output,
            reports.format_matrix_line(),
            list(matrix.PAIR),
        )
    return read_lines(spark, output).select(
        col("line_no").alias("sort_no"), *reports.parse_matrix_line(col("line"))
    )


def create_matrix(
    spark: SparkSession,
    ratings: str,
    store: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Store the similarity matrix for incremental updates. An existing store is left unchanged."""
    matrix_store = SimilarityMatrixStore(spark, store)
    matrix_store.create(read_ratings(spark, ratings, rejects, strict))
    return matrix_store.pairs()


def update_matrix(
    spark: SparkSession,
    new_files: str,
    store: str,
    min_support: int = 50,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Add tab-separated rating files to a stored matrix and list pairs meeting the minimum support.

    Files are identified by their full path and their ratings, so already applied files are skipped.
    """
    matrix_store = SimilarityMatrixStore(spark, store)
    new_ratings_df = read_feed(
        spark, new_files, RATINGS, rejects, strict, stored=True, full_names=True
    )
    matrix_store.add_files(new_ratings_df)
    return matrix_store.pairs_with_history(min_support)


def stored_similar_items(
    spark: SparkSession,
    store: str,
    catalog: str,
    item_id: int,
    k: int = 10,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Look up a film's most similar films in a stored matrix."""
    neighbours_df = neighbours.get_item_neighbours(
        SimilarityMatrixStore(spark, store).pairs(), item_id
    )
    return anchored.top_k_with_titles(
        neighbours_df.filter(thresholds.met()), read_catalog(spark, catalog), k
    )
