"""A persisted similarity matrix that is updated incrementally from new rating files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from cinetally.operators.history import RATING_SCHEMA, RatingHistory
from cinetally.operators.partitioning import sized_for_join
from cinetally.operators.ratings import filter_valid_ratings
from cinetally.operators.similarity import sums
from cinetally.operators.similarity.matrix import PAIR, compute_cosine_sums
from cinetally.operators.stripes import aggregate_pairs
from cinetally.storage import files, keyed
from cinetally.storage.scratch import checkpoint_with_metrics, store
from cinetally.storage.versioned import VersionedTable, sum_by_key

_IDENTITY = ["file_name", "checksum"]


def compute_delta_sums(old_ratings: DataFrame, new_ratings: DataFrame) -> DataFrame:
    """Compute each film pair's delta sums from ``new_ratings`` and those users' ``old_ratings``.

    Only pairs with a new cell are generated. A film that a user rates again has both an old and a
    new cell, which are not paired with each other.
    """
    old_cells = sums.cells(old_ratings, lit(False).alias("is_new"))
    cells = store(
        old_cells.unionByName(sums.cells(new_ratings, lit(True).alias("is_new")))
    )
    return aggregate_pairs(
        cells, "user_id", "item", sums.pair_sum_aggregates(), lead="is_new"
    )


def compute_file_checksums(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return ``file_name, checksum`` and any ``extra_aggs`` for each source file of ``ratings``.

    The checksum is computed on the values cast to their storage types and ignores row order.
    """
    row_hash = expr("xxhash64(bigint(user_id), bigint(item_id), double(rating))")
    checksum = F.sum(row_hash.cast("decimal(20,0)")).alias("checksum")
    return ratings.groupBy("file_name").agg(checksum, *extra_aggs)


class SimilarityMatrixStore:
    """Stores the sums of all film pairs, their source ratings and a manifest of ingested files.

    New ratings are committed first, followed by their manifest entries and sums under the same
    version. If any step is interrupted, the next call completes it.
    """

    def __init__(self, spark: SparkSession, path: str, compact_after: int = 16) -> None:
        schema = f"{RATING_SCHEMA}, file_name string"
        self._ratings = RatingHistory(spark, files.join(path, "ratings"), schema)
        self._files = VersionedTable(spark, files.join(path, "files"))
        self._sums = VersionedTable(
            spark,
            files.join(path, "sums"),
            lambda df: sum_by_key(df, *PAIR),
            compact_after,
        )

    def create(self, ratings: DataFrame) -> None:
        """Build and store the matrix from the base ``ratings``, unless one already exists."""
        if not self._ratings.versions():
            base_ratings = filter_valid_ratings(ratings).withColumn(
                "file_name", lit("")
            )
            checksums = compute_file_checksums(base_ratings, count("*").alias("size"))
            manifest, metrics = checkpoint_with_metrics(checksums, size=F.sum("size"))
            self._commit(base_ratings, manifest, metrics["size"] or 0)
        self._catch_up()

    def add_files(self, ratings: DataFrame) -> None:
        """Append ratings tagged with their full source ``file_name``, without replacing any.

        A file is skipped if one with the same name and the same ratings was already ingested.
        """
        self._catch_up()
        incoming_files = compute_file_checksums(
            filter_valid_ratings(ratings), count("*").alias("size")
        )
        new_files = sized_for_join(
            incoming_files.join(self._files.read(), _IDENTITY, "left_anti")
        )
        if size := new_files.agg(F.sum("size")).first()[0]:
            self._commit(
                filter_valid_ratings(ratings).join(new_files, "file_name", "left_semi"),
                new_files,
                size,
            )
            self._catch_up()

    def pairs(self) -> DataFrame:
        """Return the current matrix as ``item_a, item_b, score, support``."""
        return self._sums.read().select(*PAIR, sums.score(), "support")

    def pairs_with_history(self, min_support: int = 0) -> DataFrame:
        """Return the :meth:`pairs` above ``min_support``, with the base ratings' ``previous_support``.

        A qualifying pair must exceed ``min_support / part_count`` in at least one stored part, so
        only those candidates are shuffled and aggregated.
        """
        parts, part_count = self._sums.read_parts()
        if min_support >= part_count:
            # Filter on the raw column so predicate pushdown can skip low-support Parquet pages.
            candidates = parts.filter(
                col("support") > min_support // part_count
            ).select(*PAIR)
            parts = parts.join(sized_for_join(candidates), list(PAIR), "left_semi")
        totals = sum_by_key(parts, *PAIR).filter(col("support") > min_support)
        return totals.select(*PAIR, sums.score(), "support", "previous_support")

    def _commit(self, ratings: DataFrame, manifest: DataFrame, size: int) -> None:
        """Commit ``size`` ratings and then their manifest, without recounting or rehashing them."""
        version = self._ratings.next_version()
        self._ratings.append(ratings, version, bucket_count=keyed.buckets_for(size))
        self._files.append(manifest.select(*_IDENTITY), version)

    def _catch_up(self) -> None:
        for version in range(self._sums.next_version(), self._ratings.next_version()):
            new_ratings = self._ratings.read_change(version)
            self._files.append(compute_file_checksums(new_ratings), version)
            if version == 0:
                delta_sums = compute_cosine_sums(new_ratings).selectExpr(
                    "*", "support AS previous_support"
                )
            else:
                old_ratings = self._ratings.of_users(new_ratings, version - 1)
                delta_sums = compute_delta_sums(old_ratings, new_ratings).selectExpr(
                    "*", "0L AS previous_support"
                )
            self._sums.append(delta_sums, version)
