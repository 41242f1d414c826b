"""Incrementally update a rating model and user recommendations as rating files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by

from cinetally.operators.factors.least_squares import (
    build_normal_equations,
    solve_normal_equations,
    solve_vectors,
)
from cinetally.operators.factors.model import (
    ITEM,
    USER,
    RatingModel,
    Settings,
    StoredModel,
)
from cinetally.operators.factors.recommend import (
    explode_recommendations,
    find_top_k_unrated,
)
from cinetally.operators.factors.training import train_with_equations
from cinetally.operators.history import RatingHistory
from cinetally.operators.partitioning import sized_for_join
from cinetally.operators.ratings import semi_join_users, filter_valid_ratings
from cinetally.sources.feeds import RATINGS
from cinetally.storage import files
from cinetally.storage.scratch import checkpoint
from cinetally.storage.versioned import VersionedTable, sum_by_key
from cinetally.streaming.feed import FeedStream, TriggerConfig


class StreamingRecommender:
    """Trains on the ``base`` ratings, then updates only the users and items in each batch.

    The batch's user factors are recomputed from those users' rating histories, using the mean item
    factors for cold-start items. Then the batch's item factors are recomputed, and its users get
    new recommendations. Each item's normal equations are stored as running sums, to which a batch
    adds only the delta in its users' contributions, so no other user's ratings are read.

    Other users' recommendations are refreshed by a full retrain every ``retrain_every`` batches.
    Version 0 of each table corresponds to the base ratings; batch n commits version n + 1.
    """

    def __init__(
        self,
        base: DataFrame,
        output: str,
        settings: Settings = Settings(),
        k: int = 10,
        retrain_every: int = 100,
    ) -> None:
        spark = base.sparkSession
        self._base = base
        self._output = output
        self._settings = settings
        self._k, self._retrain_every = k, retrain_every
        self._history = RatingHistory(spark, files.join(output, "ratings"))
        self._equations = VersionedTable(
            spark, files.join(output, "film-equations"), lambda df: sum_by_key(df, "id")
        )
        self._lists = _get_recommendations_table(spark, output)
        self.model = StoredModel(spark, files.join(output, "model"))

    def update(self, path: str, trigger: TriggerConfig = TriggerConfig()) -> DataFrame:
        """Process new files at ``path`` and return the result of :func:`read_recommendations`."""
        spark = self._base.sparkSession
        if not self._equations.versions():
            self._history.append(filter_valid_ratings(self._base), version=0)
            self._train(version=0)
        FeedStream(spark, path, self._output, RATINGS, trigger).for_each_batch(
            self._take_batch
        )
        return read_recommendations(spark, self._output)

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self._history.append(filter_valid_ratings(batch_df), version)
        new_ratings = self._history.read_change(version)
        if version % self._retrain_every:
            prior_ratings = self._history.of_users(new_ratings, version - 1)
            if self.model.latest_version() < version:
                self._adjust(prior_ratings, new_ratings, version)
            user_ratings = prior_ratings.unionByName(new_ratings)
            user_factors = self.model.load_update(version).of_kind(USER)
        else:
            self._train(version)
            user_ids = new_ratings.select("user_id")
            if self._lists.versions():
                user_ids = user_ids.union(self._lists.read().select("query_id"))
            user_ratings = semi_join_users(self._history.read(version), user_ids)
            user_factors = _semi_join_ids(
                self.model.load(version).of_kind(USER), user_ids, "user_id"
            )
        item_factors = checkpoint(self.model.load(version).of_kind(ITEM))
        recommendations = find_top_k_unrated(
            user_factors, item_factors, user_ratings, self._k
        )
        self._lists.append(recommendations.withColumn("version", lit(version)), version)

    def _train(self, version: int) -> None:
        ratings = self._history.read(version)
        if self.model.latest_version() != version:
            model, equations = train_with_equations(ratings, self._settings)
            self.model.save(model, version)
        else:
            # A previous run was interrupted after saving this model version.
            model = self.model.load(version)
            equations = build_normal_equations(
                ratings, ITEM, model.of_kind(USER), model.settings.rank
            )
        self._equations.replace(equations, version)

    def _adjust(
        self, prior_ratings: DataFrame, new_ratings: DataFrame, version: int
    ) -> None:
        """Recompute the factors of the users in ``new_ratings``, then those of its items."""
        model = self.model.load()
        user_ratings = prior_ratings.unionByName(new_ratings)
        settings = model.settings
        prior_item_factors = _with_cold_start_factors(
            checkpoint(model.of_kind(ITEM)), new_ratings, settings.rank
        )
        user_factors = checkpoint(
            solve_vectors(user_ratings, USER, prior_item_factors, settings)
        )

        prior_user_factors = _semi_join_ids(
            model.of_kind(USER), new_ratings, "user_id"
        ).withColumn("sign", lit(-1))
        deltas = build_normal_equations(
            user_ratings, ITEM, user_factors, settings.rank
        ).unionByName(
            build_normal_equations(
                prior_ratings, ITEM, prior_user_factors, settings.rank
            )
        )
        self._equations.append(sum_by_key(deltas, "id"), version)
        partial_sums, _ = self._equations.read_parts(version)
        item_factors = solve_normal_equations(
            sum_by_key(_semi_join_ids(partial_sums, new_ratings, "item_id"), "id"),
            ITEM,
            settings,
        )
        self.model.update(
            RatingModel(user_factors.unionByName(item_factors), settings), version
        )


def _semi_join_ids(df: DataFrame, ratings: DataFrame, join_key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``id`` appears in the ``join_key`` column of ``ratings``."""
    ids = sized_for_join(ratings.select(col(join_key).alias("id")).distinct())
    return checkpoint(df.join(ids, "id", "left_semi"))


def _with_cold_start_factors(
    item_factors: DataFrame, ratings: DataFrame, rank: int
) -> DataFrame:
    """Return ``id, factors`` per item, using the weighted mean for unseen items in ``ratings``."""

    def weighted_mean_sql(dim: int) -> str:
        mean_sql = f"sum(double(factors[{dim}]) * rating_count) / sum(rating_count)"
        return f"float(coalesce({mean_sql}, {rank**-0.5}D))"

    mean_factors = item_factors.selectExpr(
        f"array({', '.join(map(weighted_mean_sql, range(rank)))})"
    ).scalar()
    cold_start_items = (
        ratings.selectExpr("item_id AS id")
        .distinct()
        .join(item_factors, "id", "left_anti")
    )
    return item_factors.select("id", "factors").union(
        cold_start_items.select("id", mean_factors)
    )


def _get_recommendations_table(spark: SparkSession, output: str) -> VersionedTable:
    def get_latest_per_user(df: DataFrame) -> DataFrame:
        latest_columns = [
            max_by(name, "version").alias(name) for name in df.columns[1:]
        ]
        return df.groupBy("query_id").agg(*latest_columns)

    return VersionedTable(
        spark, files.join(output, "recommendations"), get_latest_per_user
    )


def read_recommendations(spark: SparkSession, output: str) -> DataFrame:
    """Return the latest ``user_id, rank, item_id, score`` rows for users seen in the stream."""
    table = _get_recommendations_table(spark, output)
    if not table.versions():
        return spark.createDataFrame(
            [], "user_id bigint, rank int, item_id bigint, score double"
        )
    return explode_recommendations(table.read())
