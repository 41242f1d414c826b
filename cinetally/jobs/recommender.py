"""Jobs that train, update and apply the rating model. ``model`` is a saved model's directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.factors import recommend
from cinetally.operators.factors.least_squares import fold_in_users
from cinetally.operators.factors.model import ITEM, RatingModel, Settings, StoredModel
from cinetally.operators.factors.training import train
from cinetally.sources import sinks
from cinetally.sources.catalog import read_catalog
from cinetally.sources.feeds import read_ratings
from cinetally.storage.scratch import checkpoint


def train_model(
    spark: SparkSession,
    ratings: str,
    model: str,
    settings: Settings = Settings(),
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Train the rating model on all ratings, save it, and return its factor vectors."""
    stored_model = StoredModel(spark, model)
    stored_model.save(train(read_ratings(spark, ratings, rejects, strict), settings))
    return stored_model.load().vectors


def recommend_for_user(
    spark: SparkSession,
    ratings: str,
    catalog: str,
    user_id: int,
    k: int = 10,
    settings: Settings = Settings(),
    model: str | None = None,
    report: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return one user's ratings and recommended films.

    Trains a model on all users' ratings unless a saved model is given.
    """
    ratings_df = read_ratings(spark, ratings, rejects, strict)
    catalog_df = read_catalog(spark, catalog, "|", rejects, strict)
    rating_model = (
        StoredModel(spark, model).load() if model else train(ratings_df, settings)
    )
    result_df = recommend.recommend_items_for_user(
        rating_model, ratings_df, catalog_df, user_id, k
    ).orderBy("section", "row_no")
    if report is not None:
        result_df = checkpoint(result_df)
        sinks.write_report(recommend.build_user_report(result_df, user_id, k), report)
    return result_df


def recommend_for_all_users(
    spark: SparkSession,
    model: str,
    ratings: str,
    catalog: str,
    output: str,
    k: int = 10,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write each user's top-k recommendations from a saved model, excluding films they rated."""
    ratings_df = read_ratings(spark, ratings, rejects, strict)
    catalog_df = read_catalog(spark, catalog, "|", rejects, strict)
    recommendations_df = recommend.recommend_items_for_all_users(
        StoredModel(spark, model).load(), ratings_df, catalog_df, k
    )
    return sinks.write_table(recommendations_df, output)


def add_new_users(
    spark: SparkSession,
    model: str,
    ratings: str,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Fold new users into a saved model without retraining it.

    Returns the new user factors and the item factors they were fitted against.
    """
    stored_model = StoredModel(spark, model)
    base_model = stored_model.load()
    new_factors_df = checkpoint(
        fold_in_users(base_model, read_ratings(spark, ratings, rejects, strict))
    )
    stored_model.update(RatingModel(new_factors_df, base_model.settings))
    return base_model.vectors.filter(base_model.vectors.kind == ITEM).unionByName(
        new_factors_df
    )
