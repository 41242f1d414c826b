"""History of all ratings ingested by a stream or incrementally updated table, keyed by user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators.ratings import semi_join_users
from cinetally.storage.versioned import KeyedAppendOnlyTable

RATING_SCHEMA = "user_id bigint, item_id bigint, rating double"


class RatingHistory(KeyedAppendOnlyTable):
    """Versioned, append-only table of ratings, with each version bucketed by user."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str = RATING_SCHEMA
    ) -> None:
        super().__init__(spark, path, schema, "user_id")

    def of_users(self, users: DataFrame, version: int) -> DataFrame:
        """Return the ratings of the given ``users`` as of ``version``."""
        return semi_join_users(self.read_buckets(users, version), users)
