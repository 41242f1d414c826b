"""Incrementally update the items similar to an anchor item as ratings arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cinetally.operators.history import RatingHistory
from cinetally.operators.ratings import filter_valid_ratings
from cinetally.operators.similarity.anchored import (
    compute_anchor_sums,
    score_anchor_sums,
    find_similar_items,
)
from cinetally.operators.similarity.sums import Thresholds
from cinetally.sources.feeds import RATINGS
from cinetally.storage import files
from cinetally.storage.scratch import checkpoint
from cinetally.storage.versioned import VersionedTable, sum_by_key
from cinetally.streaming.feed import FeedStream, TriggerConfig


class StreamingSimilarItems:
    """Maintains the rating history, per-item cosine sums, and the items that meet the thresholds.

    Two ratings can form a pair no matter how far apart they arrive, so the full history is stored,
    in Parquet rather than a state store. The sums are additive. Each batch joins its anchor ratings
    to those users' other ratings, and its other ratings to their users' earlier anchor ratings.
    Anchor ratings are stored separately and both tables are bucketed by user, so a batch scans only
    its own users' buckets, and scans the large table only for users who just rated the anchor.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        anchor_id: int,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        self._spark = spark
        self._anchor = anchor_id
        self._thresholds = thresholds
        self._folder = files.join(output, f"film-{anchor_id}")
        self._of_anchor = RatingHistory(
            spark, files.join(self._folder, "anchor-ratings")
        )
        self._of_others = RatingHistory(
            spark, files.join(self._folder, "other-ratings")
        )
        self._sums = VersionedTable(
            spark,
            files.join(self._folder, "sums"),
            lambda df: sum_by_key(df, "item_id"),
        )
        self.table = VersionedTable(spark, files.join(self._folder, "table"))

    def update(self, path: str, trigger: TriggerConfig = TriggerConfig()) -> DataFrame:
        """Process new files at ``path`` and return ``item_id, score, support``."""
        feed = FeedStream(self._spark, path, self._folder, RATINGS, trigger)
        feed.for_each_batch(self._take_batch)
        if not self.table.versions():
            return find_similar_items(feed.no_rows(), self._anchor)
        return self.table.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = checkpoint(filter_valid_ratings(batch_df))
        is_anchor = col("item_id") == self._anchor
        anchor_df = valid_df.filter(is_anchor)
        other_df = valid_df.filter(~is_anchor)
        self._of_anchor.append(anchor_df, batch_id)
        self._of_others.append(other_df, batch_id)
        new_anchor_sums = compute_anchor_sums(
            anchor_df, self._of_others.read_buckets(anchor_df, batch_id), self._anchor
        )
        prior_anchor_sums = compute_anchor_sums(
            self._of_anchor.of_users(other_df, batch_id - 1), other_df, self._anchor
        )
        self._sums.append(
            sum_by_key(new_anchor_sums.unionByName(prior_anchor_sums), "item_id"),
            batch_id,
        )
        similar_items = score_anchor_sums(self._sums.read(batch_id)).filter(
            self._thresholds.met()
        )
        self.table.replace(similar_items, batch_id)
