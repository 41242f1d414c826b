"""Streaming aggregations that update stored tables using the same operators as the batch jobs.

No watermarks are used, so late rows are never dropped. State is held either in Spark's state store
or in the stored table itself, depending on key cardinality.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinetally.operators import purchases, ratings, text, weather
from cinetally.operators.partitioning import sized_for_join
from cinetally.sources import feeds
from cinetally.sources.delimited import FeedLayout
from cinetally.storage import files
from cinetally.storage.scratch import checkpoint
from cinetally.storage.versioned import VersionedTable, sum_by_key
from cinetally.streaming.feed import FeedStream, TriggerConfig

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StateStoreSummary:
    """A streaming aggregation for low-cardinality time-based keys, such as hours or days.

    The aggregate is held in Spark's state store, and each batch replaces the stored table.
    """

    layout: FeedLayout | None
    aggregate: Transform
    state_partitions: int = 4

    def table(self, spark: SparkSession, output: str) -> VersionedTable:
        """Return the output table, which can be read while the stream is running."""
        return VersionedTable(spark, files.join(output, "table"))

    def update(
        self,
        spark: SparkSession,
        path: str,
        output: str,
        trigger: TriggerConfig = TriggerConfig(),
    ) -> DataFrame:
        """Process new files at ``path`` and return the updated summary."""
        feed = FeedStream(spark, path, output, self.layout, trigger)
        table = self.table(spark, output)

        def write_totals(totals_df: DataFrame, batch_id: int) -> None:
            # Spark commits state only if the batch is consumed, so checkpoint it even on a replay
            # that the table has already committed.
            table.replace(checkpoint(totals_df), batch_id)

        feed.for_each_total(self.aggregate, write_totals, self.state_partitions)
        return table.read() if table.versions() else self.aggregate(feed.no_rows())


@dataclass(frozen=True)
class TableBackedSummary:
    """A streaming aggregation for keys whose cardinality grows with the data.

    The stored table is the only state. Each batch appends its partial aggregates, so its cost does
    not depend on the total number of keys, and ``merge`` combines the partial aggregates per key.
    """

    layout: FeedLayout | None
    summarize: Transform
    merge: Transform

    def table(self, spark: SparkSession, output: str) -> VersionedTable:
        """Return the output table, which can be read while the stream is running."""
        return VersionedTable(spark, files.join(output, "table"), self.merge)

    def update(
        self,
        spark: SparkSession,
        path: str,
        output: str,
        trigger: TriggerConfig = TriggerConfig(),
    ) -> DataFrame:
        """Process new files at ``path`` and return the updated summary."""
        feed = FeedStream(spark, path, output, self.layout, trigger)
        table = self.table(spark, output)
        feed.for_each_batch(
            lambda batch_df, batch_id: table.append(self.summarize(batch_df), batch_id)
        )
        return table.read() if table.versions() else self.summarize(feed.no_rows())


class StreamingTopItems:
    """Tracks the top-k most-rated items. Each batch appends its counts to a table of all items.

    Counts never decrease, so the only candidates are the previous top k and the batch's items.
    """

    def table(self, spark: SparkSession, output: str) -> VersionedTable:
        """Return the top-k table, which can be read while the stream is running."""
        return VersionedTable(spark, files.join(output, "table"))

    def update(
        self, path: str, output: str, catalog: DataFrame, k: int, trigger: TriggerConfig
    ) -> DataFrame:
        """Process new files at ``path`` and return the ``k`` most-rated items."""
        spark = catalog.sparkSession
        feed = FeedStream(spark, path, output, feeds.RATINGS, trigger)
        counts_table = VersionedTable(
            spark, files.join(output, "counts"), lambda df: sum_by_key(df, "item_id")
        )
        table = self.table(spark, output)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts_table.append(ratings.count_by_item(batch_df), batch_id)
            partial_counts, _ = counts_table.read_parts(batch_id)
            if table.versions() and table.read().count() >= k:
                batch_item_ids = counts_table.read_change(batch_id).select("item_id")
                candidate_ids = sized_for_join(
                    batch_item_ids.union(table.read().select("item_id"))
                )
                partial_counts = partial_counts.join(
                    candidate_ids, "item_id", "left_semi"
                )
            table.replace(
                ratings.get_top_items(
                    sum_by_key(partial_counts, "item_id"), catalog, k
                ),
                batch_id,
            )

        feed.for_each_batch(process_batch)
        if table.versions():
            return table.read()
        return ratings.get_top_items(ratings.count_by_item(feed.no_rows()), catalog, k)


def _merge_station_maxima(maxima: DataFrame) -> DataFrame:
    max_columns = [
        F.max(name).alias(name) for name in ("max_temp_f", "max_precipitation")
    ]
    return maxima.groupBy("station_id").agg(*max_columns)


HOURLY_LOG_COUNTS = StateStoreSummary(None, text.hourly_log_counts)
DAILY_HISTOGRAM = StateStoreSummary(feeds.RATINGS, ratings.daily_histogram)

WORD_COUNTS = TableBackedSummary(
    None,
    summarize=lambda lines: text.count_words(text.split_into_words(lines)),
    merge=lambda counts: sum_by_key(counts, "word"),
)
CUSTOMER_TOTALS = TableBackedSummary(
    feeds.PURCHASES,
    summarize=purchases.totals_by_customer,
    merge=lambda totals: sum_by_key(totals, "customer_id"),
)
STATION_MAXIMA = TableBackedSummary(
    feeds.WEATHER, summarize=weather.station_maxima, merge=_merge_station_maxima
)
LATEST_RATINGS = TableBackedSummary(
    feeds.RATINGS, summarize=ratings.latest, merge=ratings.latest
)
TOP_ITEMS = StreamingTopItems()

BY_NAME = {
    "log_matches": HOURLY_LOG_COUNTS,
    "daily_ratings_histogram": DAILY_HISTOGRAM,
    "top_items": TOP_ITEMS,
    "word_count": WORD_COUNTS,
    "customer_totals": CUSTOMER_TOTALS,
    "station_maxima": STATION_MAXIMA,
    "latest_ratings": LATEST_RATINGS,
}
