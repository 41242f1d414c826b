"""Streaming jobs that incrementally update a stored table as files arrive at ``path``.

``output`` holds the table and the stream's checkpoint. Rerun a job with the same ``output`` to
process newly arrived files or to resume after an interruption. Each job returns the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from cinetally.operators.factors.model import Settings
from cinetally.operators.similarity.sums import Thresholds
from cinetally.sources.catalog import read_catalog
from cinetally.sources.feeds import read_ratings
from cinetally.storage.versioned import VersionedTable
from cinetally.streaming import summaries
from cinetally.streaming.feed import TriggerConfig
from cinetally.streaming.recommendations import StreamingRecommender
from cinetally.streaming.similar import StreamingSimilarItems


def stream_word_count(
    spark: SparkSession, path: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain running counts of lowercased words."""
    return summaries.WORD_COUNTS.update(spark, path, output, pace)


def stream_log_matches(
    spark: SparkSession, path: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain hourly counts of log lines, errors and warnings."""
    return summaries.HOURLY_LOG_COUNTS.update(spark, path, output, pace)


def stream_daily_ratings_histogram(
    spark: SparkSession, path: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain a daily histogram of star ratings, including late-arriving ratings."""
    return summaries.DAILY_HISTOGRAM.update(spark, path, output, pace)


def stream_top_items(
    spark: SparkSession,
    path: str,
    catalog: str,
    output: str,
    k: int = 10,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the top-k most-rated films with their titles."""
    return summaries.TOP_ITEMS.update(
        path, output, read_catalog(spark, catalog), k, pace
    )


def stream_latest_ratings(
    spark: SparkSession, path: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain the latest rating per user and film."""
    return summaries.LATEST_RATINGS.update(spark, path, output, pace)


def stream_station_maxima(
    spark: SparkSession, path: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain each weather station's maximum temperature and precipitation."""
    return summaries.STATION_MAXIMA.update(spark, path, output, pace)


def stream_customer_totals(
    spark: SparkSession, path: str, output: str, pace: TriggerConfig = TriggerConfig()
) -> DataFrame:
    """Maintain each customer's purchase count and total spend."""
    return summaries.CUSTOMER_TOTALS.update(spark, path, output, pace)


def read_summary(spark: SparkSession, name: str, output: str) -> DataFrame:
    """Read a summary stream's table, even while the stream is running.

    ``name`` is the streaming job's name without its prefix, such as ``word_count`` or ``top_items``.
    """
    if name not in summaries.BY_NAME:
        raise ValueError(f"name must be one of {', '.join(summaries.BY_NAME)}")
    return summaries.BY_NAME[name].table(spark, output).read()


def stream_similar_items(
    spark: SparkSession,
    path: str,
    output: str,
    item_id: int,
    thresholds: Thresholds = Thresholds(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the set of films similar to a given film."""
    return StreamingSimilarItems(spark, output, item_id, thresholds).update(path, pace)


def stream_recommendations(
    spark: SparkSession,
    path: str,
    base_ratings: str,
    output: str,
    k: int = 10,
    retrain_every: int = 100,
    settings: Settings = Settings(),
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain a rating model and refresh recommendations for the users in incoming files."""
    base_ratings_df = read_ratings(spark, base_ratings)
    return StreamingRecommender(
        base_ratings_df, output, settings, k, retrain_every
    ).update(path, pace)


def list_superseded(spark: SparkSession, table: str) -> DataFrame:
    """List the directories of a versioned table that later snapshots have superseded.

    A job deletes only what it wrote itself, so these directories must be cleaned up separately.
    """
    superseded_dirs = lit(VersionedTable(spark, table).superseded()).cast(
        "array<string>"
    )
    return spark.range(1).select(explode(superseded_dirs).alias("folder"))
