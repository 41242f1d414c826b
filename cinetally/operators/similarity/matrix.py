"""Similarity measures for all film pairs with a common rater, one row per ``item_a < item_b``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    call_function,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from cinetally.operators.partitioning import (
    broadcast_if_small,
    join_dimension,
    sized_for_join,
    compute_task_count,
)
from cinetally.operators.ratings import filter_valid_ratings
from cinetally.operators.similarity import sums
from cinetally.operators.similarity.sums import Thresholds
from cinetally.operators.stripes import aggregate_pairs, measure
from cinetally.storage.scratch import checkpoint, checkpoint_with_count, store

PAIR = ("item_a", "item_b")

_MASK_BITS = 64

_LEAST_RATINGS_PER_TASK = 20_000
_MOST_RATINGS_PER_TASK = 500_000

# Ratings are counted per user hash bucket to detect skewed users that would overload a task.
_USER_BUCKETS = 1024


def materialize_cells(
    ratings: DataFrame,
    *extra_aggs: Column,
    min_support: int = 0,
    measured: Observation | None = None,
) -> DataFrame:
    """Materialize the user-item cells and return those of films that could exceed ``min_support``.

    ``measured`` collects the cell metrics that :func:`aggregate_pair_sums` needs, before pruning.
    """
    cells = _materialize_grouped_ratings(
        ratings, lambda df: sums.cells(df, *extra_aggs), measured
    )
    return _prune_low_support_items(cells, min_support) if min_support > 0 else cells


def _materialize_grouped_ratings(
    ratings: DataFrame,
    fold: Callable[[DataFrame], DataFrame],
    measured: Observation | None = None,
) -> DataFrame:
    """Materialize the valid ratings, aggregated by ``fold`` on ``user_id`` and additional keys.

    Duplicates are rare, so map-side aggregation would barely reduce the shuffle, yet would buffer
    and spill each task's entire input. The ratings are therefore first repartitioned by user into
    tasks of bounded size. Only skewed buckets, too large for one task, are aggregated map-side.
    """
    valid_ratings = filter_valid_ratings(ratings)
    bucket = pmod(xxhash64("user_id"), lit(_USER_BUCKETS))
    bucket_sizes = dict(valid_ratings.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    task_count = compute_task_count(
        ratings.sparkSession, row_count, _LEAST_RATINGS_PER_TASK, _MOST_RATINGS_PER_TASK
    )
    skew_threshold = row_count / _USER_BUCKETS + _MOST_RATINGS_PER_TASK
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    repartitioned = valid_ratings.filter(~is_skewed).repartition(task_count, "user_id")
    # Sorting by user improves compression, both in the table and in later shuffles.
    parts = [
        fold(df).sortWithinPartitions("user_id")
        for df in (repartitioned, valid_ratings.filter(is_skewed))
    ]
    aggregated = (
        measure(parts, "user_id", "item", measured)
        if measured
        else DataFrame.union(*parts)
    )
    return store(aggregated)


def _prune_low_support_items(cells: DataFrame, min_support: int) -> DataFrame:
    """Drop films that provably have no pair above ``min_support``, before generating pairs.

    A user's contribution to the support is bounded by their rating count for the film times their
    maximum rating count for any film. Only films with at most ``min_support`` ratings need this
    check, so no other cells are joined by user.
    """
    counts = cells.groupBy("item").agg(F.sum("n").alias("n"))
    low_count_items, item_count = checkpoint_with_count(
        counts.filter(col("n") <= min_support).select("item")
    )
    if not item_count:
        return cells
    max_duplicates = (
        cells.filter("n > 1").groupBy("user_id").agg(F.max("n").alias("most_repeats"))
    )
    low_support_items = (
        cells.join(broadcast_if_small(low_count_items, item_count), "item", "left_semi")
        .join(sized_for_join(max_duplicates), "user_id", "left")
        .groupBy("item")
        .agg(F.expr("sum(double(n) * coalesce(most_repeats, 1)) AS best_support"))
        .filter(col("best_support") <= min_support)
    )
    return cells.join(sized_for_join(low_support_items), "item", "left_anti")


def aggregate_pair_sums(
    cells: DataFrame, *extra_aggs: Column, measured: Observation | None = None
) -> DataFrame:
    """Compute the cosine sums and any ``extra_aggs`` for each film pair."""
    default_exprs = {
        name: expr
        for name, expr in sums.SINGLE_RATING_EXPRS.items()
        if name in cells.columns
    }
    aggregates = [*sums.pair_sum_aggregates(), *extra_aggs]
    return aggregate_pairs(
        cells, "user_id", "item", aggregates, usual=default_exprs, measured=measured
    )


def compute_cosine_sums(ratings: DataFrame, min_support: int = 0) -> DataFrame:
    """Compute the cosine sums for all pairs of films whose support could exceed ``min_support``."""
    # Metrics observed while materializing the cells are valid only if none are pruned afterwards.
    measured = None if min_support > 0 else Observation()
    cells = materialize_cells(ratings, min_support=min_support, measured=measured)
    return aggregate_pair_sums(cells, measured=measured)


def compute_cosine_matrix(ratings: DataFrame, min_support: int = 0) -> DataFrame:
    """Return ``item_a, item_b, score, support`` for pairs whose support exceeds ``min_support``."""
    pairs = compute_cosine_sums(ratings, min_support)
    return pairs.filter(col("support") > min_support).select(
        *PAIR, sums.score(), "support"
    )


def similar_pairs(
    ratings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the pairs from :func:`compute_cosine_matrix` that pass the thresholds."""
    return compute_cosine_matrix(ratings, thresholds.support).filter(thresholds.met())


def co_rating_counts(ratings: DataFrame) -> DataFrame:
    """Return each film pair's contingency table: ``item_a, item_b, rating_a, rating_b, pair_count``.

    The counts describe the full multiset of co-ratings, so any measure over rating pairs can be
    derived from them.
    """
    keys = ["user_id", col("item_id").alias("item"), "rating"]
    rating_counts = _materialize_grouped_ratings(
        ratings, lambda df: df.groupBy(*keys).agg(count("*").alias("n"))
    )
    pair_count = F.expr("sum(n_a * n_b) AS pair_count")
    return aggregate_pairs(
        rating_counts, "user_id", "item", [pair_count], by=["rating"], usual={"n": "1"}
    )


def value_jaccard_matrix(ratings: DataFrame) -> DataFrame:
    """Return ``item_a, item_b, score, support``, where ``score`` compares rating values, not users.

    The score is the Jaccard index of the two sets of values given by the common raters. Rating
    scales of up to 64 distinct values use bitmasks; larger ones fall back to the contingency table.
    """
    distinct_ratings = (
        filter_valid_ratings(ratings)
        .select("rating")
        .distinct()
        .limit(_MASK_BITS + 1)
        .collect()
    )
    if len(distinct_ratings) > _MASK_BITS:
        return _value_jaccard_from_counts(co_rating_counts(ratings))

    rating_values = lit([row.rating for row in distinct_ratings]).cast("array<double>")
    bit_index = (array_position(rating_values, col("rating")) - 1).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    mask_agg = bit_or(mask).alias("stars")
    cells = _materialize_grouped_ratings(
        ratings, lambda df: sums.cells(df, mask_agg).drop("total", "squares")
    )
    aggregates = [
        F.expr("sum(n_a * n_b) AS support"),
        F.expr("bit_or(stars_a) AS stars_a"),
        F.expr("bit_or(stars_b) AS stars_b"),
    ]
    masks = aggregate_pairs(cells, "user_id", "item", aggregates, usual={"n": "1"})
    return masks.selectExpr(
        *PAIR,
        "bit_count(stars_a & stars_b) / bit_count(stars_a | stars_b) AS score",
        "support",
    )


def _value_jaccard_from_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.selectExpr(
            *PAIR,
            "stack(2, rating_a, pair_count, 0L, rating_b, 0L, pair_count) AS (value, a, b)",
        )
        .groupBy(*PAIR, "value")
        .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
        .groupBy(*PAIR)
        .agg(
            F.expr("count_if(a > 0 AND b > 0) / count(*) AS score"),
            F.sum("a").alias("support"),
        )
    )


def compare_measures(ratings: DataFrame, min_support: int = 50) -> DataFrame:
    """Compute cosine ``score``, Pearson ``correlation`` and ``audience_overlap`` in one pairing pass.

    The correlation is null if either film's co-ratings have zero variance. The overlap is the
    Jaccard index of the two films' sets of raters.
    """
    min_max_aggs = [F.min("rating").alias("low"), F.max("rating").alias("high")]
    cells = materialize_cells(ratings, *min_max_aggs, min_support=min_support)
    pairs = aggregate_pair_sums(
        cells,
        F.expr("sum(total_a * n_b) AS sum_x"),
        F.expr("sum(n_a * total_b) AS sum_y"),
        F.expr("min(low_a) < max(high_a) AND min(low_b) < max(high_b) AS both_vary"),
        F.expr("count(*) AS common_raters"),
    ).filter(col("support") > min_support)
    rater_counts = cells.groupBy("item").count()
    for side in "ab":
        pairs = join_dimension(
            pairs, rater_counts.toDF(f"item_{side}", f"raters_{side}"), f"item_{side}"
        )
    correlation = try_divide(
        F.expr("support * sum_xy - sum_x * sum_y"),
        F.expr(
            "sqrt((support * sum_xx - sum_x * sum_x) * (support * sum_yy - sum_y * sum_y))"
        ),
    )
    return pairs.select(
        *PAIR,
        "support",
        sums.score(),
        when(col("both_vary"), F.round(correlation, 9)).alias("correlation"),
        F.expr(
            "common_raters / (raters_a + raters_b - common_raters) AS audience_overlap"
        ),
    )


def sweep_thresholds(
    ratings: DataFrame,
    scores: Sequence[float] = (0.90, 0.95, 0.97, 0.99),
    supports: Sequence[int] = (10, 50, 100, 1000),
) -> DataFrame:
    """Compute ``min_score, min_support, pair_count, item_count`` for every combination in one pass."""
    grid = {
        f"pairs_{i}": combination
        for i, combination in enumerate(product(scores, supports))
    }
    per_item = (
        compute_cosine_matrix(ratings, min(supports))
        .select(
            sums.rounded_score().alias("score"), "support", array(*PAIR).alias("items")
        )
        .withColumn("item", explode("items"))
        .groupBy("item")
        .agg(
            *(
                F.expr(f"count_if(score > {score}D AND support > {support}) AS {name}")
                for name, (score, support) in grid.items()
            )
        )
    )
    result_structs = ", ".join(
        f"named_struct('min_score', CAST({score} AS decimal(3,2)), 'min_support', {support},"
        f" 'pair_count', coalesce(sum({name}) div 2, 0), 'item_count', count_if({name} > 0))"
        for name, (score, support) in grid.items()
    )
    return per_item.selectExpr(f"array({result_structs}) AS outcomes").select(
        inline("outcomes")
    )


def count_pairs_per_user(ratings: DataFrame) -> DataFrame:
    """Count the rating pairs each user contributes to the matrix, without generating them."""
    user_counts = checkpoint(
        sums.cells(filter_valid_ratings(ratings))
        .groupBy("user_id")
        .agg(
            F.expr("sum(n) AS rating_count"),
            F.expr("count(*) AS item_count"),
            F.expr("(sum(n) * sum(n) - sum(n * n)) div 2 AS pair_count"),
        )
    )
    total_pairs = user_counts.agg(F.expr("sum(double(pair_count))")).scalar()
    return user_counts.withColumn("pair_share", try_divide("pair_count", total_pairs))
