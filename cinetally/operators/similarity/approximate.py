"""Approximate similarity search over film pairs, trading a known error for lower cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    pmod,
    rint,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from cinetally.operators.pairs import generate_pairs, generate_pairs_where
from cinetally.operators.partitioning import (
    broadcast_if_small,
    join_dimension,
    sized_for_join,
    repartition_if_small,
)
from cinetally.operators.ratings import drop_null_ids
from cinetally.operators.similarity import sums
from cinetally.operators.similarity.matrix import PAIR, materialize_cells
from cinetally.operators.similarity.sums import Thresholds
from cinetally.storage.scratch import checkpoint, checkpoint_with_count

SAMPLE_SIZE = 42

_HASH_RANGE = 2**40

# Sketches are exact for up to 1,024 users; above that, overlaps are accurate to about 0.02.
_AUDIENCE_SKETCH_BITS = 10


def estimate_similar_pairs(
    ratings: DataFrame,
    target_thresholds: Thresholds = Thresholds(score=0.98, support=100),
    output_thresholds: Thresholds = Thresholds(score=0.974, support=75),
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return ``item_a, item_b, est_score, est_support`` for highly similar pairs, using a sample.

    The aim is high recall for pairs above ``target_thresholds``. A pair is returned if its
    estimates from :func:`sample_co_ratings` exceed the somewhat lower ``output_thresholds``.
    """
    return (
        sample_co_ratings(ratings, target_thresholds.support, sample_size, seed)
        .groupBy(*PAIR)
        .agg(*sums.pair_sum_aggregates(weight="1 / greatest(rate_a, rate_b)"))
        .select(*PAIR, sums.score(), rint("support").cast("bigint").alias("support"))
        .filter(output_thresholds.met())
        .toDF(*PAIR, "est_score", "est_support")
    )


def sample_co_ratings(
    ratings: DataFrame, min_support: int, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Sample pairs of cells, each with probability ``greatest(rate_a, rate_b)``.

    Films that cannot reach ``min_support`` are pruned. A pair is generated if the cell of its less
    popular film is sampled. The base rate yields an expected ``sample_size`` co-ratings for a pair
    with exactly that support. Two films with n raters each out of u users share about n * n / u by
    chance, so a lower rate may suffice when half of that exceeds ``min_support``. Audiences can be
    disjoint, however, so a film gets the lower rate only if a pilot sample validates it for each of
    its pairs. Cells with duplicate ratings are always sampled, because one can dominate a pair.
    """
    cells = materialize_cells(ratings, min_support=min_support)
    base_rate = min(1.0, sample_size / max(min_support, 1))
    user_count = drop_null_ids(ratings).agg(approx_count_distinct("user_id")).scalar()
    half_expected_support = F.pow("count", 2) / user_count / 2
    candidate_rates = (
        cells.groupBy("item")
        .count()
        .select("item", (sample_size / half_expected_support).alias("rate"))
        .filter(col("rate") < base_rate)
    )
    # The pilot sample uses a different seed so that its outcome does not bias the estimates.
    reduced_rates = _validate_sampling_rates(cells, candidate_rates, sample_size, ~seed)
    return _sample_pairs(
        cells.join(reduced_rates, "item", "left").fillna(base_rate, ["rate"]), seed
    )


def _validate_sampling_rates(
    cells: DataFrame, rates: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Keep the ``rates`` that yield at least ``sample_size`` co-ratings with every other candidate.

    Passing pairs are counted per film, so a pair with no sampled rows disqualifies both its films.
    """
    rates, item_count = checkpoint_with_count(rates)
    rates = broadcast_if_small(rates, item_count)
    if item_count < 2:
        return rates
    validated_rates = (
        _sample_pairs(cells.filter("n = 1").join(rates, "item"), seed)
        .groupBy(*PAIR, "rate_a", "rate_b")
        .count()
        .filter(col("count") >= sample_size)
        .selectExpr("stack(2, item_a, rate_a, item_b, rate_b) AS (item, rate)")
        .groupBy("item", "rate")
        .count()
        .filter(col("count") == item_count - 1)
    )
    return sized_for_join(validated_rates.drop("count"))


def _sample_pairs(cells: DataFrame, seed: int) -> DataFrame:
    """Sample pairs of each user's cells, using the larger ``rate`` of the two as the probability."""
    uniform_hash = (
        pmod(xxhash64("user_id", "item", lit(seed)), _HASH_RANGE) / _HASH_RANGE
    )
    with_rates = cells.withColumn("rate", expr("if(n > 1, 1D, rate)"))
    flagged_cells = with_rates.withColumn("drawn", uniform_hash < col("rate"))
    pair_condition = "rate_a > rate_b OR (rate_a = rate_b AND item_a < item_b)"
    return generate_pairs_where(
        flagged_cells, "user_id", "item", pair_condition, lead="drawn"
    )


def estimate_audience_overlap(
    ratings: DataFrame,
    min_overlap: float = 0.42,
    min_audience: int = 10,
    bands: int = 32,
    hashes_per_band: int = 3,
) -> DataFrame:
    """Return ``item_a, item_b, est_overlap`` for films rated by largely the same users.

    The overlap is the Jaccard index of the two sets of raters. MinHash LSH generates candidates: a
    pair with overlap J is selected with probability ``1 - (1 - J ** hashes_per_band) ** bands``, by
    default 98.6% at 0.5. Theta sketches of the two audiences then estimate each candidate's overlap.
    Signatures and sketches are both per-film aggregates, so the ratings are never self-joined.
    """
    audiences = repartition_if_small(
        drop_null_ids(ratings).select("user_id", "item_id")
    )
    sketches = (
        audiences.groupBy("item_id")
        .agg(theta_sketch_agg("user_id", _AUDIENCE_SKETCH_BITS).alias("raters"))
        .filter(theta_sketch_estimate("raters") >= min_audience)
    )
    buckets = checkpoint(
        _compute_lsh_buckets(audiences, min_audience, bands, hashes_per_band)
    )
    pairs = generate_pairs(buckets, "bucket", "item").select(*PAIR).distinct()
    for side in "ab":
        side_sketches = sketches.toDF(f"item_{side}", f"raters_{side}")
        pairs = join_dimension(pairs, side_sketches, f"item_{side}", "inner")
    intersection_size = theta_sketch_estimate(
        theta_intersection("raters_a", "raters_b")
    )
    union_size = theta_sketch_estimate(theta_union("raters_a", "raters_b"))
    overlaps = pairs.select(
        *PAIR, least(intersection_size / union_size, lit(1.0)).alias("est_overlap")
    )
    return overlaps.filter(col("est_overlap") >= min_overlap)


def _compute_lsh_buckets(
    audiences: DataFrame, min_rows: int, bands: int, hashes_per_band: int
) -> DataFrame:
    """Return ``item, bucket``, where films share a bucket if all MinHash values in a band match."""

    def band_hash_sql(band: int) -> str:
        seeds = range(band * hashes_per_band, (band + 1) * hashes_per_band)
        return f"xxhash64({', '.join(f'min(xxhash64({seed}, user_id))' for seed in seeds)})"

    signature = expr(
        f"array({', '.join(band_hash_sql(band) for band in range(bands))})"
    )
    return (
        audiences.groupBy(col("item_id").alias("item"))
        .agg(count("*").alias("row_count"), signature.alias("buckets"))
        .filter(col("row_count") >= min_rows)
        .select("item", explode("buckets").alias("bucket"))
    )
