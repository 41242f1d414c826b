"""Tests for correctness and skew handling in ranking, quantiles, pair generation and joins."""

import itertools
import random
import statistics
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import desc, shiftright, spark_partition_id

from cinetally.operators import partitioning, quantiles, ranking
from cinetally.operators.pairs import generate_pairs
from cinetally.storage.scratch import checkpoint
from tests.helpers import get_final_plan, create_df, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("size", [0, 3, 1000])
def test_rows_are_numbered_and_sorted_across_range_partitions(spark, size):
    df = spark.range(size).selectExpr("id", "if(id % 3 = 0, 0, id * 37 % 11) AS n")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ranking.with_row_numbers(df, [desc("n"), "id"])
    expected = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    assert collect_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(expected, 1)
    ]
    assert size < 1000 or numbered_df.rdd.getNumPartitions() == 8


def test_running_totals_are_exact_across_range_partitions(spark):
    amounts = [
        Decimal(n * 7919 % 2001 - 1000) / 100 + 10**15 * (n % 2) for n in range(300)
    ]
    df = create_df(spark, list(enumerate(amounts)), "id bigint, amount decimal(28,2)")
    with settings(spark, NO_COALESCE_CONF):
        running_totals = sorted(
            collect_tuples(ranking.with_running_total(df, ["id"], "amount"))
        )
    assert [row[-1] for row in running_totals] == list(itertools.accumulate(amounts))


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id", "if(id < 990, 0, 1) AS kind")
    top_k_df = ranking.top_k_per_group(df, "kind", [desc("id")], 2)
    assert sorted(collect_tuples(top_k_df)) == [
        (988, 0, 2),
        (989, 0, 1),
        (998, 1, 2),
        (999, 1, 1),
    ]
    assert "Partial" in get_final_plan(top_k_df).split("Exchange")[1]


def test_order_statistics_are_exact_across_buckets(spark):
    rng = random.Random(1)
    groups = {
        size: [rng.randint(-40, 40) for _ in range(size)]
        for size in (1, 2, 10, 11, 500)
    }
    value_counts = [
        (key, *entry)
        for key, values in groups.items()
        for entry in Counter(values).items()
    ]
    histogram_df = create_df(
        spark, value_counts, "key int, value int, frequency bigint"
    )
    cumulative_df = quantiles.with_cumulative_positions(
        histogram_df, "key", "value", shiftright("value", 3)
    )
    result_df = cumulative_df.groupBy("key").agg(
        quantiles.median("value"), quantiles.nearest_rank_percentile("value", 90)
    )
    assert sorted(collect_tuples(result_df)) == [
        (size, statistics.median(values), sorted(values)[-(-9 * size // 10) - 1])
        for size, values in groups.items()
    ]


def test_uses_skew_join_when_dimension_is_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 5_000)
    fact_df = spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    dimension_df = fact_df.groupBy("key").count()
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    }
    with settings(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF | skew_join_conf):
        assert "skew=true" in get_final_plan(
            partitioning.join_dimension(fact_df, dimension_df, "key")
        )
        assert "skew=true" in get_final_plan(
            fact_df.join(partitioning.sized_for_join(dimension_df), "key")
        )


def test_only_small_tables_get_broadcast_hint(spark):
    def get_join_plan(estimated_rows):
        right_df = partitioning.broadcast_if_small(spark.range(5), estimated_rows)
        return get_final_plan(spark.range(9).join(right_df, "id"))

    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in get_join_plan(partitioning.MAX_BROADCAST_BYTES // 40)
        assert "Broadcast" not in get_join_plan(
            partitioning.MAX_BROADCAST_BYTES // 40 + 1
        )


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('x', {})",
        "array_repeat(1D, int({} / 8))",
        "struct(array(repeat('x', {})))",
    ],
)
def test_broadcast_threshold_accounts_for_row_width(spark, monkeypatch, wide):
    def get_join_plan(width):
        payload_expr = wide.format(width)
        right_df = partitioning.sized_for_join(
            spark.range(5).selectExpr("id", f"{payload_expr} AS wide")
        )
        return get_final_plan(spark.range(9).join(right_df, "id"))

    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 5_000)
    with settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in get_join_plan(800)
        assert "Broadcast" not in get_join_plan(1_000)


@pytest.mark.parametrize(
    ("size", "is_spread"), [(10, False), (300_000, True), (10**12, False)]
)
def test_only_medium_sized_sources_are_repartitioned(spark, size, is_spread):
    source_df = spark.range(size, numPartitions=1)
    assert (partitioning.repartition_if_small(source_df) is not source_df) == is_spread


@pytest.mark.parametrize("lead", [None, "is_lead"])
def test_generates_each_pair_once_across_blocks(spark, lead):
    rows = [(size, n // 2, n, n % 5 == 0) for size in (1, 4, 60) for n in range(size)]
    df = create_df(spark, rows, "owner bigint, member bigint, tag int, is_lead boolean")
    pairs_df = generate_pairs(df, "owner", "member", lead, block_size=7)
    assert sorted(collect_tuples(pairs_df.select("owner", "tag_a", "tag_b"))) == [
        (a[0], a[2], b[2])
        for a, b in itertools.product(rows, rows)
        if a[0] == b[0] and a[1] < b[1] and (not lead or a[3] or b[3])
    ]


def test_large_group_pairs_are_distributed_across_partitions(spark):
    df = checkpoint(spark.range(3000).selectExpr("1 AS owner", "id AS member"))
    pairs_df = generate_pairs(df, "owner", "member")
    partition_sizes = [
        row[1] for row in pairs_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 2999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 5
