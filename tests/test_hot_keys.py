"""End-to-end query tests on skewed ratings (one film has a third of the rows), broadcasts off."""

import pytest

from cinetally.operators import partitioning, ratings
from cinetally.plans.directory import QUERIES, get_reference_sql
from tests.helpers import assert_same_table, run_sql, settings

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


@pytest.fixture(autouse=True)
def without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", -1)
    with settings(spark, LARGE_TABLE_CONF):
        yield


@pytest.mark.parametrize(
    "name",
    [
        "similar_items",
        "neighbour_recommendations",
        "user_taste_profile",
        "bfs_distances",
    ],
)
def test_query_matches_reference_sql_with_shuffle_joins(spark, odd_dir, name):
    assert_same_table(
        QUERIES[name](spark, odd_dir).toArrow(),
        run_sql(odd_dir, get_reference_sql(name)),
    )
