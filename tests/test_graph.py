"""Test graph algorithms against plain Python reference implementations and worked examples."""

import logging
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from cinetally.jobs import graph as jobs
from cinetally.operators.graph import search
from cinetally.operators.graph.components import connected_components
from cinetally.operators.graph.pagerank import pagerank
from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.sources.adjacency import read_edges
from tests.helpers import (
    SimulatedJobFailure,
    get_final_plan,
    create_df,
    settings,
    stop_before_commit,
    collect_tuples,
    write_lines,
)

DIAMOND_WITH_TAIL = ["1 2 3", "2 4", "3 4", "4 5", "6"]


def create_edges_df(spark, edges):
    return create_df(spark, edges, "src bigint, dst bigint")


@pytest.fixture
def diamond(tmp_path):
    return write_lines(tmp_path / "graph.txt", DIAMOND_WITH_TAIL)


def get_logged_levels(caplog):
    return [
        record.args[1] for record in caplog.records if record.name == search.log.name
    ]


@pytest.mark.parametrize(
    ("target", "max_depth", "distance", "directions", "levels"),
    [
        (4, 10, 2, 2, 2),
        (5, 10, 3, 1, 3),
        (5, 2, None, 0, 2),
        (6, 10, None, 0, 4),
        (1, 10, 0, 0, 0),
    ],
)
def test_degrees_of_separation_terminates_early(
    spark, diamond, caplog, target, max_depth, distance, directions, levels
):
    caplog.set_level(logging.INFO, "cinetally")
    result_df = jobs.degrees_of_separation(
        spark, diamond, 1, target, max_depth, strict=True
    )
    assert collect_tuples(result_df) == [(1, target, distance, directions)]
    assert len(get_logged_levels(caplog)) == levels


def test_bfs_resumes_after_last_committed_level(spark, diamond, tmp_path, caplog):
    output_path = str(tmp_path / "distances")
    with stop_before_commit("/0000000003-"), pytest.raises(SimulatedJobFailure):
        jobs.bfs_distances(spark, diamond, output_path, source=1)
    with pytest.raises(ValueError, match="another search"):
        jobs.bfs_distances(spark, diamond, output_path, source=2)

    caplog.set_level(logging.INFO, "cinetally")
    caplog.clear()
    jobs.bfs_distances(spark, diamond, output_path, source=1)
    assert get_logged_levels(caplog) == [3, 4]
    assert dict(collect_tuples(spark.read.parquet(output_path))) == {
        1: 0,
        2: 1,
        3: 1,
        4: 2,
        5: 3,
    }


def test_deep_bfs_resumes_only_on_same_graph(spark, tmp_path):
    chain = [f"{n} {n + 1}" for n in range(37)]
    output_path = str(tmp_path / "distances")

    def run_bfs(filename, lines):
        return jobs.bfs_distances(
            spark, write_lines(tmp_path / filename, lines), output_path, 0, 50
        )

    with stop_before_commit("/0000000036-"), pytest.raises(SimulatedJobFailure):
        run_bfs("chain", chain)
    with pytest.raises(ValueError, match="another search"):
        run_bfs("other", ["0 2", *chain[1:]])
    assert sorted(collect_tuples(run_bfs("reordered", chain[::-1]))) == [
        (n, n) for n in range(38)
    ]


def test_edges_are_parsed_and_shuffled_once(spark, diamond):
    plan = get_final_plan(PartitionedEdges(read_edges(spark, diamond))._edges)
    assert plan.count("Exchange") == 1 and "RLIKE" not in plan


def test_hub_edges_are_spread_across_partitions(spark):
    edges_df = spark.range(120_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id + 1 AS dst"
    )
    hub_df = create_df(spark, [(0,)], "node_id bigint")
    with PartitionedEdges(edges_df, slice_size=1000) as partitioned_edges:
        partition_sizes = dict(
            collect_tuples(
                partitioned_edges.send(hub_df).groupBy(spark_partition_id()).count()
            )
        )
    assert sum(partition_sizes.values()) == 40_000
    assert max(partition_sizes.values()) < 30_000


@pytest.mark.parametrize("edge_count", [10, 100_000])
def test_send_shuffles_nodes_but_not_edges(spark, edge_count):
    edges_df = spark.range(edge_count).selectExpr("id AS src", "id + 1 AS dst")
    nodes_df = spark.range(5).toDF("node_id")
    cluster_like_conf = {
        "spark.sql.shuffle.partitions": 50,
        "spark.sql.maxSinglePartitionBytes": 1,
    }
    with settings(spark, cluster_like_conf), PartitionedEdges(
        edges_df
    ) as partitioned_edges:
        plan = get_final_plan(partitioned_edges.send(nodes_df))
    assert "Exchange" not in plan.split("InMemoryTableScan")[0]


def test_bfs_recovers_from_loss_of_all_cached_blocks(spark):
    with PartitionedEdges(
        create_edges_df(spark, [(1, 2), (2, 3)])
    ) as partitioned_edges:
        cached_rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs().keys())
        assert cached_rdd_ids
        for rdd_id in cached_rdd_ids:
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        assert sorted(
            collect_tuples(search.breadth_first_search(partitioned_edges, 1))
        ) == [(1, 0, 0), (2, 1, 1), (3, 2, 1)]


def test_splitting_hub_edges_does_not_change_bfs_result(spark):
    rng = random.Random(2)
    edges = [
        (rng.choice([0, 1, rng.randrange(40)]), rng.randrange(40)) for _ in range(120)
    ]

    def collect_paths(**options):
        with PartitionedEdges(
            create_edges_df(spark, edges), **options
        ) as partitioned_edges:
            return sorted(
                collect_tuples(
                    search.breadth_first_search(partitioned_edges, 0, with_paths=True)
                )
            )

    assert collect_paths(slice_size=3) == collect_paths()


@pytest.mark.parametrize("chunk_size", [1, 10_000])
def test_connected_components_of_long_chains_and_star(spark, chunk_size):
    ids = random.Random(3).sample(range(10**12), 1500)
    chain = ids[:1000]
    other_chain = ids[1000:1100]
    star = ids[1100:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(other_chain[1:], other_chain),
        (7, 7),
        (8, None),
    ]
    edges_df = create_edges_df(spark, edges + [(leaf, star[0]) for leaf in star])
    expected = [
        (node, min(component), len(component))
        for component in (chain, other_chain, star, [7], [8])
        for node in component
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": chunk_size}):
        components_df = connected_components(edges_df, chunk_size)
    assert sorted(collect_tuples(components_df)) == sorted(expected)


@pytest.mark.parametrize(
    "edges",
    [
        [(0, 1), (0, 1), (0, 2), (1, 1), (1, 3), (2, 0), (4, None)],
        [(0, 1), (1, 2), (2, 0), (2, 1), (3, 0), (4, 4)],
    ],
    ids=["dead ends", "no dead ends"],
)
def test_pagerank_equals_dense_power_iteration(spark, edges):
    adjacency = np.zeros((5, 5))
    for (src, dst), count in Counter(
        edge for edge in edges if edge[1] is not None
    ).items():
        adjacency[src, dst] = count
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(5, 0.2)
    for _ in range(3):
        scores = 0.3 / 5 + 0.7 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = dict(
        collect_tuples(
            pagerank(create_edges_df(spark, edges), iterations=3, damping=0.7)
        )
    )
    assert actual == pytest.approx(dict(enumerate(scores)), rel=1e-12)
