"""Queries over the character co-appearance graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import graph as jobs
from cinetally.operators.graph import (
    circles,
    components,
    degrees,
    pagerank,
    reach,
    search,
)
from cinetally.operators.graph.routes import PartitionedEdges
from cinetally.plans import common_sql
from cinetally.plans.common_sql import ADJACENCY, EDGES
from cinetally.plans.inputs import SOURCE_CHARACTER_ID, TARGET_CHARACTER_ID
from cinetally.sources.adjacency import parse_adjacency
from cinetally.sources.tables import read_table, table_path
from cinetally.storage.scratch import checkpoint, new_scratch_path

_NODES = f"(SELECT DISTINCT unnest(ids) AS node_id FROM {ADJACENCY})"
_LINKS = f"(FROM {EDGES} UNION SELECT dst, src FROM {EDGES})"
_OUT_DEGREES = (
    f"(SELECT src AS node_id, count(*) AS out_edges FROM {EDGES} GROUP BY src)"
)


def _distances_sql(source_nodes_sql: str) -> str:
    return f"""(
    WITH RECURSIVE edges AS MATERIALIZED {EDGES},
    walks(origin, node_id, hops) AS (
        SELECT node_id, node_id, 0 FROM ({source_nodes_sql})
        UNION
        SELECT origin, dst, hops + 1 FROM walks JOIN edges ON src = node_id WHERE hops < 10)
    SELECT origin, node_id, min(hops) AS distance FROM walks GROUP BY ALL)"""


_FROM_SOURCE = _distances_sql(f"SELECT {SOURCE_CHARACTER_ID}::BIGINT AS node_id")
_ARRIVALS = f"""(
    WITH reached AS {_FROM_SOURCE}
    SELECT dst AS node_id, b.distance, count(*) AS directions, min(src) AS predecessor
    FROM {EDGES} JOIN reached a ON a.node_id = src JOIN reached b ON b.node_id = dst
    WHERE b.distance = a.distance + 1 GROUP BY dst, b.distance)"""


def _edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    return parse_adjacency(read_table(spark, sf_dir, "graph_lines")).rows


def node_degrees(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each character's in-degree, out-degree and neighbour count, including isolated nodes."""
    return degrees.compute_degrees(_edges(spark, sf_dir))


NODE_DEGREES_SQL = f"""
WITH edges AS MATERIALIZED {EDGES},
links AS (FROM edges UNION SELECT dst, src FROM edges)
SELECT node_id, (SELECT count(*) FROM edges WHERE src = node_id) AS out_edges,
       (SELECT count(*) FROM edges WHERE dst = node_id) AS in_edges,
       (SELECT count(*) FROM links WHERE src = node_id AND src <> dst) AS neighbour_count
FROM {_NODES}"""


def one_way_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find edges with no reverse edge, which make search results depend on traversal direction."""
    return degrees.one_way_edges(_edges(spark, sf_dir))


ONE_WAY_EDGES_SQL = f"""
SELECT src, dst, count(*) AS copies
FROM {EDGES} ANTI JOIN (SELECT dst AS src, src AS dst FROM {EDGES}) USING (src, dst) GROUP BY ALL"""


def bfs_expand_frontier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand the depth-1 BFS frontier of character 5306 by one hop, including visited nodes."""
    with PartitionedEdges(_edges(spark, sf_dir)) as edges:
        frontier = search.breadth_first_search(
            edges, SOURCE_CHARACTER_ID, max_depth=1
        ).filter("distance = 1")
        return checkpoint(search.expand_frontier(edges, frontier))


BFS_EXPAND_FRONTIER_SQL = f"""
SELECT dst AS node_id, 2 AS distance, count(*) AS directions FROM {EDGES}
WHERE src IN (SELECT dst FROM {EDGES} WHERE src = {SOURCE_CHARACTER_ID} AND dst <> src) GROUP BY dst"""


def bfs_distances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the BFS distance from character 5306 to every character within ten hops."""
    input_path = table_path(sf_dir, "graph_lines")
    output_path = new_scratch_path(spark, "distances")
    return jobs.bfs_distances(spark, input_path, output_path, SOURCE_CHARACTER_ID)


BFS_DISTANCES_SQL = f"SELECT node_id, distance FROM {_FROM_SOURCE}"


def degrees_of_separation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distance from character 5306 to 14 and the number of shortest-path edges into 14."""
    path = table_path(sf_dir, "graph_lines")
    return jobs.degrees_of_separation(
        spark, path, SOURCE_CHARACTER_ID, TARGET_CHARACTER_ID
    )


DEGREES_OF_SEPARATION_SQL = f"""
SELECT {SOURCE_CHARACTER_ID}::BIGINT AS source_id, {TARGET_CHARACTER_ID}::BIGINT AS target_id,
       min(distance) AS distance, coalesce(min(directions), 0) AS directions
FROM {_ARRIVALS} WHERE node_id = {TARGET_CHARACTER_ID}"""


def bfs_level_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nodes and outgoing edges at each level of a BFS from character 5306."""
    with PartitionedEdges(_edges(spark, sf_dir)) as edges:
        return search.compute_level_profile(edges, SOURCE_CHARACTER_ID)


BFS_LEVEL_PROFILE_SQL = f"""
SELECT distance, count(*) AS node_count, coalesce(sum(out_edges), 0)::BIGINT AS out_edges
FROM {_FROM_SOURCE} LEFT JOIN {_OUT_DEGREES} USING (node_id) GROUP BY distance"""


def separation_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a shortest path from character 5306 to each character within ten hops."""
    with PartitionedEdges(_edges(spark, sf_dir)) as edges:
        return search.breadth_first_search(edges, SOURCE_CHARACTER_ID, with_paths=True)


SEPARATION_PATHS_SQL = f"""
WITH RECURSIVE arrivals AS MATERIALIZED {_ARRIVALS},
paths(node_id, distance, directions, path) AS (
    SELECT {SOURCE_CHARACTER_ID}::BIGINT, 0, 0::BIGINT, [{SOURCE_CHARACTER_ID}::BIGINT]
    UNION ALL
    SELECT a.node_id, a.distance, a.directions, list_append(path, a.node_id)
    FROM paths JOIN arrivals a ON a.predecessor = paths.node_id)
SELECT * FROM paths"""


def hub_closeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute reachable node counts and distance statistics for the top 16 characters by out-degree."""
    with PartitionedEdges(_edges(spark, sf_dir)) as edges:
        return search.compute_hub_closeness(edges, hub_count=16)


HUB_CLOSENESS_SQL = f"""
WITH hubs AS (SELECT * FROM {_OUT_DEGREES} ORDER BY out_edges DESC, node_id LIMIT 16)
SELECT hubs.node_id, out_edges, count(distance) AS reached, avg(distance) AS mean_distance,
       max(distance) AS max_distance
FROM hubs LEFT JOIN {_distances_sql("FROM hubs")} ON origin = hubs.node_id AND distance > 0
GROUP BY ALL"""


def graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the character graph."""
    return components.connected_components(_edges(spark, sf_dir))


GRAPH_COMPONENTS_SQL = common_sql.connected_components_sql(
    f"FROM {EDGES} UNION SELECT dst, src FROM {EDGES} UNION SELECT node_id, node_id FROM {_NODES}"
)


def graph_triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each character's triangle count and local clustering coefficient."""
    return circles.count_triangles(_edges(spark, sf_dir))


GRAPH_TRIANGLES_SQL = f"""
WITH links AS MATERIALIZED (FROM {_LINKS} WHERE src <> dst),
corners AS MATERIALIZED (
    SELECT unnest([a.src, a.dst, b.dst]) AS corner
    FROM links a JOIN links b ON b.src = a.dst JOIN links c ON c.src = a.src AND c.dst = b.dst
    WHERE a.src < a.dst AND b.src < b.dst)
SELECT *, if(neighbour_count < 2, 0,
             triangle_count / (neighbour_count * (neighbour_count - 1) / 2)) AS clustering
FROM (SELECT node_id, (SELECT count(*) FROM links WHERE src = node_id) AS neighbour_count,
             (SELECT count(*) FROM corners WHERE corner = node_id) AS triangle_count
      FROM {_NODES})"""


def graph_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect character communities with ten rounds of label propagation."""
    return circles.detect_communities(_edges(spark, sf_dir), rounds=10)


def _label_propagation_round_sql(iteration: int) -> str:
    return f""",
r{iteration + 1} AS MATERIALIZED (
    SELECT dst AS node_id, community_id FROM voters JOIN r{iteration} ON src = node_id
    GROUP BY dst, community_id
    QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, community_id DESC) = 1)"""


GRAPH_COMMUNITIES_SQL = f"""
WITH r0 AS MATERIALIZED (SELECT node_id, node_id AS community_id FROM {_NODES}),
voters AS MATERIALIZED (FROM {_LINKS} UNION FROM r0)
{"".join(_label_propagation_round_sql(iteration) for iteration in range(10))}
SELECT *, count(*) OVER (PARTITION BY community_id) AS community_size FROM r10"""


def graph_pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each character's PageRank over twenty iterations."""
    return pagerank.pagerank(_edges(spark, sf_dir), iterations=20, damping=0.85)


def _pagerank_step_sql(step: int) -> str:
    return f""",
s{step + 1} AS MATERIALIZED (
    SELECT node_id, out_edges, n,
           0.15 / n + 0.85 * (coalesce(received, 0)
                              + sum(if(out_edges IS NULL, score, 0)) OVER () / n) AS score
    FROM s{step}
    LEFT JOIN (SELECT dst, sum(score / out_edges) AS received
               FROM edges JOIN s{step} ON src = node_id GROUP BY dst) ON dst = node_id)"""


GRAPH_PAGERANK_SQL = f"""
WITH edges AS MATERIALIZED {EDGES},
s0 AS MATERIALIZED (
    SELECT node_id, out_edges, count(*) OVER () AS n, 1 / n AS score
    FROM {_NODES} LEFT JOIN {_OUT_DEGREES} USING (node_id))
{"".join(_pagerank_step_sql(step) for step in range(20))}
SELECT node_id, score FROM s20"""


def approx_separation_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of character pairs within each distance from one to ten hops."""
    return reach.estimate_neighbourhood_function(_edges(spark, sf_dir))
