"""Item-to-item similarity queries based on co-ratings (one user's ratings of two movies)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import similarity as jobs
from cinetally.operators.ratings import filter_by_min_rating, with_titles
from cinetally.operators.similarity import (
    anchored,
    approximate,
    matrix,
    neighbours,
    rules,
)
from cinetally.plans import common_sql
from cinetally.plans.common_sql import CATALOG, GOOD_RATINGS, VALID_RATINGS
from cinetally.plans.inputs import (
    FEATURED_ARCHIVE_ITEM_ID,
    FEATURED_ITEM_ID,
    read_site_catalog,
    get_site_paths,
    read_site_ratings,
)
from cinetally.sources.tables import table_path
from cinetally.storage.scratch import new_scratch_path

_SCORE = "coalesce(sum(x * y) / nullif(sqrt(sum(x * x)) * sqrt(sum(y * y)), 0), 0)"
_SHARE_A_GENRE = f"""list_has_any((SELECT genres FROM {CATALOG} WHERE item_id = item_a),
                                  (SELECT genres FROM {CATALOG} WHERE item_id = item_b))"""


def _co_ratings_sql(ratings: str, condition: str = "item_a < item_b") -> str:
    return f"""(
    SELECT user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS x, b.rating AS y
    FROM {ratings} a JOIN {ratings} b USING (user_id) WHERE {condition})"""


def _similarity_matrix_sql(ratings: str, condition: str = "item_a < item_b") -> str:
    return f"""(
    SELECT item_a, item_b, {_SCORE} AS score, count(*) AS support
    FROM {_co_ratings_sql(ratings, condition)} GROUP BY item_a, item_b)"""


def _similar_items_sql(
    ratings: str, anchor_id: int | None = None, min_support: int = 50
) -> str:
    condition = "item_a <> item_b" + (
        "" if anchor_id is None else f" AND item_a = {anchor_id}"
    )
    return f"""(
    SELECT * FROM {_similarity_matrix_sql(ratings, condition)}
    WHERE round(score, 12) > 0.97 AND support > {min_support})"""


def _lists(
    similar_pairs_sql: str, k: int = 10, catalog: str = CATALOG, condition: str = "true"
) -> str:
    return f"""
    SELECT item_a AS item_id,
           row_number() OVER (PARTITION BY item_a ORDER BY round(score, 12) DESC, support DESC,
                                                           item_b)::INTEGER AS rank,
           item_b AS similar_id, title AS similar_title, score, support
    FROM {similar_pairs_sql} LEFT JOIN {catalog} titles ON titles.item_id = item_b
    WHERE {condition} QUALIFY rank <= {k}"""


def _neighbour_list_sql(ranked_neighbours_sql: str) -> str:
    return f"""
    SELECT rank, similar_id AS item_id, similar_title AS title, score, support FROM ({ranked_neighbours_sql})"""


def filter_similar_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the movies whose similarity to movie 50 exceeds the score and support thresholds."""
    return anchored.find_similar_items(
        read_site_ratings(spark, sf_dir), FEATURED_ITEM_ID
    )


FILTER_SIMILAR_PAIRS_SQL = f"""
SELECT item_b AS item_id, score, support FROM {_similar_items_sql(VALID_RATINGS, FEATURED_ITEM_ID)}"""


def similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten movies most similar to movie 50."""
    report_path = new_scratch_path(spark, "report")
    return jobs.similar_items(
        spark, *get_site_paths(sf_dir), FEATURED_ITEM_ID, report=report_path
    )


SIMILAR_ITEMS_SQL = _neighbour_list_sql(
    _lists(_similar_items_sql(VALID_RATINGS, FEATURED_ITEM_ID))
)


def similar_items_large(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fifty movies most similar to archive movie 260, computed from the raw archive files."""
    ratings_path = table_path(sf_dir, "archive_rating_lines")
    catalog_path = table_path(sf_dir, "archive_movie_lines")
    report_path = new_scratch_path(spark, "report")
    return jobs.similar_items_large(
        spark, ratings_path, catalog_path, FEATURED_ARCHIVE_ITEM_ID, report=report_path
    )


SIMILAR_ITEMS_LARGE_SQL = _neighbour_list_sql(
    _lists(
        _similar_items_sql(
            common_sql.ARCHIVE_RATINGS, FEATURED_ARCHIVE_ITEM_ID, min_support=1000
        ),
        k=50,
        catalog=common_sql.ARCHIVE_CATALOG,
    )
)


def genre_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every movie co-rated with movie 50 and flag whether the two share a genre."""
    scored_items = anchored.score_co_rated_items(
        read_site_ratings(spark, sf_dir), FEATURED_ITEM_ID
    )
    return anchored.with_genre_overlap(
        scored_items, read_site_catalog(spark, sf_dir), FEATURED_ITEM_ID
    )


GENRE_OVERLAP_SQL = f"""
SELECT item_b AS item_id, score, support, coalesce({_SHARE_A_GENRE}, false) AS shares_genre
FROM {_similarity_matrix_sql(VALID_RATINGS, f"item_a = {FEATURED_ITEM_ID} AND item_b <> item_a")}"""


def similar_items_same_genre(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten movies most similar to movie 50 that share a genre with it, using ratings >= 3."""
    report_path = new_scratch_path(spark, "report")
    return jobs.similar_items_same_genre(
        spark, *get_site_paths(sf_dir), FEATURED_ITEM_ID, report=report_path
    )


SIMILAR_ITEMS_SAME_GENRE_SQL = _neighbour_list_sql(
    _lists(_similar_items_sql(GOOD_RATINGS, FEATURED_ITEM_ID), condition=_SHARE_A_GENRE)
)


def co_rating_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count co-ratings by movie pair and combination of rating values."""
    return matrix.co_rating_counts(read_site_ratings(spark, sf_dir))


CO_RATING_PAIRS_SQL = f"""
SELECT item_a, item_b, x AS rating_a, y AS rating_b, count(*) AS pair_count
FROM {_co_ratings_sql(VALID_RATINGS)} GROUP BY ALL"""


def co_rating_pair_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the co-rating pairs each user contributes, to identify data skew."""
    return matrix.count_pairs_per_user(read_site_ratings(spark, sf_dir))


CO_RATING_PAIR_LOAD_SQL = f"""
SELECT user_id, rating_count, item_count, coalesce(pairs, 0) AS pair_count,
       pair_count / sum(pairs) OVER () AS pair_share
FROM (SELECT user_id, count(*) AS rating_count, count(DISTINCT item_id) AS item_count
      FROM {VALID_RATINGS} GROUP BY user_id)
LEFT JOIN (SELECT user_id, count(*) AS pairs FROM {_co_ratings_sql(VALID_RATINGS)} GROUP BY user_id)
USING (user_id)"""


def item_cosine_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the full item-to-item cosine similarity matrix."""
    return matrix.compute_cosine_matrix(read_site_ratings(spark, sf_dir))


ITEM_COSINE_SIMILARITY_SQL = f"SELECT * FROM {_similarity_matrix_sql(VALID_RATINGS)}"


def sink_sorted_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the similarity matrix as sorted text files and read it back."""
    return jobs.export_matrix(
        spark, table_path(sf_dir, "ratings"), new_scratch_path(spark, "matrix")
    )


SINK_SORTED_TEXT_SQL = f"""
SELECT row_number() OVER (ORDER BY item_a, item_b) AS sort_no, * FROM {_similarity_matrix_sql(VALID_RATINGS)}"""


def item_rating_value_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the Jaccard similarity of the rating values given by each movie pair's common raters."""
    return matrix.value_jaccard_matrix(read_site_ratings(spark, sf_dir))


ITEM_RATING_VALUE_JACCARD_SQL = f"""
SELECT item_a, item_b, len(list_intersect(xs, ys)) / len(list_distinct(xs || ys)) AS score, support
FROM (SELECT item_a, item_b, list_distinct(list(x)) AS xs, list_distinct(list(y)) AS ys,
             count(*) AS support
      FROM {_co_ratings_sql(VALID_RATINGS)} GROUP BY ALL)"""


def similarity_measures_compared(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare cosine, Pearson and rater-set Jaccard similarity for movie pairs with support above 50."""
    return matrix.compare_measures(read_site_ratings(spark, sf_dir), min_support=50)


SIMILARITY_MEASURES_COMPARED_SQL = f"""
WITH audiences AS (SELECT item_id, count(DISTINCT user_id) AS n FROM {VALID_RATINGS} GROUP BY item_id)
SELECT item_a, item_b, count(*) AS support, {_SCORE} AS score,
       if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 9), NULL) AS correlation,
       count(DISTINCT user_id) / (a.n + b.n - count(DISTINCT user_id)) AS audience_overlap
FROM {_co_ratings_sql(VALID_RATINGS)}
JOIN audiences a ON a.item_id = item_a JOIN audiences b ON b.item_id = item_b
GROUP BY item_a, item_b, a.n, b.n HAVING support > 50"""


def similarity_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the pairs and distinct movies that pass each combination of score and support thresholds."""
    return matrix.sweep_thresholds(read_site_ratings(spark, sf_dir))


SIMILARITY_THRESHOLD_SWEEP_SQL = f"""
WITH grid AS (
    SELECT min_score::DECIMAL(3, 2) AS min_score, unnest([10, 50, 100, 1000]) AS min_support
    FROM (VALUES (0.90), (0.95), (0.97), (0.99)) AS scores(min_score)),
ends AS (SELECT unnest([item_a, item_b]) AS item, score, support FROM {_similarity_matrix_sql(VALID_RATINGS)})
SELECT min_score, min_support, count(item) // 2 AS pair_count, count(DISTINCT item) AS item_count
FROM grid LEFT JOIN ends ON round(score, 12) > min_score AND support > min_support GROUP BY ALL"""


def similar_items_for_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each movie's ten nearest neighbours to a lookup table."""
    return jobs.write_neighbour_lists(
        spark, *get_site_paths(sf_dir), new_scratch_path(spark, "neighbours")
    )


SIMILAR_ITEMS_FOR_ALL_SQL = _lists(_similar_items_sql(VALID_RATINGS))


def similar_items_same_genre_for_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours that share a genre with it, using ratings >= 3."""
    catalog = read_site_catalog(spark, sf_dir)
    pairs = matrix.similar_pairs(filter_by_min_rating(read_site_ratings(spark, sf_dir)))
    neighbour_lists = neighbours.build_neighbour_lists(
        neighbours.filter_shared_genre(pairs, catalog)
    )
    return with_titles(neighbour_lists, catalog, "similar_id", "similar_title")


SIMILAR_ITEMS_SAME_GENRE_FOR_ALL_SQL = _lists(
    _similar_items_sql(GOOD_RATINGS), condition=_SHARE_A_GENRE
)


def neighbour_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unrated movies per user from the nearest neighbours of the movies they liked."""
    ratings = read_site_ratings(spark, sf_dir)
    return neighbours.recommend(
        ratings, neighbours.build_neighbour_lists(matrix.similar_pairs(ratings))
    )


NEIGHBOUR_RECOMMENDATIONS_SQL = f"""
WITH weights AS (
    SELECT user_id, similar_id AS item_id, sum(score) AS weight
    FROM {GOOD_RATINGS} JOIN ({SIMILAR_ITEMS_FOR_ALL_SQL}) USING (item_id) GROUP BY user_id, similar_id)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id
                          ORDER BY round(weight, 6) DESC, item_id)::INTEGER AS rank,
       item_id, weight
FROM weights ANTI JOIN {VALID_RATINGS} USING (user_id, item_id) QUALIFY rank <= 10"""


def similar_item_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster movies by the connected components of the thresholded similarity graph."""
    return neighbours.find_clusters(
        matrix.similar_pairs(read_site_ratings(spark, sf_dir))
    )


SIMILAR_ITEM_CLUSTERS_SQL = f"""
SELECT node_id AS item_id, component_id AS cluster_id, component_size AS cluster_size
FROM ({common_sql.connected_components_sql(f"SELECT item_a AS src, item_b AS dst FROM {_similar_items_sql(VALID_RATINGS)}")})"""


def similarity_incremental_update(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update a stored matrix with the new ratings and return pairs with support above 50."""
    matrix_path = new_scratch_path(spark, "stored-matrix")
    jobs.create_matrix(spark, table_path(sf_dir, "ratings"), matrix_path)
    return jobs.update_matrix(
        spark, table_path(sf_dir, "rating_lines"), matrix_path, min_support=50
    )


SIMILARITY_INCREMENTAL_UPDATE_SQL = f"""
SELECT item_a, item_b, now.score, now.support, coalesce(earlier.support, 0) AS previous_support
FROM {_similarity_matrix_sql(f"(FROM {VALID_RATINGS} UNION ALL BY NAME FROM {common_sql.NEW_RATINGS})")} now
LEFT JOIN {_similarity_matrix_sql(VALID_RATINGS)} earlier USING (item_a, item_b) WHERE now.support > 50"""


def liked_together_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mine association rules, with confidence and lift, from frequent itemsets of liked movies."""
    return rules.mine_association_rules(read_site_ratings(spark, sf_dir))


LIKED_TOGETHER_RULES_SQL = f"""
WITH RECURSIVE likes AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM {GOOD_RATINGS}),
size AS MATERIALIZED (SELECT count(DISTINCT user_id) AS n FROM likes),
fandom(user_id, items) AS (
    SELECT DISTINCT user_id, []::BIGINT[] FROM likes
    UNION ALL
    SELECT user_id, list_append(items, item_id) FROM fandom JOIN likes USING (user_id), size
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(11, n / 200)),
sets AS MATERIALIZED (SELECT items, count(*) AS fans FROM fandom GROUP BY items)
SELECT array_to_string(rest.items, ',') AS liked_ids, item_id, whole.fans AS fan_count,
       whole.fans / rest.fans AS confidence, confidence / (single.fans / n) AS lift
FROM (SELECT *, unnest(items) AS item_id FROM sets WHERE len(items) > 1) whole
JOIN sets rest ON rest.items = [x FOR x IN whole.items IF x <> item_id]
JOIN sets single ON single.items = [item_id], size
WHERE confidence >= 0.5"""


def approx_similar_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate highly similar movie pairs from a weighted sample of co-ratings."""
    return approximate.estimate_similar_pairs(read_site_ratings(spark, sf_dir))


def approx_audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use hashing to find movie pairs with highly overlapping rater sets, such as sequels."""
    return approximate.estimate_audience_overlap(read_site_ratings(spark, sf_dir))
