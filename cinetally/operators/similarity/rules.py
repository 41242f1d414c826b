"""Association rules over frequent film itemsets: users who liked these also liked that one."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    sort_array,
)

from cinetally.operators.partitioning import (
    broadcast_if_small,
    join_dimension,
    sized_for_join,
    compute_task_count,
)
from cinetally.operators.ratings import filter_by_min_rating
from cinetally.storage.scratch import Workspace, store

_MIN_LIKES_PER_TASK = 20_000
_MAX_LIKES_PER_TASK = 1_000_000


def mine_association_rules(
    ratings: DataFrame,
    min_support: float = 0.005,
    least_fans: int = 11,
    confidence: float = 0.5,
) -> DataFrame:
    """Return ``liked_ids, item_id, fan_count, confidence, lift`` for frequent itemsets of any size.

    A user likes a film if any of their ratings of it meets the minimum rating. An itemset is
    frequent if all its films are liked by at least ``least_fans`` users and by at least the
    fraction ``min_support`` of users with any like. Each item yields a rule with the remaining
    items as its antecedent, which is kept if it meets the ``confidence`` threshold.
    """
    with Workspace(ratings.sparkSession) as workspace:
        likes = workspace.store(
            filter_by_min_rating(ratings).select("user_id", "item_id").distinct()
        )
        user_count = likes.select("user_id").distinct().count()
        min_count = max(least_fans, math.ceil(user_count * Fraction(str(min_support))))
        itemsets = store(_find_frequent_itemsets(workspace, likes, min_count))

    rules = (
        itemsets.filter("size(items) > 1")
        .withColumn("item_id", explode("items"))
        .withColumn("others", array_remove("items", col("item_id")))
    )
    item_counts = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS item_id", "fans AS item_fans"
    )
    return (
        join_dimension(
            join_dimension(rules, itemsets.toDF("others", "other_fans"), "others"),
            item_counts,
            "item_id",
        )
        .selectExpr(
            "array_join(CAST(others AS array<string>), ',') AS liked_ids",
            "item_id",
            "fans AS fan_count",
            "fans / other_fans AS confidence",
            f"fans / other_fans / (item_fans / {user_count}) AS lift",
        )
        .filter(col("confidence") >= confidence)
    )


def _find_frequent_itemsets(
    workspace: Workspace, likes: DataFrame, min_count: int
) -> DataFrame:
    """Return ``items, fans`` for all frequent itemsets, with one Apriori pass per itemset size.

    Baskets contain only frequent films, which are few, and identical baskets are merged. Each pass
    shuffles only candidate itemset counts, whose number does not grow with the number of users.
    """
    frequent_items = likes.groupBy("item_id").agg(count("*").alias("fans"))
    frequent_items = workspace.store(frequent_items.filter(col("fans") >= min_count))
    like_count = frequent_items.agg(F.sum("fans")).first()[0] or 0
    num_partitions = compute_task_count(
        likes.sparkSession, like_count, _MIN_LIKES_PER_TASK, _MAX_LIKES_PER_TASK
    )
    baskets = workspace.store(
        likes.join(sized_for_join(frequent_items), "item_id", "left_semi")
        .repartition(num_partitions, "user_id")
        .groupBy("user_id")
        .agg(sort_array(collect_list("item_id")).alias("basket"))
        .groupBy("basket")
        .agg(count("*").alias("users"))
    )
    results = [frequent_items.selectExpr("array(item_id) AS items", "fans")]
    levels = []
    while True:
        counts = _count_candidate_itemsets(baskets, levels)
        itemsets, itemset_count = workspace.store_counted(
            counts.filter(col("fans") >= min_count)
        )
        items = itemsets.drop("fans")
        results.append(itemsets.select(array(*items.columns).alias("items"), "fans"))
        # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
        if itemset_count <= len(items.columns):
            return reduce(DataFrame.union, results)
        levels.append(broadcast_if_small(items, itemset_count))


def _count_candidate_itemsets(baskets: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return ``item_0, item_1, ..., fans`` for candidates that extend the last level by one film.

    ``levels`` holds the frequent itemsets of size two, three and so on. Candidates are built from
    each basket in item order and pruned as soon as their prefix is not frequent.
    """
    item_cols = [f"item_{i}" for i in range(len(levels) + 2)]
    candidates = baskets.filter(F.size("basket") >= len(item_cols)).withColumn(
        "place", lit(-1)
    )
    for size, item_col in enumerate(item_cols, 1):
        positions_expr = (
            f"sequence(place + 1, size(basket) - {len(item_cols) - size + 1})"
        )
        candidates = candidates.withColumn("place", explode(expr(positions_expr)))
        candidates = candidates.withColumn(item_col, expr("basket[place]"))
        if 1 < size < len(item_cols):
            candidates = candidates.join(
                levels[size - 2], item_cols[:size], "left_semi"
            )
    return candidates.groupBy(*item_cols).agg(F.sum("users").alias("fans"))
