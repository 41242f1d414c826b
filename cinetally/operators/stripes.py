"""Pairwise aggregation within groups, without shuffling the pairs.

When the same two members co-occur in many groups, partitioning by group makes partial aggregation
ineffective: a task sees most of its pairs only once and emits nearly as many partial sums as pairs.
This module partitions by member instead. Members are hashed into buckets called stripes, each group
is collected into an array sorted by stripe, and each stripe receives the slice that starts at its
first member. A stripe pairs its members with all later ones, so it sees every occurrence of its
pairs. The pairs of a large group are distributed across all stripes.

A row is replicated at most once per stripe, and the stripe count is bounded by the number of
distinct members. Each group is collected into one row, so it should not repeat a member many times.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    count,
    count_if,
    explode_outer,
    sort_array,
    struct,
)

from cinetally.operators.partitioning import compute_task_count

_LEAST_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 500_000
_LEAST_PAIRS_PER_TASK = 50_000
_MOST_PAIRS_PER_TASK = 500_000_000

# The target number of aggregation keys that a stripe holds in memory.
_SUMS_PER_STRIPE = 1_500_000

_HASH_RANGE = 2**32

_WHOLE_TYPES = {"tinyint": 2**7 - 1, "smallint": 2**15 - 1, "int": 2**31 - 1}


def aggregate_pairs(
    df: DataFrame,
    group_col: str,
    member: str,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    lead: str | None = None,
    task_size: int = _MOST_PAIRS_PER_TASK,
    usual: Mapping[str, str] | None = None,
    measured: Observation | None = None,
) -> DataFrame:
    """Compute ``aggregates`` per pair of distinct members that share a group, and ``by`` values.

    The aggregates reference the columns of both rows, suffixed ``_a`` and ``_b``, with the smaller
    member on side ``a``. If ``lead`` names a boolean column, only pairs where it is true for at
    least one row are included. A stripe with more than ``task_size`` pairs is sharded by group
    across tasks, and the partial aggregates are merged. ``df`` is scanned several times, so it
    should be a stored table or a checkpoint. Without ``by`` and ``lead``, one scan is enough if
    :func:`measure` populated the ``measured`` observation while ``df`` was written.

    ``usual`` maps non-null columns to their default (most common) value, as SQL over the other
    ``{columns}`` that have no default. Only values that differ from the default are shuffled.
    """
    spark, df, usual = (
        df.sparkSession,
        df.dropna(subset=[group_col, member]),
        usual or {},
    )
    types = {name: dtype for name, dtype in df.dtypes if name not in (group_col, lead)}
    if measured:
        profile = measured.get
        row_count = profile["row_count"]
        pair_count = profile["pair_count"]
    else:
        profile = df.select(*_profile_aggregates(member, by, types)).first().asDict()
        row_count, pair_count = _load(df, group_col, lead)
    narrow_types = {
        name: _get_narrowest_type(name, dtype, profile) for name, dtype in types.items()
    }
    num_stripes = max(
        compute_task_count(
            spark, pair_count, _LEAST_PAIRS_PER_TASK, max(pair_count, 1)
        ),
        math.ceil(min(pair_count, profile["sum_count"]) / _SUMS_PER_STRIPE),
    )
    num_shards = max(math.ceil(pair_count / num_stripes / task_size), 1)

    # Non-lead rows sort after the last stripe, so they are only ever paired with lead rows.
    stripe_expr = f"if({lead or 'true'}, {_stripe_id_expr(member, num_stripes, lead)}, {num_stripes}) AS stripe"
    encoded = df.selectExpr(
        group_col, *([lead] if lead else []), *_encode_columns(narrow_types, usual)
    )
    num_partitions = compute_task_count(
        spark, row_count, _LEAST_ROWS_PER_TASK, _MOST_ROWS_PER_TASK
    )
    striped = encoded.repartition(num_partitions, group_col).selectExpr(
        "*", stripe_expr
    )
    stripe_arrays = _collect_stripe_arrays(striped, group_col, list(types), num_stripes)
    partition_expr = (
        f"int(stripe * {num_shards} + pmod(xxhash64({group_col}), {num_shards}))"
        if num_shards > 1
        else "stripe"
    )
    pairs = _pairs(
        stripe_arrays.repartitionById(num_stripes * num_shards, F.expr(partition_expr)),
        member,
        types,
        usual,
    )

    keys = [f"{name}_{side}" for name in (member, *by) for side in "ab"]
    # Grouping by stripe avoids a shuffle. With a lead, a pair can come from either member's stripe.
    return (
        pairs.groupBy(*keys, *([] if lead else ["stripe"]))
        .agg(*aggregates)
        .drop("stripe")
    )


def measure(
    dfs: Sequence[DataFrame], group_col: str, member: str, measured: Observation
) -> DataFrame:
    """Union ``dfs``; writing the result populates ``measured`` for :func:`aggregate_pairs`.

    A group must not span inputs. An input already partitioned by group is not shuffled again.
    """
    partner_count = count("*").over(Window.partitionBy(group_col)) - 1
    combined = reduce(
        DataFrame.union, (df.withColumn("_partners", partner_count) for df in dfs)
    )
    types = {name: dtype for name, dtype in dfs[0].dtypes if name != group_col}
    row_count = count("*").alias("row_count")
    pair_count = F.expr("coalesce(sum(_partners), 0) div 2 AS pair_count")
    profile_aggs = _profile_aggregates(member, (), types)
    return combined.observe(measured, row_count, pair_count, *profile_aggs).drop(
        "_partners"
    )


def _stripe_id_expr(member: str, num_stripes: int, lead: str | None) -> str:
    """Build SQL that hashes a member to a stripe, balancing aggregation keys across stripes.

    Later stripes have fewer partners, so they are assigned more members. With ``lead``, members are
    distributed uniformly, because every stripe is paired with the non-lead rows.
    """
    normalized_hash = f"pmod(xxhash64({member}), {_HASH_RANGE}) / {_HASH_RANGE}"
    return f"{num_stripes - 1} - int({num_stripes} * pow({normalized_hash}, {1 if lead else 2}))"


def _load(df: DataFrame, group_col: str, lead: str | None) -> tuple[int, int]:
    """Return the number of rows and the number of within-group pairs they form."""
    lead_count = count_if(lead) if lead else count("*")
    group_sizes = df.groupBy(group_col).agg(
        count("*").alias("size"), lead_count.alias("leads")
    )
    totals = group_sizes.selectExpr(
        "sum(size)", "sum(leads * (size - (leads + 1) / 2))"
    ).first()
    return totals[0] or 0, int(totals[1] or 0)


def _profile_aggregates(
    member: str, by: Sequence[str], types: dict[str, str]
) -> list[Column]:
    """Build aggregates for the estimated key cardinality and for :func:`_get_narrowest_type`."""
    member_count = f"approx_count_distinct({member})"
    variant_count = f"approx_count_distinct(xxhash64({', '.join([member, *by])}))"
    # Most member pairs are too rare to occur with every combination of their ``by`` values.
    combinations = (
        f"double({member_count}) * {variant_count}" if by else f"pow({member_count}, 2)"
    )
    agg_exprs = [f"{combinations} / 2 AS sum_count"]
    for name, dtype in types.items():
        if dtype in ("bigint", "double"):
            # Treat fractional values as infinite, so that no integer type is chosen for them.
            magnitude = f"if({name} = rint({name}), abs(double({name})), double('inf'))"
            agg_exprs.append(f"max({magnitude}) AS largest_{name}")
        if dtype == "double":
            agg_exprs.append(f"every({name} = float({name})) AS is_float_{name}")
    return [F.expr(expr) for expr in agg_exprs]


def _get_narrowest_type(name: str, kind: str, profile: Mapping[str, Any]) -> str:
    """Return the narrowest data type to which a column can be cast without loss."""
    max_magnitude = profile.get(f"largest_{name}")
    for int_type, max_value in _WHOLE_TYPES.items():
        if max_magnitude is not None and max_magnitude <= max_value:
            return int_type
    return "float" if profile.get(f"is_float_{name}") else kind


def _encode_columns(types: dict[str, str], usual: Mapping[str, str]) -> list[str]:
    """Build SQL that downcasts columns to ``types`` and replaces default values with null."""
    column_refs = {name: name for name in types}
    nullif_exprs = {
        name: f"nullif({name}, {default.format(**column_refs)})"
        for name, default in usual.items()
    }
    return [
        f"CAST({nullif_exprs.get(name, name)} AS {dtype}) AS {name}"
        for name, dtype in types.items()
    ]


def _decode_columns(
    side: str, types: dict[str, str], usual: Mapping[str, str]
) -> list[str]:
    """Build SQL that restores the original columns from the array index in column ``side``."""
    element_exprs = {
        name: f"CAST({name}[{side}] AS {dtype})" for name, dtype in types.items()
    }
    return [
        f"coalesce({expr}, {usual.get(name, 'NULL').format(**element_exprs)}) AS {name}_{side}"
        for name, expr in element_exprs.items()
    ]


def _collect_stripe_arrays(
    df: DataFrame, group_col: str, value_cols: list[str], num_stripes: int
) -> DataFrame:
    """Collect each column into an array per group and stripe, starting with its ``own`` rows.

    A column that is null throughout a group yields null instead of an array.
    """
    group_arrays = (
        df.groupBy(group_col)
        .agg(sort_array(collect_list(struct("stripe", *value_cols))).alias("listed"))
        .selectExpr(
            group_col,
            "size(listed) AS size",
            "listed.stripe AS rising",
            "reverse(listed.stripe) AS falling",
            *(
                f"if(array_max(listed.{name}) IS NULL, NULL, listed.{name}) AS {name}"
                for name in value_cols
            ),
        )
    )
    return (
        group_arrays.withColumn("stripe", explode_outer(array_distinct("rising")))
        .withColumn("first", F.expr("int(array_position(rising, stripe))"))
        .filter(f"stripe < {num_stripes} AND first < size")
        .selectExpr(
            group_col,
            "stripe",
            "int(size + 2 - first - array_position(falling, stripe)) AS own",
            *(f"slice({name}, first, size) AS {name}" for name in value_cols),
        )
    )


def _pairs(
    tails: DataFrame, member: str, types: dict[str, str], usual: Mapping[str, str]
) -> DataFrame:
    """Pair each of a stripe's own array elements with every later element of a different member."""
    is_ordered = f"{member}[one] < {member}[other]"
    return (
        tails.withColumn(
            "one", F.expr(f"explode(sequence(0, least(own, size({member}) - 1) - 1))")
        )
        .withColumn("other", F.expr(f"explode(sequence(one + 1, size({member}) - 1))"))
        .filter(f"{member}[one] != {member}[other]")
        .selectExpr(
            "*",
            f"if({is_ordered}, one, other) AS a",
            f"if({is_ordered}, other, one) AS b",
        )
        .selectExpr(
            "stripe",
            *_decode_columns("a", types, usual),
            *_decode_columns("b", types, usual),
        )
    )
