"""Aggregations over ``customer_id, amount`` purchases. Sums use decimals, exact to the cent."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    desc,
    lit,
    percentile_approx,
    posexplode,
    try_divide,
    when,
)

from cinetally.operators.partitioning import sized_for_join
from cinetally.operators.ranking import SortOrder, with_row_numbers, with_running_total
from cinetally.storage.scratch import store

_MONEY_TYPE = "decimal(28,2)"


def _order_by_total_desc() -> SortOrder:
    return [desc("total"), "customer_id"]


def totals_by_customer(purchases: DataFrame) -> DataFrame:
    """Return ``customer_id, purchase_count, total``; refunds count as negative purchases."""
    return purchases.groupBy("customer_id").agg(
        count("*").alias("purchase_count"),
        F.sum("amount").cast(_MONEY_TYPE).alias("total"),
    )


def rank_customers_by_spend(purchases: DataFrame) -> DataFrame:
    """Return ``sort_no, customer_id, total``, ordered by descending total spend."""
    return with_row_numbers(
        totals_by_customer(purchases).drop("purchase_count"), _order_by_total_desc()
    )


def compute_spend_concentration(purchases: DataFrame) -> DataFrame:
    """Rank customers by spend, adding ``running_total`` and its ``running_share`` of all spend."""
    totals = totals_by_customer(purchases).drop("purchase_count")
    running_totals = with_running_total(totals, _order_by_total_desc(), "total")
    grand_total = running_totals.agg(F.sum("total").cast("double")).scalar()
    return running_totals.withColumn(
        "running_share", try_divide(col("running_total").cast("double"), grand_total)
    )


def estimate_spend_quantiles(
    purchases: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of purchase amounts and customer totals as ``measure, pct, est_amount``.

    Each estimate is one of the measure's n values, at most ``rank_error * n`` ranks from the exact
    percentile. Estimates come from mergeable quantile sketches, so no global sort is needed.
    """
    amounts = purchases.selectExpr(
        "'purchase' AS measure", f"CAST(amount AS {_MONEY_TYPE}) AS amount"
    )
    values = store(
        amounts.union(totals_by_customer(purchases).selectExpr("'customer'", "total"))
    )
    amount_double = col("amount").cast("double")
    fractions = [pct / 100 for pct in percentiles]
    approx_quantiles = values.groupBy("measure").agg(
        percentile_approx(amount_double, fractions, int(1 / rank_error)).alias(
            "estimates"
        )
    )
    # The sketches store doubles, and very large amounts a few cents apart round to the same double.
    # So each distinct amount that rounds to an estimate gets its own bucket, and the rest are
    # bucketed by the interval between estimates that they fall in.
    buckets = (
        values.join(sized_for_join(approx_quantiles), "measure")
        .groupBy(
            "measure",
            "estimates",
            sum(
                (col("estimates")[i] < amount_double).cast("int")
                for i in range(len(percentiles))
            ),
            when(array_contains("estimates", amount_double), col("amount")),
        )
        .agg(F.min("amount").alias("amount"), count("*").alias("size"))
    )
    measure_window = Window.partitionBy("measure")
    cumulative_share = F.sum("size").over(measure_window.orderBy("amount")) / F.sum(
        "size"
    ).over(measure_window)
    percentile_amount = F.min(when(100 * col("reached") >= col("pct"), col("amount")))
    return (
        buckets.withColumn("reached", cumulative_share)
        .select(
            "measure",
            "amount",
            "reached",
            posexplode("estimates").alias("at", "estimate"),
        )
        .filter(amount_double == col("estimate"))
        .withColumn("pct", lit(list(percentiles))[col("at")])
        .groupBy("measure", "pct")
        .agg(coalesce(percentile_amount, F.max("amount")).alias("est_amount"))
    )
