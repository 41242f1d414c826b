"""Queries over purchase files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import summaries as jobs
from cinetally.operators import purchases
from cinetally.plans import common_sql
from cinetally.sources.feeds import PURCHASES
from cinetally.sources.tables import read_table, table_path


def _read_purchases(spark: SparkSession, sf_dir: str) -> DataFrame:
    return PURCHASES.rows(read_table(spark, sf_dir, "purchase_lines"))


def customer_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank customers by total spend in descending order."""
    return jobs.customer_totals(spark, table_path(sf_dir, "purchase_lines"))


CUSTOMER_TOTALS_SQL = f"""
SELECT row_number() OVER (ORDER BY sum(amount) DESC, customer_id) AS sort_no, customer_id,
       sum(amount)::DECIMAL(28, 2) AS total
FROM {common_sql.PURCHASES} GROUP BY customer_id"""


def customer_spend_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the cumulative share of total spend, with customers ordered by descending spend."""
    return purchases.compute_spend_concentration(_read_purchases(spark, sf_dir))


CUSTOMER_SPEND_CONCENTRATION_SQL = f"""
SELECT *, sum(total) OVER (ORDER BY sort_no) AS running_total,
       running_total / nullif(sum(total) OVER (), 0) AS running_share
FROM ({CUSTOMER_TOTALS_SQL})"""


def approx_spend_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate quantiles of individual purchase amounts and of total spend per customer."""
    return purchases.estimate_spend_quantiles(_read_purchases(spark, sf_dir))
