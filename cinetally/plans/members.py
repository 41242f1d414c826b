"""Queries over a social network's member files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import summaries as jobs
from cinetally.operators import members
from cinetally.plans.common_sql import (
    AGE_IS_VALID,
    FOURTH_FIELD_IS_INTEGER,
    PEOPLE_FIELDS,
    PERSON_IS_VALID,
)
from cinetally.sources.feeds import PEOPLE
from cinetally.sources.tables import read_table, table_path


def project_typed_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse valid member lines into named, typed columns."""
    return PEOPLE.rows(read_table(spark, sf_dir, "people_lines"))


PROJECT_TYPED_COLUMNS_SQL = f"""
SELECT line_no, f[1]::BIGINT AS id, f[2] AS name, TRY_CAST(f[3] AS INTEGER) AS age,
       f[4]::INTEGER AS num_friends
FROM {PEOPLE_FIELDS} WHERE {PERSON_IS_VALID}"""


def sql_view_age_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select members aged 13 to 19 from the ``people`` view using Spark SQL."""
    return jobs.members_in_age_range(spark, table_path(sf_dir, "people_lines"), 13, 19)


SQL_VIEW_AGE_RANGE_SQL = f"""
SELECT id, name, age, num_friends FROM ({PROJECT_TYPED_COLUMNS_SQL}) WHERE age BETWEEN 13 AND 19"""


def avg_friends_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean friend count per age, truncated to an integer."""
    return jobs.avg_friends_by_age(spark, table_path(sf_dir, "people_lines"))


AVG_FRIENDS_BY_AGE_SQL = f"""
SELECT f[3]::INTEGER AS age, (sum(f[4]::INTEGER) // count(*))::BIGINT AS avg_friends
FROM {PEOPLE_FIELDS} WHERE {AGE_IS_VALID} AND {FOURTH_FIELD_IS_INTEGER} GROUP BY 1"""


def avg_friends_by_name(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean friend count per first name, truncated to an integer."""
    return jobs.avg_friends_by_name(spark, table_path(sf_dir, "people_lines"))


AVG_FRIENDS_BY_NAME_SQL = f"""
SELECT f[2] AS name, (sum(f[4]::INTEGER) // count(*))::BIGINT AS avg_friends
FROM {PEOPLE_FIELDS} WHERE {FOURTH_FIELD_IS_INTEGER} GROUP BY 1"""


def friends_spread_by_age(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact friend-count percentiles per age, which are robust to outliers."""
    lines = read_table(spark, sf_dir, "people_lines")
    return members.summarize_friends_by_age(
        PEOPLE.only("age", "num_friends").rows(lines)
    )


FRIENDS_SPREAD_BY_AGE_SQL = f"""
SELECT age, n AS people_count, counts[1] AS min_friends,
       counts[ceil(n / 2)::BIGINT] AS median_friends,
       counts[ceil(9 * n / 10)::BIGINT] AS p90_friends, counts[n] AS max_friends
FROM (SELECT f[3]::INTEGER AS age, count(*) AS n, list_sort(list(f[4]::INTEGER)) AS counts
      FROM {PEOPLE_FIELDS} WHERE {AGE_IS_VALID} AND {FOURTH_FIELD_IS_INTEGER} GROUP BY 1)"""
