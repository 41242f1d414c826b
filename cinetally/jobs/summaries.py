"""Jobs that summarize the member, weather, purchase and hotel feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.operators import hotels, members, purchases, weather
from cinetally.sources import sinks
from cinetally.sources.feeds import PEOPLE, PURCHASES, WEATHER, read_feed
from cinetally.sources.lines import read_lines
from cinetally.sources.reviews import select_by_header
from cinetally.storage import files
from cinetally.storage.scratch import checkpoint


def avg_friends_by_age(
    spark: SparkSession, path: str, rejects: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute the average number of friends per age, sorted by age."""
    people_df = read_feed(
        spark, path, PEOPLE.only("age", "num_friends"), rejects, strict
    )
    return members.mean_friends_by(people_df, "age")


def avg_friends_by_name(
    spark: SparkSession, path: str, rejects: str | None = None, strict: bool = False
) -> DataFrame:
    """Compute the average number of friends per first name, sorted by name."""
    people_df = read_feed(
        spark, path, PEOPLE.only("name", "num_friends"), rejects, strict
    )
    return members.mean_friends_by(people_df, "name")


def members_in_age_range(
    spark: SparkSession,
    path: str,
    min_age: int = 13,
    max_age: int = 19,
    view: str = "people",
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Register member files as a SQL view and filter by age range (13 to 19 by default)."""
    people_df = read_feed(spark, path, PEOPLE, rejects, strict)
    return members.select_age_range(people_df, view, min_age, max_age)


def max_temperature_by_station(
    spark: SparkSession,
    path: str,
    report: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report each weather station's maximum temperature in Fahrenheit, sorted by station."""
    readings_df = read_feed(spark, path, WEATHER, rejects, strict)
    return _format_station_maxima(weather.get_max_temperature(readings_df), report)


def max_precipitation_by_station(
    spark: SparkSession,
    path: str,
    report: str | None = None,
    rejects: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Report each weather station's maximum precipitation reading, sorted by station."""
    readings_df = read_feed(spark, path, WEATHER, rejects, strict)
    return _format_station_maxima(weather.get_max_precipitation(readings_df), report)


def _format_station_maxima(maxima_df: DataFrame, report: str | None) -> DataFrame:
    sorted_df = maxima_df.orderBy("station_id")
    if report is not None:
        sorted_df = checkpoint(sorted_df)
        sinks.write_report(sorted_df, report)
    return sorted_df


def customer_totals(
    spark: SparkSession, path: str, rejects: str | None = None, strict: bool = False
) -> DataFrame:
    """List each customer's total spend in descending order."""
    return purchases.rank_customers_by_spend(
        read_feed(spark, path, PURCHASES, rejects, strict)
    )


def count_by_hotel_and_traveler(
    spark: SparkSession, path: str, output: str, single_file: bool = True
) -> DataFrame:
    """Count reviews per hotel and traveler type, and save the counts as CSV with a header."""
    files.require_absent(spark, output)
    headers = ("Hotel name", "Traveler type")
    reviews_df = select_by_header(read_lines(spark, path, full_names=True), *headers)
    counts_df = checkpoint(hotels.count_by_hotel_and_traveler(reviews_df))
    sinks.write_csv(counts_df.toDF(*headers, "count"), output, single_file)
    return counts_df
