"""Summaries of weather readings: ``line_no, station_id, obs_date, entry_type, reading``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    expr,
    isnotnull,
    max_by,
    size,
    sort_array,
    struct,
    trunc,
    when,
)

from cinetally.functions import reports
from cinetally.functions.fields import as_single_row_generator
from cinetally.functions.numbers import fahrenheit
from cinetally.operators.partitioning import join_dimension
from cinetally.storage.scratch import checkpoint

# Entry types. Temperatures are in tenths of a degree Celsius, precipitation in gauge units.
HIGH = "TMAX"
LOW = "TMIN"
MEAN = "TAVG"
PRECIPITATION = "PRCP"
TEMPERATURE_TYPES = (HIGH, LOW, MEAN)

# Slightly beyond the lowest and highest air temperatures ever recorded.
VALID_TEMPERATURE_RANGE = (-900, 600)

_READING_COLUMNS = ("line_no", "station_id", "obs_date", "entry_type", "reading")


def filter_by_entry_type(readings: DataFrame, *entry_types: str) -> DataFrame:
    """Return the readings whose type exactly matches one of ``entry_types``."""
    return readings.filter(col("entry_type").isin(*entry_types))


def _reading_if_type(*entry_types: str) -> Column:
    return when(col("entry_type").isin(*entry_types), col("reading"))


def with_fahrenheit(readings: DataFrame) -> DataFrame:
    """Add ``temp_f``, which is null for readings that are not temperatures."""
    return readings.withColumn(
        "temp_f", fahrenheit(_reading_if_type(*TEMPERATURE_TYPES))
    )


def get_max_temperature(readings: DataFrame) -> DataFrame:
    """Return ``station_id, max_temp_f, report_line`` for each station that reports highs."""
    return (
        filter_by_entry_type(readings, HIGH)
        .groupBy("station_id")
        .agg(fahrenheit(F.max("reading")).alias("max_temp_f"))
        .withColumn("report_line", reports.max_temperature_line())
    )


def get_max_precipitation(readings: DataFrame) -> DataFrame:
    """Return ``station_id, max_precipitation, report_line`` per station with precipitation data."""
    return (
        filter_by_entry_type(readings, PRECIPITATION)
        .groupBy("station_id")
        .agg(F.max("reading").alias("max_precipitation"))
        .withColumn("report_line", reports.max_precipitation_line())
    )


def station_maxima(readings: DataFrame) -> DataFrame:
    """Compute the maximum temperature and precipitation per station in one pass.

    Each maximum is null for a station without readings of that type.
    """
    return (
        filter_by_entry_type(readings, HIGH, PRECIPITATION)
        .groupBy("station_id")
        .agg(
            fahrenheit(F.max(_reading_if_type(HIGH))).alias("max_temp_f"),
            F.max(_reading_if_type(PRECIPITATION)).alias("max_precipitation"),
        )
    )


def build_station_report(readings: DataFrame) -> DataFrame:
    """Format the station maxima as ``station_id, entry_type, report_line``, sorted by station."""
    report_lines = station_maxima(readings).select(
        "station_id",
        when(isnotnull("max_temp_f"), reports.max_temperature_line()).alias(HIGH),
        when(isnotnull("max_precipitation"), reports.max_precipitation_line()).alias(
            PRECIPITATION
        ),
    )
    return (
        report_lines.unpivot(
            "station_id", [HIGH, PRECIPITATION], "entry_type", "report_line"
        )
        .filter("report_line IS NOT NULL")
        .orderBy("station_id", "entry_type")
    )


def _filter_dated_readings(readings: DataFrame) -> DataFrame:
    return filter_by_entry_type(readings, HIGH, LOW, PRECIPITATION).filter(
        "obs_date IS NOT NULL"
    )


def find_record_days(readings: DataFrame) -> DataFrame:
    """Return the most extreme reading per station and type, with its first date and day count."""
    keys = ["station_id", "entry_type"]
    extreme = when(col("entry_type") == LOW, F.min("reading")).otherwise(
        F.max("reading")
    )
    # Reduce to one row per station, type and calendar day, however many lines the station sent.
    daily = (
        _filter_dated_readings(readings)
        .groupBy(*keys, "obs_date")
        .agg(extreme.alias("reading"))
    )
    by_reading = daily.groupBy(*keys, "reading").agg(
        F.min("obs_date").alias("first_date"), count("*").alias("day_count")
    )
    sort_key = when(col("entry_type") == LOW, -col("reading")).otherwise(col("reading"))
    return by_reading.groupBy(*keys).agg(
        extreme.alias("record_reading"),
        max_by("first_date", sort_key).alias("first_date"),
        max_by("day_count", sort_key).alias("day_count"),
    )


def apply_corrections(readings: DataFrame) -> DataFrame:
    """Deduplicate by station, day and type, keeping the reading with the highest ``line_no``."""
    return readings.groupBy("station_id", "obs_date", "entry_type").agg(
        max_by("reading", "line_no").alias("reading")
    )


def detect_temperature_spikes(
    readings: DataFrame, tolerance: int = 300, min_days: int = 3
) -> DataFrame:
    """Return the temperature readings that are likely sensor faults, with their ``month_median``.

    Every reading is checked, including superseded and undated ones, since any of them could be
    reported as a station's extreme. The ``reason`` is ``impossible`` for a value outside
    ``VALID_TEMPERATURE_RANGE``. It is ``outlier`` for a value more than ``tolerance`` tenths of a
    degree from the median of the month's other days. The median uses corrected, in-range readings
    and requires at least ``min_days`` such days.
    """
    is_in_range = col("reading").between(*VALID_TEMPERATURE_RANGE)
    month = trunc("obs_date", "month").alias("month")
    keys = ["station_id", "entry_type"]
    temperatures = checkpoint(
        filter_by_entry_type(readings, *TEMPERATURE_TYPES).select(*_READING_COLUMNS)
    )
    # After corrections a station has at most 31 readings per type and month.
    monthly_readings = (
        apply_corrections(temperatures.filter("obs_date IS NOT NULL"))
        .filter(is_in_range)
        .groupBy(*keys, month)
        .agg(sort_array(collect_list(struct("reading", "obs_date"))).alias("days"))
    )
    other_readings = F.filter("days", lambda day: day.obs_date != col("obs_date"))[
        "reading"
    ]
    median = expr("(others[(size(others) - 1) div 2] + others[size(others) div 2]) / 2")
    is_outlier = F.abs(col("reading") - col("month_median")) > tolerance
    return (
        join_dimension(
            temperatures.select("*", month), monthly_readings, [*keys, "month"]
        )
        .withColumn("others", as_single_row_generator(other_readings))
        .withColumn("month_median", when(size("others") >= min_days, median))
        .withColumn(
            "reason", when(~is_in_range, "impossible").when(is_outlier, "outlier")
        )
        .filter("reason IS NOT NULL")
        .select(*_READING_COLUMNS, "month_median", "reason")
    )


def summarize_monthly_climate(readings: DataFrame) -> DataFrame:
    """Return the day count, mean high, mean low and total precipitation per station and month.

    Corrections are applied before aggregating.
    """

    def mean_fahrenheit(entry_type: str) -> Column:
        return F.round(avg(_reading_if_type(entry_type)) * 0.18 + 32, 6)

    # Count distinct days with a day-of-month bitmask to avoid another shuffle.
    day_count = expr("bigint(bit_count(bit_or(shiftleft(1L, day(obs_date)))))")
    return (
        apply_corrections(_filter_dated_readings(readings))
        .groupBy("station_id", trunc("obs_date", "month").alias("month_start"))
        .agg(
            day_count.alias("day_count"),
            mean_fahrenheit(HIGH).alias("mean_high_f"),
            mean_fahrenheit(LOW).alias("mean_low_f"),
            F.sum(_reading_if_type(PRECIPITATION)).alias("precipitation"),
        )
    )
