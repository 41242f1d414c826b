"""Queries over weather station readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinetally.jobs import summaries as jobs
from cinetally.operators import weather
from cinetally.plans.common_sql import READINGS, fahrenheit_sql
from cinetally.sources.feeds import WEATHER
from cinetally.sources.tables import read_table, table_path
from cinetally.storage.scratch import new_scratch_path

_DATED = f"""(
    SELECT * FROM {READINGS}
    WHERE obs_date IS NOT NULL AND entry_type IN ('TMAX', 'TMIN', 'PRCP'))"""


def _read_weather(spark: SparkSession, sf_dir: str) -> DataFrame:
    return WEATHER.rows(read_table(spark, sf_dir, "weather_lines"))


def filter_entry_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the daily high and precipitation readings."""
    return weather.filter_by_entry_type(
        _read_weather(spark, sf_dir), weather.HIGH, weather.PRECIPITATION
    )


FILTER_ENTRY_TYPE_SQL = f"SELECT * FROM {READINGS} WHERE entry_type IN ('TMAX', 'PRCP')"


def to_fahrenheit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all temperature readings with their values converted to Fahrenheit."""
    return weather.with_fahrenheit(
        weather.filter_by_entry_type(
            _read_weather(spark, sf_dir), *weather.TEMPERATURE_TYPES
        )
    )


TO_FAHRENHEIT_SQL = f"""
SELECT *, {fahrenheit_sql("reading")} AS temp_f
FROM {READINGS} WHERE entry_type IN ('TMAX', 'TMIN', 'TAVG')"""


def max_temperature_by_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's maximum temperature in Fahrenheit, with a formatted report line."""
    return jobs.max_temperature_by_station(spark, table_path(sf_dir, "weather_lines"))


MAX_TEMPERATURE_BY_STATION_SQL = f"""
SELECT station_id, {fahrenheit_sql("max(reading)")} AS max_temp_f,
       printf('%s max temperature: %.2f F', station_id, max_temp_f) AS report_line
FROM {READINGS} WHERE entry_type = 'TMAX' GROUP BY station_id"""


def max_precipitation_by_station(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's maximum precipitation reading."""
    input_path = table_path(sf_dir, "weather_lines")
    report_path = new_scratch_path(spark, "report")
    return jobs.max_precipitation_by_station(spark, input_path, report_path).drop(
        "report_line"
    )


MAX_PRECIPITATION_BY_STATION_SQL = f"""
SELECT station_id, max(reading) AS max_precipitation
FROM {READINGS} WHERE entry_type = 'PRCP' GROUP BY station_id"""


def format_report_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format one report line each for a station's maximum temperature and precipitation."""
    return weather.build_station_report(_read_weather(spark, sf_dir))


FORMAT_REPORT_LINES_SQL = f"""
SELECT station_id, 'TMAX' AS entry_type, report_line FROM ({MAX_TEMPERATURE_BY_STATION_SQL})
UNION ALL
SELECT station_id, 'PRCP', station_id || ' max precipitation: ' || max_precipitation
FROM ({MAX_PRECIPITATION_BY_STATION_SQL})"""


def station_record_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each station's record high, low and precipitation, with the first date of each."""
    return weather.find_record_days(_read_weather(spark, sf_dir))


STATION_RECORD_DAYS_SQL = f"""
SELECT station_id, entry_type, reading AS record_reading, min(obs_date) AS first_date,
       count(DISTINCT obs_date) AS day_count
FROM (SELECT * FROM {_DATED}
      QUALIFY rank() OVER (PARTITION BY station_id, entry_type
                           ORDER BY if(entry_type = 'TMIN', reading, -reading)) = 1)
GROUP BY ALL"""


def station_monthly_climate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate temperature and precipitation by station and month, after applying corrections."""
    return weather.summarize_monthly_climate(_read_weather(spark, sf_dir))


STATION_MONTHLY_CLIMATE_SQL = f"""
SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
       count(DISTINCT obs_date) AS day_count,
       round(avg(reading) FILTER (entry_type = 'TMAX') * 0.18 + 32, 6) AS mean_high_f,
       round(avg(reading) FILTER (entry_type = 'TMIN') * 0.18 + 32, 6) AS mean_low_f,
       (sum(reading) FILTER (entry_type = 'PRCP'))::BIGINT AS precipitation
FROM (SELECT * FROM {_DATED}
      QUALIFY line_no = max(line_no) OVER (PARTITION BY station_id, obs_date, entry_type))
GROUP BY ALL"""


def temperature_spikes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect likely sensor faults: temperatures out of range or over 30 C off the monthly median."""
    return weather.detect_temperature_spikes(
        _read_weather(spark, sf_dir), tolerance=300
    )


TEMPERATURE_SPIKES_SQL = f"""
WITH lines AS MATERIALIZED (FROM {READINGS} WHERE entry_type IN ('TMAX', 'TMIN', 'TAVG')),
days AS (
    FROM lines
    QUALIFY line_no = max(line_no) OVER (PARTITION BY station_id, obs_date, entry_type)
            AND reading BETWEEN -900 AND 600),
compared AS (
    SELECT l.*, CASE WHEN count(d.reading) >= 3 THEN median(d.reading) END AS month_median
    FROM lines l LEFT JOIN days d
    ON d.station_id = l.station_id AND d.entry_type = l.entry_type AND d.obs_date <> l.obs_date
       AND date_trunc('month', d.obs_date) = date_trunc('month', l.obs_date)
    GROUP BY ALL)
SELECT *, CASE WHEN reading NOT BETWEEN -900 AND 600 THEN 'impossible'
               WHEN abs(reading - month_median) > 300 THEN 'outlier' END AS reason
FROM compared WHERE reason IS NOT NULL"""
