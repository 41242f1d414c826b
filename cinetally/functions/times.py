"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    substring,
    trunc,
    unix_seconds,
    when,
)

_SECONDS_PER_DAY = 86_400
_LOG_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def truncate_to_utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(moment), "month")


def parse_log_hour(line: Column) -> Column:
    """Parse a leading ``yyyy-MM-dd HH:mm:ss`` UTC timestamp and truncate it to the hour.

    Returns null if the line does not start with a valid timestamp.
    """
    hour_text = concat(substring(line, 1, len("yyyy-MM-dd HH")), lit(":00:00Z"))
    return when(line.rlike(_LOG_TIMESTAMP_PATTERN), hour_text.try_cast("timestamp_ltz"))
