"""Column expressions for the time texts the feeds deliver.

All of them stay inside Spark's generated code: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A lap or stop duration: "m:ss.SSS" or "s.SSS" (one or more digits of
# minutes and seconds, seconds below 60, exactly three decimals).
DURATION_PATTERN = r"^(?:(\d+):)?(\d+)\.(\d{3})\z"

# A race start time of day: "HH:mm:ss".
START_TIME_PATTERN = r"^\d{2}:\d{2}:\d{2}\z"


def duration_ms(text: Column) -> Column:
    """Milliseconds of a duration text, or null when it does not parse."""
    matched = text.rlike(DURATION_PATTERN)
    minutes = F.regexp_extract(text, DURATION_PATTERN, 1)
    seconds = F.regexp_extract(text, DURATION_PATTERN, 2)
    millis = F.regexp_extract(text, DURATION_PATTERN, 3)
    minutes_val = F.coalesce(F.when(minutes == "", F.lit(0).cast("bigint")),
                             minutes.try_cast("bigint"))
    seconds_val = seconds.try_cast("bigint")
    value = minutes_val * 60000 + seconds_val * 1000 + millis.try_cast("bigint")
    return F.when(matched & (seconds_val < 60), value)


def start_timestamp_utc(day: Column, time_of_day: Column) -> Column:
    """The instant a race starts: its date and ``HH:mm:ss`` start read in UTC.

    Null when the time is null, the ``\\N`` placeholder or not of that form
    (such as ``14:00``); never an error. The result does not depend on the
    session time zone.
    """
    text = F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("T"), time_of_day, F.lit("Z"))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return F.when(time_of_day.rlike(START_TIME_PATTERN), parsed)


def midnight_utc(day: Column) -> Column:
    """The instant 00:00 UTC of a date, independent of the session zone."""
    return start_timestamp_utc(day, F.lit("00:00:00"))


def delivery_instant(file_date: Column) -> Column:
    """The instant 00:00 UTC of a ``yyyy-MM-dd`` delivery date text."""
    return midnight_utc(F.to_date(file_date, "yyyy-MM-dd"))
