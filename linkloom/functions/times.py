"""Timestamp expressions that do not depend on the session's time zone or locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    regexp_like,
    split,
    transform,
    try_make_timestamp_ntz,
    when,
)

# English month abbreviations, in calendar order.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
_FEED_TIME_PATTERN = rf"\A(?:{'|'.join(_MONTHS)}) \d\d?, \d{{4}} (?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"


def parse_feed_time(text: Column | str) -> Column:
    """Read ``Mar 7, 2024 4:05:09 PM``; other forms and impossible dates give null."""

    def build_timestamp(parts: Column) -> Column:
        month = array_position(lit(list(_MONTHS)), parts[0]).cast("int")
        day, year, hour, minute, second = (parts[i].cast("int") for i in range(1, 6))
        hour_of_day = hour % 12 + when(parts[6] == "PM", 12).otherwise(0)
        return try_make_timestamp_ntz(year, month, day, hour_of_day, minute, second)

    timestamp = transform(array(split(text, "[ ,:]+")), build_timestamp)[0]
    return when(regexp_like(text, lit(_FEED_TIME_PATTERN)), timestamp)


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds between two ``TIMESTAMP_NTZ`` columns, truncated toward zero."""
    return (col(end) - col(start)).cast("bigint")
