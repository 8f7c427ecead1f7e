"""UTC calendar periods, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    trunc,
    unix_micros,
    unix_seconds,
)

from tabgauge.functions.columns import TEMPORAL_TYPES, column, has_type

SECONDS_PER_DAY = 86_400


def utc_day(name: str) -> Column:
    """Return the UTC date of a timestamp column."""
    seconds = unix_seconds(column(name).cast("timestamp"))
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_week(name: str) -> Column:
    """Return the start date (Monday) of a timestamp column's UTC week."""
    return trunc(utc_day(name), "week")


def to_ordinal(df: DataFrame, name: str) -> Column:
    """Convert temporal columns to epoch microseconds, preserving order. Others are unchanged."""
    if has_type(df, name, TEMPORAL_TYPES):
        return unix_micros(column(name).cast("timestamp"))
    return column(name)
