"""Parse, format and compare timezone-naive timestamps, independently of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_YEAR = "((?:19|20)[0-9]{2})"
_TIME_OF_DAY = "( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
_YEAR_FIRST = rf"\A{_YEAR}-[0-9]{{2}}-[0-9]{{2}}{_TIME_OF_DAY}\z"
_MONTH_FIRST = rf"\A([0-9]{{2}})/([0-9]{{2}})/{_YEAR}{_TIME_OF_DAY}\z"


def parse_time(text: Column) -> Column:
    """Parse a trimmed string as `timestamp_ntz`, returning null if it is invalid.

    Accepts `yyyy-MM-dd` and `MM/dd/yyyy`, optionally followed by ` HH:mm:ss`, for the years 1900 to 2099.
    """
    iso_text = F.when(text.rlike(_YEAR_FIRST), text).when(
        text.rlike(_MONTH_FIRST), F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4")
    )
    return iso_text.try_cast("timestamp_ntz")


def moment(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def format_import_timestamp(run_time: datetime) -> Column:
    """Format the run time as a string literal for the master table's `imported_at` column."""
    return F.lit(f"{run_time:%Y-%m-%d %H:%M:%S}")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")


def exact_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end` as a decimal to avoid rounding errors in sums."""
    return (end - start).cast("decimal(18,6)")


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss`."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM-dd`."""
    return timestamp.cast("date").cast("string")


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as `yyyy-MM`."""
    return F.substring_index(format_date(timestamp), "-", 2)
