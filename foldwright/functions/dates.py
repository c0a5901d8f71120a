"""Date and time functions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    floor,
    least,
    lit,
    month,
    pmod,
    to_date,
    trunc,
    when,
    year,
)

from foldwright.functions.expressions import ColumnOrName, as_column

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(seconds_to_days(epoch_seconds))


def utc_hour(epoch_seconds: ColumnOrName) -> Column:
    """Extract the UTC hour (0 to 23) from epoch seconds."""
    return (pmod(epoch_seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def seconds_to_days(seconds: ColumnOrName) -> Column:
    """Convert a duration in seconds to whole days, rounding down."""
    return floor(as_column(seconds) / SECONDS_PER_DAY).cast("int")


def year_month(timestamp: ColumnOrName) -> Column:
    """Format the year and month without zero padding, such as ``2016_4``."""
    return concat(
        year(timestamp).cast("string"), lit("_"), month(timestamp).cast("string")
    )


def month_third(timestamp: ColumnOrName) -> Column:
    """Bucket the day of the month: 1 before the 10th, 2 before the 20th, otherwise 3."""
    day = dayofmonth(timestamp)
    return when(day < 10, 1).when(day < 20, 2).when(day >= 20, 3)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before a date or a timestamp without time zone."""
    return trunc(to_date(timestamp), "week")


def circular_hour_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the shortest distance between two hours of the day, wrapping at midnight."""
    abs_diff = F.abs(as_column(left).cast("int") - as_column(right))
    return least(abs_diff, 24 - abs_diff)
