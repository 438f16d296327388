"""Date expressions. Periods include both their start and end dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    expr,
    last_day,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)

HOUSING_YEAR_FIRST_MONTH = 8


def date_key(day: Column | str) -> Column:
    """Convert a date to an integer key in yyyyMMdd format."""
    return year(day) * 10000 + month(day) * 100 + dayofmonth(day)


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def month_length(day: Column | str) -> Column:
    return dayofmonth(last_day(day))


def months_spanning(start: Column | str, end: Column | str) -> Column:
    """Return the first day of each month from ``start`` to ``end`` inclusive, or null if the months are reversed."""
    # Spark builds the sequence in local time. End on the month's last day so that a DST gap at midnight cannot drop
    # the final month.
    start, end = month_start(start), last_day(end)
    return when(start <= end, sequence(start, end, expr("INTERVAL 1 MONTH")))


def housing_year(day: Column | str) -> Column:
    """Return a date's housing year (1 August to 31 July), identified by the calendar year in which it starts."""
    return year(day) - (month(day) < HOUSING_YEAR_FIRST_MONTH).cast("int")


def is_stay_active(day: date) -> Column:
    """Return whether a stay is active on ``day``."""
    return lit(day).between(col("assigned_from"), col("assigned_to"))


def completion_days() -> Column:
    """Return a maintenance request's duration in days, or null if it has no completion date, regardless of status."""
    return datediff("completed_date", "request_date")
