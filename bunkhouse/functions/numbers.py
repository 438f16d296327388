"""Exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, expr, lit, when

from bunkhouse.model.spec import TOTAL


def rounded_ratio(
    numerator: Column, denominator: Column, precision: int = 10
) -> Column:
    """Divide and round once to two decimals, half away from zero. Return null unless the denominator is positive.

    ``round(a / b, 2)`` rounds twice, first to the scale of the quotient, which turns 0.0049999975 into 0.01.
    Integer division avoids this double rounding.
    """
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    hundredths = call_function(
        "div", numerator * expr("200L") + rounding_offset, denominator * expr("2L")
    )
    return (when(denominator > 0, hundredths) * Decimal("0.01")).cast(
        f"decimal({precision},2)"
    )


def percentage(numerator: Column, denominator: Column, precision: int = 12) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, rounded exactly to two decimals."""
    return rounded_ratio(numerator * expr("100L"), denominator, precision)


def exact_mean(value: Column | str, precision: int = 10) -> Column:
    """Aggregate: return the mean of non-null integer or decimal values to two decimals, or null if there are none."""
    return rounded_ratio(F.sum(value), count(value), precision)


def total(amount: Column | str) -> Column:
    """Aggregate: sum monetary amounts, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def sum_money(amount: str) -> Column:
    """Aggregate: sum monetary amounts as integer cents, for totals of up to 18 digits.

    Spark's built-in decimal sum widens beyond 18 digits, so its buffer is deserialized and reserialized for every row.
    """
    cents = when(col(amount) == 0, 0).otherwise((col(amount) * 100).cast("bigint"))
    return (F.sum(cents) * Decimal("0.01")).cast("decimal(18,2)")


def or_zero(column: str) -> Column:
    """Replace nulls in a measure with 0, such as after an outer join, and keep the column name."""
    return coalesce(column, lit(0)).alias(column)
