"""Exact integer division, and sums and ratios that handle empty groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinderlake.functions import ColumnOrName, as_column


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer by a positive one, rounding down without casting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide a non-negative integer by a positive one, rounding up without casting to double."""
    return floor_div(dividend + divisor - 1, divisor)


def ratio(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return F.when(divisor > 0, as_column(dividend) / divisor)


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values in a group, returning zero if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
