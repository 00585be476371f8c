"""Ratios and totals that handle division by zero and empty groups consistently across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

REPORT_DECIMALS = 2
INT_MAX = 2**31 - 1


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide and round to two decimals, half away from zero. Return null if `denominator` is 0 or null."""
    return F.round(try_divide(numerator, denominator), REPORT_DECIMALS)


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimals, half away from zero; null if `whole` is 0."""
    return F.round(try_divide(part, whole) * 100, REPORT_DECIMALS)


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if the group has no non-null values."""
    return coalesce_zero(F.sum(value))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum a column over the rows matching `condition`, defaulting to 0."""
    return total(when(condition, col(value_col)))


def abs_amount(amount: Column) -> Column:
    """Return the absolute amount as a long, or 0 for null. The cast avoids overflow on the minimum 32-bit integer."""
    return F.abs(coalesce_zero(amount).cast("long"))
