"""Shared aggregate measures, defined once and aliased by each mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, try_divide

from orderloom.functions.numbers import safe_divide


def aggregate_measures(
    df: DataFrame, *group_cols: Column | str, **measures: Column
) -> DataFrame:
    """Group by `group_cols` and compute the named measures, with columns in the order given."""
    return df.groupBy(*group_cols).agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )


def orders() -> Column:
    return count("*")


def revenue() -> Column:
    return F.sum("amount")


def total_units() -> Column:
    return F.sum("quantity")


def order_value() -> Column:
    """Return the mean order amount. Unlike `avg`, dividing the exact sum does not depend on row order."""
    return try_divide(revenue(), orders())


def count_distinct_buyers() -> Column:
    """Count distinct non-null customers. Spark shuffles this by group and customer, which mitigates skew."""
    return count_distinct("customer_id")


def products() -> Column:
    return count_distinct("product_name")


def revenue_per_buyer() -> Column:
    """Return revenue per distinct customer, or null if the group has no non-null customer ID."""
    return safe_divide(revenue(), count_distinct_buyers())


def count_flagged(flag_col: str) -> Column:
    """Count rows where `flag_col` is true. Empty input gives null rather than 0."""
    return F.sum(col(flag_col).cast("int"))
