"""Exact percentiles from value counts, without collecting a group's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import OrderedGroups


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Compute the `frequency`, cumulative frequency (`at_most`) and `group_size` for each group and value.

    Intended for low-cardinality values such as days, since a single task sorts each group's distinct
    values. For pre-aggregated input, `weight` names the count column.
    """
    group_window = Window.partitionBy(*keys)
    counts = df.groupBy(*keys, value_col).agg(
        F.sum(weight or lit(1)).alias("frequency")
    )
    return counts.withColumns(
        {
            "at_most": F.sum("frequency").over(group_window.orderBy(value_col)),
            "group_size": F.sum("frequency").over(group_window),
        }
    )


def percentile(value_col: str, percent: float) -> Column:
    """Aggregate a cumulative histogram to the smallest value with at least `percent`% of rows at or below it."""
    return F.min(
        when(col("at_most") * 100 >= col("group_size") * percent, col(value_col))
    )


def lower_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact lower `median`. Scales to any number of distinct values."""
    counts = OrderedGroups.of(
        df.groupBy(*keys, value_col).agg(count("*").alias("frequency")),
        keys,
        [value_col],
    )
    group_sizes = (
        counts.rows().groupBy(*keys).agg(F.sum("frequency").alias("group_size"))
    )
    histogram = lookup_join(
        counts.running_sums(at_most="frequency").rows(), group_sizes, keys
    )
    return histogram.groupBy(*keys).agg(percentile(value_col, 50).alias("median"))
