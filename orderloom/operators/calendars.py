"""Gap filling for daily or monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, lead, sequence, when


def fill_gaps(
    totals: DataFrame, keys: Sequence[str], period_col: str, until: Column | None = None
) -> DataFrame:
    """Zero-fill missing periods from the start of each series through `until` (by default, its last period).

    `totals` must have one row per key and integer period; all other columns are metrics. Each row is
    exploded over the gap that follows it, which avoids a calendar join. A task holds one row per
    period of a series.
    """
    period = col(period_col)
    gap_end = coalesce(
        lead(period).over(Window.partitionBy(*keys).orderBy(period)) - 1,
        period if until is None else until,
    )
    exploded = totals.withColumn("_gap_end", gap_end).withColumn(
        "_filled", explode(sequence(period, "_gap_end"))
    )
    metric_cols = [name for name in totals.columns if name not in (*keys, period_col)]
    filled_metrics = [
        when(col("_filled") == period, col(name)).otherwise(0).alias(name)
        for name in metric_cols
    ]
    return exploded.select(*keys, col("_filled").alias(period_col), *filled_metrics)
