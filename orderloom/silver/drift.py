"""Data drift detection between a new export and the existing silver data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from orderloom.functions.numbers import sum_if
from orderloom.functions.orders import delivery_days
from orderloom.operators.ordered import OrderedGroups
from orderloom.silver.orders import cleanse
from orderloom.sources import inputs
from orderloom.sources.literals import literal_dataframe

CATEGORICAL_COLUMNS = ("product_name", "status", "city", "payment_method", "is_refund")
NUMERIC_COLUMNS = ("quantity", "amount", "delivery_days")


def silver_load_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report per-column drift before loading an export, with counts of values that are new or no longer present."""
    return column_drift(
        inputs.order_history(spark, source_dir),
        cleanse(inputs.raw_orders(spark, source_dir)),
    )


def column_drift(baseline: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row of drift metrics per column in `CATEGORICAL_COLUMNS` and `NUMERIC_COLUMNS`.

    `distance` is the total variation distance for categorical columns and the Kolmogorov-Smirnov statistic for
    numeric ones, both computed exactly from value counts. It ranges from 0 to 1 and is null if either input is empty.
    """
    combined = baseline.withColumn("is_new", lit(False)).unionByName(
        incoming.withColumn("is_new", lit(True))
    )
    stack_args = [f"'{name}', string({name}), NULL" for name in CATEGORICAL_COLUMNS] + [
        f"'{name}', NULL, {name}" for name in NUMERIC_COLUMNS
    ]
    stack_expr = expr(f"stack({len(stack_args)}, {', '.join(stack_args)})").alias(
        "column_name", "label", "number"
    )
    value_counts = (
        combined.withColumn("delivery_days", delivery_days())
        .select("is_new", stack_expr)
        .groupBy("column_name", "label", "number")
        .agg(count_if(~col("is_new")).alias("stored"), count_if("is_new").alias("new"))
    )
    ordered_counts = OrderedGroups.of(
        value_counts, ["column_name"], [asc_nulls_last("number"), "label"]
    )
    first_column_counts = ordered_counts.rows().where(
        col("column_name") == CATEGORICAL_COLUMNS[0]
    )
    baseline_total, incoming_total = (
        first_column_counts.agg(F.sum(name)).scalar() for name in ("stored", "new")
    )
    abs_diffs = {
        f"gap{suffix}": F.abs(
            try_divide(f"stored{suffix}", baseline_total)
            - try_divide(f"new{suffix}", incoming_total)
        )
        for suffix in ("", "_so_far")
    }
    comparison = (
        ordered_counts.running_sums(stored_so_far="stored", new_so_far="new")
        .rows()
        .withColumns(abs_diffs)
    )
    column_names = literal_dataframe(
        baseline.sparkSession,
        zip(CATEGORICAL_COLUMNS + NUMERIC_COLUMNS),
        "column_name string",
    )
    # Clamp to 1, since floating-point error can push a sum of many proportions slightly above it.
    total_variation = when(F.sum("gap") > 2, 1.0).otherwise(F.sum("gap") / 2)
    distance = when(
        col("column_name").isin(*NUMERIC_COLUMNS), F.max("gap_so_far")
    ).otherwise(total_variation)
    by_column = comparison.unionByName(column_names, allowMissingColumns=True).groupBy(
        "column_name"
    )
    return by_column.agg(
        distance.alias("distance"),
        count_if(col("stored") == 0).alias("unseen_values"),
        sum_if(col("stored") == 0, "new").alias("unseen_rows"),
        count_if(col("new") == 0).alias("vanished_values"),
    )
