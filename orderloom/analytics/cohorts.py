"""Monthly cohort retention, segment migration and growth accounting.

Each report first aggregates orders to one row per customer and month. This bounds each per-customer
window partition by the number of months, even for a skewed account with a third of all orders.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    first,
    isnull,
    lag,
    when,
)

from orderloom.functions.dates import format_month_number, month_number
from orderloom.functions.orders import filter_customer_sales, assign_segment
from orderloom.gold.marts import compute_cohort_activity
from orderloom.operators.calendars import fill_gaps
from orderloom.sources import inputs
from orderloom.sources.scratch import checkpoint

NO_SEGMENT = "None"


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention rate and cumulative revenue per customer by cohort and cohort age."""
    return compute_retention(inputs.order_history(spark, source_dir))


def customer_segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly transitions between value segments, to track inflow to the top tiers."""
    return count_segment_transitions(inputs.order_history(spark, source_dir))


def customer_growth_accounting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly counts of new, retained, returning and lapsed customers."""
    return compute_growth_accounting(inputs.order_history(spark, source_dir))


def compute_retention(orders: DataFrame) -> DataFrame:
    """Compute retention rates from the cohort mart, filling in empty months through the latest month."""
    activity = checkpoint(compute_cohort_activity(orders))
    monthly = fill_gaps(
        activity, ["cohort"], "month", until=activity.agg(F.max("month")).scalar()
    )
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    cohort_size = first("active_customers").over(cohort_window)
    return monthly.select(
        format_month_number("cohort").alias("cohort_month"),
        (col("month") - col("cohort")).alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention_rate"),
        (F.sum("cohort_revenue").over(cohort_window) / cohort_size).alias(
            "cumulative_value"
        ),
    )


def count_segment_transitions(orders: DataFrame) -> DataFrame:
    """Count each month's active customers by opening and closing segment. New customers start in 'None'."""
    prior_window = (
        Window.partitionBy("customer_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_revenue = F.sum("revenue").over(prior_window)
    transitions = _aggregate_customer_months(orders).select(
        "month",
        "revenue",
        when(prior_revenue.isNull(), NO_SEGMENT)
        .otherwise(assign_segment(prior_revenue))
        .alias("from_segment"),
        assign_segment(coalesce(prior_revenue + col("revenue"), "revenue")).alias(
            "to_segment"
        ),
    )
    totals = transitions.groupBy("month", "from_segment", "to_segment").agg(
        count("*").alias("customer_count"), F.sum("revenue").alias("month_revenue")
    )
    return totals.select(
        format_month_number("month").alias("year_month"), *totals.columns[1:]
    )


def compute_growth_accounting(orders: DataFrame) -> DataFrame:
    """Return customer counts per month from the first sale to the last. Active = new + retained + returning."""
    month_gap = col("month") - lag("month").over(
        Window.partitionBy("customer_id").orderBy("month")
    )
    customer_months = _aggregate_customer_months(orders).withColumn("pause", month_gap)
    counts = customer_months.groupBy("month").agg(
        count("*").alias("active_customers"),
        count_if(isnull("pause")).alias("new_customers"),
        count_if(col("pause") == 1).alias("retained_customers"),
        count_if(col("pause") > 1).alias("returning_customers"),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    prev_active = lag("active_customers", 1, 0).over(Window.orderBy("month"))
    return fill_gaps(counts, [], "month").select(
        format_month_number("month").alias("year_month"),
        *counts.columns[1:],
        (prev_active - col("retained_customers")).alias("lapsed_customers"),
    )


def _aggregate_customer_months(orders: DataFrame) -> DataFrame:
    grouped = filter_customer_sales(orders).groupBy(
        "customer_id", month_number("order_date").alias("month")
    )
    return grouped.agg(F.sum("amount").alias("revenue"))
