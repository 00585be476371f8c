"""Transformations that build the ten gold marts from silver orders.

Dashboards depend on the published column names, so misspellings and a few constant columns are
kept for backward compatibility. Silver rows are not deduplicated before aggregation.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lag, lit

from orderloom.functions.dates import format_month_number, month_number
from orderloom.functions.numbers import safe_divide, percent
from orderloom.functions.orders import (
    delivery_days,
    is_delivered,
    sales,
    assign_segment,
)
from orderloom.gold import measures as m
from orderloom.gold.measures import aggregate_measures
from orderloom.operators.histograms import cumulative_histogram, percentile


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Aggregate sales by order date."""
    return aggregate_measures(
        sales(orders),
        "order_date",
        total_orders=m.orders(),
        total_revenue=m.revenue(),
        avg_amount=m.order_value(),
        unique_customers=m.count_distinct_buyers(),
        total_quantity=m.total_units(),
        revenue_per_customer=m.revenue_per_buyer(),
    )


def sales_by_customer(orders: DataFrame) -> DataFrame:
    """Aggregate sales by customer. Null customer IDs form a single group.

    `order_frequency` is orders per day of tenure, including both the first and last day.
    """
    first_day = F.min("order_date")
    last_day = F.max("order_date")
    tenure = datediff(last_day, first_day)
    return aggregate_measures(
        sales(orders),
        "customer_id",
        total_orders=m.orders(),
        lifetime_value=m.revenue(),
        average_order_value=m.order_value(),
        first_order_date=first_day,
        last_order_date=last_day,
        unique_product_purchased=m.products(),
        cities_ordered_from=count_distinct("city"),
        customer_tenure_dayes=tenure,
        customer_segment=assign_segment(m.revenue()),
        order_frequency=safe_divide(m.orders(), tenure + 1),
    )


def sales_by_product(orders: DataFrame) -> DataFrame:
    """Aggregate sales by product.

    `revenue_rank` ranks within each product, so it is always 1; see `product_revenue_ranking` for a
    ranking across products. `average_selling_price` is per order, not per unit.
    """
    return aggregate_measures(
        sales(orders),
        "product_name",
        total_orders=m.orders(),
        total_revenue=m.revenue(),
        total_unit_sold=m.total_units(),
        average_selling_price=m.order_value(),
        unique_customers=m.count_distinct_buyers(),
        revenue_per_unit=safe_divide(m.revenue(), m.total_units()),
        revenue_rank=lit(1),
    )


def sales_by_city(orders: DataFrame) -> DataFrame:
    """Aggregate sales by city. Despite its name, `order_per_customer` is revenue per customer."""
    return aggregate_measures(
        sales(orders),
        "city",
        total_orders=m.orders(),
        total_revenue=m.revenue(),
        average_order_value=m.order_value(),
        unique_customer=m.count_distinct_buyers(),
        product_sold=m.products(),
        order_per_customer=m.revenue_per_buyer(),
    )


def sales_by_payment_method(orders: DataFrame) -> DataFrame:
    """Aggregate sales by payment method.

    Sales exclude refunds, so the refund measures are always 0; see `payment_refund_rates` for actual values.
    """
    return aggregate_measures(
        sales(orders),
        "payment_method",
        total_transactions=m.orders(),
        total_amount=m.revenue(),
        average_transaction_value=m.order_value(),
        refund_count=lit(0).cast("long"),
        refund_amount=lit(0).cast("long"),
        refund_rate=lit(0.0),
    )


def sales_by_month(orders: DataFrame) -> DataFrame:
    """Aggregate sales by month, with revenue growth relative to the previous month that had sales."""
    # An unpartitioned window is safe here: it sees one row per month regardless of order volume.
    prev_revenue = lag(m.revenue()).over(Window.orderBy("month"))
    monthly_df = aggregate_measures(
        sales(orders).withColumn("month", month_number("order_date")),
        "month",
        year_month=format_month_number("month"),
        total_orders=m.orders(),
        total_revenue=m.revenue(),
        avg_order_value=m.order_value(),
        unique_customers=m.count_distinct_buyers(),
        prev_month_revenue=prev_revenue,
        mom_growth_pct=percent(m.revenue() - prev_revenue, prev_revenue),
    )
    return monthly_df.drop("month")


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Aggregate orders, including refunds, by stored status, with each status's percentage of all orders."""
    status_df = aggregate_measures(
        orders,
        "status",
        order_count=m.orders(),
        total_amount=m.revenue(),
        average_amount=m.order_value(),
    )
    return status_df.withColumn(
        "percentage",
        percent("order_count", F.sum("order_count").over(Window.partitionBy())),
    )


def delivery_times_by_city(orders: DataFrame) -> DataFrame:
    """Aggregate delivery days by city for delivered orders not flagged `delivery_before_order`.

    Refunds are included. All measures come from a per-city histogram of days, so the lower median is exact.
    """
    valid_df = orders.where(is_delivered() & ~col("delivery_before_order"))
    durations_df = valid_df.select("city", delivery_days().alias("days")).dropna(
        subset="days"
    )
    delivery_count = F.sum("frequency")
    return aggregate_measures(
        cumulative_histogram(durations_df, ["city"], "days"),
        "city",
        order_count=delivery_count,
        avg_delivery_days=F.sum(col("days") * col("frequency")) / delivery_count,
        minimum_delivery_days=F.min("days"),
        maximum_delivery_days=F.max("days"),
        median_delivery_days=percentile("days", 50),
    )


def compute_cohort_activity(orders: DataFrame) -> DataFrame:
    """Aggregate active customers and revenue by `cohort` (month of first delivered order) and `month`.

    Both keys are month numbers, and refunds are included. Orders are pre-aggregated by customer and month
    before cohorts are assigned, which avoids a join and limits even a hot customer to one row per month.
    """
    delivered_df = orders.where(is_delivered() & col("customer_id").isNotNull())
    activity_df = aggregate_measures(
        delivered_df,
        "customer_id",
        month_number("order_date").alias("month"),
        amount=m.revenue(),
    )
    cohort_df = activity_df.withColumn(
        "cohort", F.min("month").over(Window.partitionBy("customer_id"))
    )
    return aggregate_measures(
        cohort_df,
        "cohort",
        "month",
        active_customers=count("*"),
        cohort_revenue=m.revenue(),
    )


def cohorts_by_month(orders: DataFrame) -> DataFrame:
    """Return the `compute_cohort_activity` result with months formatted as yyyy-MM."""
    return compute_cohort_activity(orders).select(
        format_month_number("cohort").alias("cohort_month"),
        format_month_number("month").alias("order_month"),
        "active_customers",
        "cohort_revenue",
    )


def quality_figures(orders: DataFrame) -> DataFrame:
    """Summarise the stored data quality flags in one row. Flag measures are null for an empty table."""
    return aggregate_measures(
        orders,
        total_records=m.orders(),
        valid_phones=m.count_flagged("is_valid_phone"),
        refund_records=m.count_flagged("is_refund"),
        delivery_date_errors=m.count_flagged("delivery_before_order"),
        unique_customers=m.count_distinct_buyers(),
        unique_orders=count_distinct("order_id"),
        refund_rate_pct=percent(m.count_flagged("is_refund"), m.orders()),
    )
