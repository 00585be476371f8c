"""Revenue reports by period, city and payment method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    grouping_id,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    stack,
    try_divide,
    unix_date,
    year,
)

from orderloom.functions.dates import format_month_number, month_number
from orderloom.functions.numbers import total, sum_if
from orderloom.functions.orders import is_delivered, sales
from orderloom.operators.calendars import fill_gaps
from orderloom.sources import inputs

WEEK_DAYS = 7
ACTIVE_DAYS = 30


def payment_refund_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report monthly sales, refunds and net revenue by payment method."""
    return compute_refund_rates(inputs.order_history(spark, source_dir))


def rolling_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report daily revenue with rolling 7-day and year-to-date totals and 30-day active customers, for charts."""
    return compute_rolling_sales(inputs.order_history(spark, source_dir))


def city_monthly_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year revenue growth by city, to separate trend from seasonality."""
    return compute_growth_by_city(inputs.order_history(spark, source_dir))


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Precompute a cube over month, city and payment method, since distinct customer counts are not additive."""
    return cube(inputs.order_history(spark, source_dir))


def compute_refund_rates(orders: DataFrame) -> DataFrame:
    """Aggregate sales and refunds, including refunds of any status. The rate is refunds / (sales + refunds)."""
    is_refund = col("is_refund")
    sale_amount = sum_if(~is_refund, "amount")
    refund_amount = sum_if(is_refund, "amount")
    settled = orders.where(is_refund | is_delivered()).withColumn(
        "month", month_number("order_date")
    )
    monthly = settled.groupBy("payment_method", "month").agg(
        format_month_number("month").alias("year_month"),
        count_if(~is_refund).alias("sale_count"),
        sale_amount.alias("sale_amount"),
        count_if(is_refund).alias("refund_count"),
        refund_amount.alias("refund_amount"),
        (sale_amount - refund_amount).alias("net_amount"),
        (count_if(is_refund) / count("*")).alias("refund_rate"),
    )
    return monthly.drop("month")


def compute_rolling_sales(orders: DataFrame) -> DataFrame:
    """Compute rolling metrics for each calendar day from the first sale to the last.

    A distinct count over a sliding window would replicate each sale 30 times. Instead, each purchase
    opens an activity interval that ends at the customer's next purchase or after 30 days, whichever is first.
    A customer's intervals never overlap, so the active count is a running sum of starts minus ends.
    """
    sales_df = sales(orders).withColumn("day", unix_date("order_date"))
    customer_days = sales_df.groupBy("customer_id", "day").agg(
        F.sum("amount").alias("revenue")
    )
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    intervals = customer_days.withColumn(
        "end", least(next_purchase_day, col("day") + ACTIVE_DAYS)
    )
    active_delta = isnotnull("customer_id").cast("int")
    boundaries = stack(
        lit(2), "day", active_delta, "revenue", "end", -active_delta, lit(None)
    )
    events = intervals.select(boundaries.alias("day", "arrivals", "revenue"))
    deltas = events.groupBy("day").agg(
        F.sum("arrivals").alias("arrivals"), total("revenue").alias("revenue")
    )
    daily = fill_gaps(
        deltas.where(col("day") <= sales_df.agg(F.max("day")).scalar()), [], "day"
    )
    # Unpartitioned windows are safe here: there is one row per calendar day regardless of order volume.
    window = Window.orderBy("day")
    return daily.withColumn("sales_date", date_from_unix_date("day")).select(
        "sales_date",
        "revenue",
        F.sum("revenue").over(window.rowsBetween(1 - WEEK_DAYS, 0)).alias("revenue_7d"),
        F.sum("revenue")
        .over(window.partitionBy(year("sales_date")))
        .alias("revenue_ytd"),
        F.sum("arrivals").over(window).alias("active_customers_30d"),
    )


def compute_growth_by_city(orders: DataFrame) -> DataFrame:
    """Compute monthly growth from each city's first sale through the last sale overall, including empty months."""
    sales_df = sales(orders).withColumn("month", month_number("order_date"))
    totals = sales_df.groupBy("city", "month").agg(F.sum("amount").alias("revenue"))
    monthly = fill_gaps(
        totals, ["city"], "month", until=sales_df.agg(F.max("month")).scalar()
    )
    prev_month, prev_year = (
        lag("revenue", n).over(Window.partitionBy("city").orderBy("month"))
        for n in (1, 12)
    )
    return monthly.select(
        "city",
        format_month_number("month").alias("year_month"),
        "revenue",
        prev_month.alias("prev_month_revenue"),
        prev_year.alias("prev_year_revenue"),
        try_divide(col("revenue") - prev_month, prev_month).alias("mom_growth"),
        try_divide(col("revenue") - prev_year, prev_year).alias("yoy_growth"),
    )


def cube(orders: DataFrame) -> DataFrame:
    """Aggregate all eight grouping sets. A rolled-up dimension is null and adds 4, 2 or 1 to `grouping_level`.

    The distinct count makes Spark shuffle by cell and customer, so even the grand total is distributed across tasks.
    """
    sales_df = sales(orders).withColumn("month", month_number("order_date"))
    measures = {
        "total_orders": count("*"),
        "total_revenue": F.sum("amount"),
        "total_quantity": F.sum("quantity"),
        "unique_customers": count_distinct("customer_id"),
    }
    cells = sales_df.cube("month", "city", "payment_method").agg(
        grouping_id().cast("int").alias("grouping_level"),
        *[expr.alias(name) for name, expr in measures.items()]
    )
    year_month = format_month_number("month").alias("year_month")
    return cells.select(
        "grouping_level", year_month, "city", "payment_method", *measures
    )
