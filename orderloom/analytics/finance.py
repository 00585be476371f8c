"""Finance reports: the month-over-month revenue bridge and post-close restatements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, last_day, when

from orderloom.functions.dates import format_month_number, month_number, to_utc_date
from orderloom.functions.numbers import coalesce_zero, total, sum_if
from orderloom.functions.orders import sales
from orderloom.sources import inputs

# Each accounting month closes at the end of this day of the following month.
CLOSING_DAY = 5


def monthly_revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Decompose each month's revenue change into volume, price, gained-product and lost-product effects."""
    return compute_revenue_bridge(inputs.order_history(spark, source_dir))


def revenue_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late-arriving revenue loaded after each month's accounting close."""
    return compute_restatements(inputs.order_history(spark, source_dir))


def compute_revenue_bridge(orders: DataFrame) -> DataFrame:
    """Compute the revenue bridge for each month with current or prior-month sales, through the last sale.

    For products with units in both months, the volume effect is the change in units at the previous price,
    rounded to a whole currency unit, and the price effect is the remainder. Revenue from other products
    counts as gained or lost. The four effects sum exactly to `revenue - prev_revenue`.
    """
    sales_df = sales(orders).withColumn("month", month_number("order_date"))
    current = sales_df.groupBy("product_name", "month").agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    prior = current.withColumn("month", col("month") + 1).toDF(
        "product_name", "month", "prev_revenue", "prev_units"
    )
    measures = ("prev_revenue", "revenue", "prev_units", "units")
    by_product_month = current.unionByName(prior, allowMissingColumns=True).groupBy(
        "product_name", "month"
    )
    products = by_product_month.agg(*[total(name).alias(name) for name in measures])

    prev_revenue, revenue, prev_units, units = map(col, measures)
    is_continuing = (prev_units > 0) & (units > 0)
    volume_effect = F.round((units - prev_units) * (prev_revenue / prev_units)).cast(
        "long"
    )
    by_month = products.where(
        col("month") <= sales_df.agg(F.max("month")).scalar()
    ).groupBy("month")
    return by_month.agg(
        format_month_number("month").alias("year_month"),
        F.sum(prev_revenue).alias("prev_revenue"),
        total(when(is_continuing, volume_effect)).alias("volume_effect"),
        total(when(is_continuing, revenue - prev_revenue - volume_effect)).alias(
            "price_effect"
        ),
        sum_if(~is_continuing, "revenue").alias("gained_products_effect"),
        (-sum_if(~is_continuing, "prev_revenue")).alias("lost_products_effect"),
        F.sum(revenue).alias("revenue"),
    ).drop("month")


def compute_restatements(
    orders: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Compute revenue at close, late-arriving revenue and maximum days late for each month with sales."""
    days_late = (
        datediff(to_utc_date("processed_timestamp"), last_day("order_date"))
        - closing_day
    )
    sales_df = sales(orders).select(
        month_number("order_date").alias("month"),
        "amount",
        days_late.alias("days_late"),
    )
    is_late = col("days_late") > 0
    monthly = sales_df.groupBy("month").agg(
        format_month_number("month").alias("year_month"),
        sum_if(~is_late, "amount").alias("revenue_at_close"),
        count_if(is_late).alias("late_sales"),
        sum_if(is_late, "amount").alias("late_revenue"),
        F.sum("amount").alias("final_revenue"),
        coalesce_zero(F.max(when(is_late, col("days_late")))).alias("max_days_late"),
    )
    return monthly.drop("month")
