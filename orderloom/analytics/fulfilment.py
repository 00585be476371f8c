"""Fulfilment reports by city: delivery times, open order aging and order volume spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    lower,
    trim,
    unix_date,
    when,
)

from orderloom.functions.dates import format_month_number, month_number
from orderloom.functions.numbers import coalesce_zero, sum_if
from orderloom.functions.orders import (
    delivery_days,
    has_known_delivery_time,
    latest_order_date,
)
from orderloom.operators.histograms import cumulative_histogram, percentile
from orderloom.sources import inputs

PERCENTILES = (50, 90, 99)
DELIVERY_SLA_DAYS = 7

OPEN_STATUSES = ("pending", "shipped", "on hold")
# Inclusive upper bound in days for each age band. Older orders fall into OLDEST_BAND.
AGE_BANDS = {"0-7": 7, "8-30": 30, "31-90": 90}
OLDEST_BAND = "91+"

BASELINE_DAYS = 28
SPIKE_FACTOR = 3
SPIKE_MIN_ORDERS = 5


def delivery_time_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report seven-day delivery SLA compliance by city and month, with percentiles to expose the slow tail."""
    return compute_delivery_percentiles(inputs.order_history(spark, source_dir))


def open_order_aging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the value of pending, shipped and on-hold orders by city and age band."""
    return compute_order_aging(inputs.order_history(spark, source_dir))


def city_order_spikes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag days when a city's order count exceeds three times its trailing mean, for courier planning."""
    return detect_order_spikes(inputs.order_history(spark, source_dir))


def compute_delivery_percentiles(orders: DataFrame) -> DataFrame:
    """Compute discrete (non-interpolated) delivery time percentiles for orders with a known delivery date."""
    deliveries = orders.where(has_known_delivery_time()).select(
        "city", month_number("order_date").alias("month"), delivery_days().alias("days")
    )
    histogram = cumulative_histogram(deliveries, ["city", "month"], "days")
    monthly = histogram.groupBy("city", "month").agg(
        format_month_number("month").alias("year_month"),
        F.sum("frequency").alias("order_count"),
        *[
            percentile("days", percent).alias(f"p{percent}_days")
            for percent in PERCENTILES
        ],
        (
            sum_if(col("days") <= DELIVERY_SLA_DAYS, "frequency") / F.sum("frequency")
        ).alias("within_week_share"),
    )
    return monthly.drop("month")


def compute_order_aging(orders: DataFrame) -> DataFrame:
    """Aggregate open, non-refund orders by city and age band, as of the table's latest order date."""
    open_orders = orders.where(
        ~col("is_refund") & lower(trim("status")).isin(*OPEN_STATUSES)
    )
    with_age = open_orders.withColumn(
        "age", datediff(latest_order_date(orders), "order_date")
    )
    band = coalesce(
        *[when(col("age") <= days, name) for name, days in AGE_BANDS.items()],
        lit(OLDEST_BAND),
    )
    return with_age.groupBy("city", band.alias("age_band")).agg(
        count("*").alias("order_count"),
        F.sum("amount").alias("open_amount"),
        F.min("order_date").alias("oldest_order_date"),
    )


def detect_order_spikes(orders: DataFrame) -> DataFrame:
    """Return a spike flag per city and order date, excluding dates before the table spans a full baseline window."""
    order_count = col("order_count")
    baseline_window = (
        Window.partitionBy("city")
        .orderBy(unix_date("order_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily = orders.groupBy("city", "order_date").agg(count("*").alias("order_count"))
    baseline_total = coalesce_zero(F.sum(order_count).over(baseline_window))
    is_spike = (order_count >= SPIKE_MIN_ORDERS) & (
        order_count * BASELINE_DAYS > baseline_total * SPIKE_FACTOR
    )
    flagged = daily.withColumns(
        {"baseline": baseline_total / BASELINE_DAYS, "is_spike": is_spike}
    )
    return flagged.where(
        datediff("order_date", orders.agg(F.min("order_date")).scalar())
        >= BASELINE_DAYS
    )
