"""Approximate metrics from mergeable sketches, avoiding the full shuffle that exact results would need."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    left,
    length,
    lit,
    percentile_approx,
    xxhash64,
)

from orderloom.functions.dates import format_month_number, format_month, month_number
from orderloom.functions.orders import filter_customer_sales, sales
from orderloom.sources import inputs
from orderloom.sources.warehouse import GOLD, Warehouse

ALL_TIME = "all"

# 2 ** 14 registers: a sketch takes at most 16 kB and its standard error is 0.8%.
REACH_SKETCH_BITS = 14

PERCENTILES = (50, 90, 99)
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_customer_reach(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write buyer sketches per city and day, then estimate monthly, yearly and all-time distinct buyers."""
    table = Warehouse(spark, output_dir).table(GOLD, "daily_buyer_sketches")
    table.replace(
        build_daily_buyer_sketches(inputs.validated_order_history(spark, source_dir))
    )
    return estimate_distinct_buyers(table.read())


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report approximate monthly and all-time order value quantiles without sorting all sales."""
    return estimate_order_value_quantiles(inputs.order_history(spark, source_dir))


def build_daily_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Return the sale count and a HyperLogLog sketch of customer ids per city and day."""
    # Hash the id first, because the sketch ignores empty strings.
    buyer_sketch = hll_sketch_agg(xxhash64("customer_id"), REACH_SKETCH_BITS)
    grouped = filter_customer_sales(orders).groupBy("order_date", "city")
    return grouped.agg(count("*").alias("sale_count"), buyer_sketch.alias("buyers"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per city by merging daily sketches into months, then into years and all time."""
    aggregations = [
        F.sum("sale_count").alias("sale_count"),
        hll_union_agg("buyers").alias("buyers"),
    ]
    monthly = sketches.groupBy("city", format_month("order_date").alias("month")).agg(
        *aggregations
    )
    year = left("month", length("month") - len("-MM"))
    periods = monthly.withColumn("period", explode(array("month", year, lit(ALL_TIME))))
    merged = periods.groupBy("city", "period").agg(*aggregations)
    return merged.select(
        "city",
        "period",
        "sale_count",
        hll_sketch_estimate("buyers").alias("approx_customers"),
    )


def estimate_order_value_quantiles(orders: DataFrame) -> DataFrame:
    """Compute exact count, min and max, plus approximate quantiles. Each quantile is an observed amount."""
    quantiles = percentile_approx(
        "amount", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    sales_df = sales(orders).withColumn("month", month_number("order_date"))
    periods = sales_df.rollup("month").agg(
        count("*").alias("order_count"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
        *[
            quantiles[i].alias(f"p{percent}_amount")
            for i, percent in enumerate(PERCENTILES)
        ],
    )
    period = coalesce(format_month_number("month"), lit(ALL_TIME))
    return periods.select(period.alias("period"), *periods.columns[1:])
