"""Business definitions for silver orders: deliveries, sales and customer segments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, lit, when

# Silver status values, and the placeholder for a missing status, city or payment method.
DELIVERED = "Delivered"
CANCELLED = "Cancelled"
RETURNED = "Returned"
UNKNOWN = "Unknown"

# Exclusive lower bounds on lifetime value for each customer segment, and the fallback segment.
SEGMENT_THRESHOLDS = {"VIP": 100_000, "Premium": 50_000, "Regular": 20_000}
DEFAULT_SEGMENT = "New"


def is_delivered() -> Column:
    """Return whether the status is exactly 'Delivered'. Values with surrounding whitespace do not match."""
    return col("status") == DELIVERED


def is_sale() -> Column:
    """Return whether the order counts as revenue: delivered and not refunded."""
    return is_delivered() & ~col("is_refund")


def has_known_delivery_time() -> Column:
    """Return whether the order was delivered after its order date. Missing delivery dates default to the order date."""
    return is_delivered() & (col("delivery_date") > col("order_date"))


def sales(orders: DataFrame) -> DataFrame:
    """Return the orders that count as revenue."""
    return orders.where(is_sale())


def filter_customer_sales(orders: DataFrame) -> DataFrame:
    """Return sales with a non-null customer id."""
    return orders.where(is_sale() & col("customer_id").isNotNull())


def filter_purchases(orders: DataFrame) -> DataFrame:
    """Return sales with a non-null customer id and product name."""
    return filter_customer_sales(orders).where(col("product_name").isNotNull())


def delivery_days() -> Column:
    """Return the days from order to delivery, or 0 if the delivery date was missing."""
    return datediff("delivery_date", "order_date")


def latest_order_date(orders: DataFrame) -> Column:
    """Return the latest order date as a scalar subquery. Reports use it as the as-of date for age calculations."""
    return orders.agg(F.max("order_date")).scalar()


def assign_segment(lifetime_value: Column) -> Column:
    """Return the highest segment whose threshold the lifetime value exceeds, or `DEFAULT_SEGMENT`."""
    matches = [
        when(lifetime_value > threshold, name)
        for name, threshold in SEGMENT_THRESHOLDS.items()
    ]
    return coalesce(*matches, lit(DEFAULT_SEGMENT))
