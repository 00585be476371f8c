"""Predict cancellations and delivery times using only features available when an order is placed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, greatest, least, lit, log2, weekday

from orderloom.functions.orders import (
    CANCELLED,
    DELIVERED,
    RETURNED,
    delivery_days,
    has_known_delivery_time,
)
from orderloom.models.cutoff import Cutoff
from orderloom.models.effects import LOGIT_LINK, PLAIN, EffectsModel
from orderloom.sources import inputs

# A binary cancellation label is much less informative than a delivery time, so it needs a stronger prior.
CANCELLATION_PRIOR_ROWS = 200
DELIVERY_PRIOR_ROWS = 1
# Cap on delivery times in training. Longer ones indicate a lost parcel or a mistyped date.
MAX_DELIVERY_DAYS = 60


def order_cancellation_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict cancellation probabilities to identify orders that may not be worth packing early."""
    orders = inputs.order_history(spark, source_dir)
    return cancellation_risk(orders, Cutoff.before_end(orders))


def delivery_days_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the delivery time to quote at checkout, alongside the actual delivery time."""
    orders = inputs.order_history(spark, source_dir)
    return delivery_forecast(orders, Cutoff.before_end(orders))


def cancellation_risk(orders: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Score each order after the cutoff that has a final status, using payment method, amount bucket and city."""
    closed_orders = orders.where(col("status").isin(DELIVERED, RETURNED, CANCELLED))
    is_cancelled = col("status") == CANCELLED
    # `size` is the log2 bucket of the amount, or null if the amount is missing.
    features = {
        "payment_method": col("payment_method"),
        "size": floor(log2("amount")),
        "city": col("city"),
    }
    model = EffectsModel.fit(
        closed_orders.where(cutoff.is_known()),
        features,
        is_cancelled,
        LOGIT_LINK,
        CANCELLATION_PRIOR_ROWS,
    )
    return model.with_estimate(closed_orders.where(~cutoff.is_known())).select(
        "order_id",
        "order_date",
        is_cancelled.alias("was_cancelled"),
        col("estimate").alias("cancel_probability"),
    )


def delivery_forecast(
    orders: DataFrame, cutoff: Cutoff, longest_wait_days: int = MAX_DELIVERY_DAYS
) -> DataFrame:
    """Predict delivery days from city, product and weekday for orders after the cutoff with a known delivery time."""
    deliveries = orders.where(has_known_delivery_time()).withColumn(
        "actual_days", delivery_days()
    )
    features = {
        "city": col("city"),
        "product_name": col("product_name"),
        "weekday": weekday("order_date"),
    }
    capped_days = least("actual_days", lit(longest_wait_days))
    model = EffectsModel.fit(
        deliveries.where(cutoff.is_known()),
        features,
        capped_days,
        PLAIN,
        DELIVERY_PRIOR_ROWS,
    )
    return model.with_estimate(deliveries.where(~cutoff.is_known())).select(
        "order_id",
        "order_date",
        "city",
        "actual_days",
        greatest("estimate", lit(1.0)).alias("predicted_days"),
    )
