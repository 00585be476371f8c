"""Impute order amounts that were missing from the export and set to 0 during cleansing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.numbers import coalesce_zero
from orderloom.models.cutoff import Cutoff
from orderloom.models.prices import PriceModel
from orderloom.sources import inputs


def missing_amount_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate missing order amounts to quantify the revenue omitted from the marts."""
    orders = inputs.order_history(spark, source_dir)
    return estimate_amounts(orders, Cutoff.before_end(orders))


def estimate_amounts(orders: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Estimate every missing amount, plus every positive amount after the cutoff for evaluation."""
    is_missing = col("amount") == 0
    orders_to_estimate = orders.where(
        is_missing | ((col("amount") > 0) & ~cutoff.is_known())
    )
    estimated = PriceModel.fit(orders.where(cutoff.is_known())).with_usual_amount(
        orders_to_estimate
    )
    return estimated.select(
        "order_id",
        "product_name",
        "quantity",
        "amount",
        is_missing.alias("is_missing"),
        coalesce_zero("usual_amount").alias("estimated_amount"),
    )
