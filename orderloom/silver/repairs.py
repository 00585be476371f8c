"""Summary of the repairs that cleansing applies to retained orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, try_divide

from orderloom.functions.cleansing import cleansed_columns, is_valid_order
from orderloom.functions.dates import ISO, read_delivery_date, parse_date_strict
from orderloom.functions.numbers import sum_if
from orderloom.schemas import ORDER_KEY
from orderloom.sources import inputs


def silver_repair_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the silver orders modified by each cleansing rule, to show which values are imputed."""
    return repair_counts(inputs.raw_orders(spark, source_dir))


def repair_counts(raw: DataFrame) -> DataFrame:
    """Return one row per repair type, with the number of affected orders and their share of all silver orders."""
    repairs = _repair_conditions()
    flags = [bool_or(condition).alias(name) for name, condition in repairs.items()]
    pattern_counts = (
        raw.where(is_valid_order())
        .groupBy(*ORDER_KEY)
        .agg(*flags)
        .groupBy(*repairs)
        .count()
    )
    count_exprs = [sum_if(col(name), "count").alias(name) for name in repairs]
    summary = pattern_counts.agg(F.sum("count").alias("all"), *count_exprs).unpivot(
        "all", list(repairs), "repair", "order_count"
    )
    return summary.select(
        "repair", "order_count", try_divide("order_count", "all").alias("order_share")
    )


def _repair_conditions() -> dict[str, Column]:
    cleansed = cleansed_columns()
    categorical_columns = ("status", "city", "payment_method")
    return {
        "order_date_reformatted": parse_date_strict(col("order_date"), ISO).isNull(),
        "quantity_set_to_one": ~cleansed["quantity"].eqNullSafe(col("quantity")),
        "amount_set_to_zero": isnull("amount"),
        "amount_taken_as_refund": cleansed["is_refund"],
        **{f"{name}_set_to_unknown": isnull(name) for name in categorical_columns},
        **{
            f"{name}_tidied": cleansed[name] != col(name)
            for name in (*categorical_columns, "email")
        },
        "delivery_date_assumed": read_delivery_date(col("delivery_date")).isNull(),
    }
