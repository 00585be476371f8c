"""Audit reports on how cleansing parses order dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, datediff, when

from orderloom.functions import dates
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.schemas import ORDER_KEY
from orderloom.sources import inputs

MAX_PLAUSIBLE_DELIVERY_DAYS = 30


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each date string in the export with its parsed value and row count, to verify the parsing rules."""
    return profile_date_strings(inputs.raw_orders(spark, source_dir))


def ambiguous_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find orders that may be booked on the wrong day because their day and month can be swapped."""
    return find_ambiguous_dates(inputs.raw_orders(spark, source_dir))


def profile_date_strings(raw: DataFrame) -> DataFrame:
    """Return one row per distinct date string, including null. Grouping first means each string is parsed once."""
    date_text = col("order_date")
    return raw.groupBy(date_text.alias("date_text")).agg(
        dates.detect_order_date_format(date_text).alias("matched_format"),
        dates.read_order_date(date_text).alias("parsed_date"),
        count("*").alias("row_count"),
    )


def find_ambiguous_dates(raw: DataFrame) -> DataFrame:
    """Return one row per order that has an id and whose day-first and month-first dates differ.

    Cleansing uses day-first. `verdict` names a format only if it alone puts delivery within thirty days.
    """
    date_text = col("order_date")
    day_first = dates.parse_date_strict(date_text, dates.DAY_FIRST)
    month_first = dates.parse_date_strict(date_text, dates.MONTH_FIRST)
    ambiguous = raw.where(col("order_id").isNotNull() & (day_first != month_first))
    day_first_plausible = _is_plausible_delivery(day_first)
    month_first_plausible = _is_plausible_delivery(month_first)
    verdict = (
        when(day_first_plausible == month_first_plausible, "undecided")
        .when(day_first_plausible, "day_first")
        .otherwise("month_first")
    )
    return deduplicate_by_key(
        ambiguous.select(*ORDER_KEY, "delivery_date"), ORDER_KEY
    ).select(
        "order_id",
        "customer_id",
        date_text.alias("date_text"),
        day_first.alias("day_first_date"),
        month_first.alias("month_first_date"),
        verdict.alias("verdict"),
    )


def _is_plausible_delivery(order_date: Column) -> Column:
    delivery_days = datediff(dates.read_delivery_date(col("delivery_date")), order_date)
    return delivery_days.between(0, MAX_PLAUSIBLE_DELIVERY_DAYS).eqNullSafe(True)
