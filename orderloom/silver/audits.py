"""Audit reports on the rows and amounts that cleansing drops or changes in the raw export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    trim,
    when,
)

from orderloom.functions.cleansing import (
    get_validation_checks,
    cleansed_columns,
    is_valid_order,
)
from orderloom.functions.dates import format_month, read_delivery_date, read_order_date
from orderloom.functions.numbers import total
from orderloom.functions.orders import DELIVERED
from orderloom.operators.duplicates import (
    deduplicate_by_key,
    filter_duplicate_candidates,
)
from orderloom.schemas import ORDER_KEY
from orderloom.sources import inputs

# Reconciliation buckets for valid rows retained after deduplication, in order of precedence.
RETAINED_BUCKETS = ("refund", "revenue", "padded_delivered", "other_status")


def silver_row_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many rows each cleansing step drops between the export and silver."""
    return row_funnel(inputs.raw_orders(spark, source_dir))


def nonpositive_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with a quantity below 1, which cleansing would silently set to 1."""
    return find_invalid_quantities(inputs.raw_orders(spark, source_dir))


def distinct_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the distinct raw payment methods of valid orders, to check that normalisation still covers them."""
    return distinct_accepted_values(
        inputs.raw_orders(spark, source_dir), "payment_method"
    )


def repeated_order_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order ids with multiple silver rows, resent or conflicting, that may double-count revenue."""
    return find_duplicate_ids(inputs.raw_orders(spark, source_dir))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile export amounts with mart revenue by month, for finance reporting."""
    return reconcile(inputs.raw_orders(spark, source_dir))


def row_funnel(raw: DataFrame) -> DataFrame:
    """Count rows at six stages in a single scan: raw, deduplicated, and after each validation check."""
    checks = get_validation_checks()
    first_failure = coalesce(
        *[when(~check, i) for i, check in enumerate(checks.values())], lit(len(checks))
    )
    orders = raw.groupBy(*ORDER_KEY).agg(
        count("*").alias("copies"), F.max(first_failure).alias("checks_passed")
    )
    stages = ["raw", "deduplicated", *checks]
    stage_counts = [
        count_if(col("checks_passed") >= i).alias(stage)
        for i, stage in enumerate(stages[1:])
    ]
    stage_rows = [
        struct(
            lit(stage_no).alias("stage_no"),
            lit(stage).alias("stage"),
            col(stage).alias("rows_left"),
            (col(previous_stage) - col(stage)).alias("rows_dropped"),
        )
        for stage_no, (previous_stage, stage) in enumerate(
            zip(["raw", *stages], stages), start=1
        )
    ]
    return orders.agg(total("copies").alias("raw"), *stage_counts).select(
        inline(array(*stage_rows))
    )


def find_invalid_quantities(raw: DataFrame) -> DataFrame:
    """Return orders with an id, a parseable date and a quantity below 1. Dates are parsed; other columns stay raw."""
    checks = get_validation_checks()
    nonpositive_orders = raw.where(
        (col("quantity") < 1) & checks["order_id"] & checks["order_date"]
    )
    parsers = {"order_date": read_order_date, "delivery_date": read_delivery_date}
    return deduplicate_by_key(nonpositive_orders, ORDER_KEY).withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )


def distinct_accepted_values(raw: DataFrame, column: str) -> DataFrame:
    """Return a column's distinct raw values, including null, among the rows that pass validation."""
    return raw.where(is_valid_order()).select(column).distinct()


def find_duplicate_ids(raw: DataFrame) -> DataFrame:
    """Return ids with multiple silver rows, labelled 'resent' if only the date format differs, else 'conflict'."""
    cleansed = cleansed_columns()
    candidates = filter_duplicate_candidates(raw, ["order_id"]).where(is_valid_order())
    orders = candidates.groupBy(*ORDER_KEY).agg(
        F.min(cleansed["amount"]).alias("amount")
    )
    stats_by_id = orders.groupBy("order_id").agg(
        count("*").alias("row_count"),
        # Wrap in a struct so that a null customer counts as a distinct value.
        count_distinct(struct("customer_id")).alias("customer_count"),
        count_distinct(cleansed["order_date"]).alias("date_count"),
        F.sum("amount").alias("total_amount"),
    )
    cause = when(greatest("customer_count", "date_count") == 1, "resent").otherwise(
        "conflict"
    )
    return stats_by_id.where(col("row_count") > 1).withColumn("cause", cause)


def reconcile(raw: DataFrame) -> DataFrame:
    """Assign each raw row to one bucket and aggregate the buckets by month.

    A row is 'rejected' if it fails validation, else a 'duplicate' if deduplication drops it, else in one
    of `RETAINED_BUCKETS`. The 'revenue' bucket matches the marts' revenue for that month.
    """
    cleansed = cleansed_columns()
    retained_bucket = when(is_valid_order(), _retained_bucket(cleansed)).alias(
        "kept_in"
    )
    orders = raw.groupBy(*ORDER_KEY, retained_bucket, cleansed["amount"]).agg(
        count("*").alias("copies")
    )
    is_rejected = col("kept_in").isNull()
    first_copy = struct(
        coalesce("kept_in", lit("rejected")).alias("bucket"),
        lit(1).cast("long").alias("rows"),
    )
    duplicates = struct(
        when(is_rejected, "rejected").otherwise("duplicate").alias("bucket"),
        (col("copies") - 1).alias("rows"),
    )
    allocations = orders.select(
        cleansed["order_date"], "amount", inline(array(first_copy, duplicates))
    )
    month = coalesce(format_month("order_date"), lit("unreadable")).alias("order_month")
    return (
        allocations.where(col("rows") > 0)
        .groupBy(month, "bucket")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(col("rows") * col("amount")).alias("gross_amount"),
        )
    )


def _retained_bucket(cleansed: dict[str, Column]) -> Column:
    status = cleansed["status"]
    conditions = (
        cleansed["is_refund"],
        status == DELIVERED,
        trim(status) == DELIVERED,
        lit(True),
    )
    return coalesce(
        *[
            when(condition, bucket)
            for bucket, condition in zip(RETAINED_BUCKETS, conditions)
        ]
    )
