"""Masked export of silver for analysts, who need the orders but not the contact details."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.functions.contacts import email_domain, extract_phone_suffix
from orderloom.functions.dates import format_month
from orderloom.sources import inputs
from orderloom.sources.files import StoragePath
from orderloom.sources.warehouse import Warehouse

# Explicit allowlist, so that a new silver column is not exported until it is added here.
SHARED_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_name",
    "quantity",
    "amount",
    "status",
    "city",
    "payment_method",
    "is_refund",
)


def silver_masked_export(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored orders with contact details masked, partitioned by month.

    The export is plain Parquet in `exports/masked_orders/order_month=<month>`, readable by any tool. It is
    written to a staging directory and then replaces the previous export, which moves to `exports/_retired`.
    """
    exports_dir = f"{Warehouse(spark, output_dir).location}/exports"
    run_id = uuid.uuid4().hex
    masked_orders = mask_contacts(inputs.validated_order_history(spark, source_dir))
    staging_path = StoragePath(spark, f"{exports_dir}/_drafts/{run_id}")
    export_path = StoragePath(spark, f"{exports_dir}/masked_orders")
    masked_orders.hint("rebalance", "order_month").write.partitionBy(
        "order_month"
    ).parquet(staging_path.location)
    if export_path.exists():
        export_path.move_to(f"{exports_dir}/_retired/{run_id}")
    staging_path.move_to(export_path.location)
    return (
        spark.read.schema(masked_orders.schema)
        .parquet(export_path.location)
        .select(masked_orders.columns)
    )


def mask_contacts(orders: DataFrame) -> DataFrame:
    """Mask contact details, keeping only the email domain and the last four digits of the phone."""
    return orders.select(
        format_month("order_date").alias("order_month"),
        *SHARED_COLUMNS,
        email_domain(col("email")).alias("email_domain"),
        extract_phone_suffix(col("phone"), 4).alias("phone_last4"),
    )
