"""Cleansing with quarantine: every raw row is written to either silver or the quarantine table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when

from orderloom.functions.cleansing import get_validation_checks, is_valid_order
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.duplicates import (
    repeat_rows,
    count_duplicates,
    filter_duplicate_candidates,
)
from orderloom.schemas import ORDER_KEY
from orderloom.silver.orders import cleanse, silver_table
from orderloom.sources import inputs
from orderloom.sources.warehouse import (
    SILVER,
    AnyTable,
    AnyWarehouse,
    CatalogOptions,
    open_warehouse,
)

REASON_BY_CHECK = {
    "order_id": "missing_order_id",
    "order_date": "bad_order_date",
    "email": "bad_email",
    "phone": "bad_phone",
}
DUPLICATE = "duplicate"


def silver_quarantine(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Cleanse the raw orders into silver and quarantine each dropped row, with its reject reason, for repair."""
    warehouse = open_warehouse(spark, output_dir, **options)
    cleanse_with_quarantine(inputs.validated_raw_orders(spark, source_dir), warehouse)
    return quarantine_table(warehouse).read()


def quarantine_table(warehouse: AnyWarehouse) -> AnyTable:
    return warehouse.table(SILVER, "orders_quarantine")


def cleanse_with_quarantine(raw: DataFrame, warehouse: AnyWarehouse) -> None:
    """Overwrite the silver and quarantine tables. Their combined row count equals that of `raw`."""
    run_concurrently(
        raw.sparkSession,
        lambda: silver_table(warehouse).replace(cleanse(raw)),
        lambda: quarantine_table(warehouse).replace(
            rejected_rows(raw).unionByName(dropped_duplicates(raw))
        ),
    )


def dropped_duplicates(
    raw: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows that pass validation but are dropped by deduplication.

    Pass `find_duplicate_keys(raw, ORDER_KEY)` as `duplicate_keys` to save one scan of `raw`.
    """
    duplicate_counts = count_duplicates(
        filter_duplicate_candidates(raw, ORDER_KEY, duplicate_keys).where(
            is_valid_order()
        ),
        ORDER_KEY,
    )
    return repeat_rows(duplicate_counts, "surplus").withColumn(
        "reject_reason", lit(DUPLICATE)
    )


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that fail validation, including duplicates, with the first failure as `reject_reason`."""
    reject_reasons = [
        when(~check, REASON_BY_CHECK[name])
        for name, check in get_validation_checks().items()
    ]
    return raw.where(~is_valid_order()).withColumn(
        "reject_reason", coalesce(*reject_reasons)
    )
