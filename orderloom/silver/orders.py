"""Cleanse bronze orders into the silver table. The rules are defined in `functions.cleansing`."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.cleansing import (
    audit_columns,
    cleansed_columns,
    is_valid_order,
)
from orderloom.operators.duplicates import (
    deduplicate_by_key,
    split_duplicate_candidates,
)
from orderloom.schemas import ORDER_KEY
from orderloom.sources import inputs
from orderloom.sources.tables import BY_ORDER_MONTH, Table
from orderloom.sources.warehouse import (
    SILVER,
    AnyTable,
    AnyWarehouse,
    CatalogOptions,
    Warehouse,
    open_warehouse,
)


def silver_orders(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Overwrite the silver table with the cleansed raw orders and return its contents."""
    table = silver_table(open_warehouse(spark, output_dir, **options))
    table.replace(cleanse(inputs.validated_raw_orders(spark, source_dir)))
    return table.read()


def silver_table(warehouse: AnyWarehouse) -> AnyTable:
    """Return the unpartitioned silver table for full rebuilds, which write directly after their single shuffle."""
    return warehouse.table(SILVER, "orders")


def monthly_silver_table(warehouse: Warehouse, history: DataFrame) -> Table:
    """Return the silver table partitioned by order month, so that loads and merges only touch affected months.

    The table is repartitioned once after a full rebuild, or initialised from `history` if it does not exist.
    """
    table = warehouse.table(SILVER, "orders", BY_ORDER_MONTH)
    if not table.exists():
        table.replace(table.gathered(history))
    elif not table.is_partitioned():
        table.replace(table.gathered(table.read()))
    return table


def cleanse(raw: DataFrame) -> DataFrame:
    """Return one silver row per raw order with a valid id, date, email and phone.

    Deduplication uses the raw date string, so an order resent with a different date format appears
    twice; `repeated_order_ids` reports these. Invalid rows are filtered out before the single shuffle.
    """
    return to_silver(deduplicate_by_key(raw.where(is_valid_order()), ORDER_KEY))


def cleanse_with_prefilter(
    raw: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return the same rows as `cleanse`, shuffling only duplicate candidates.

    The trade-off is three scans of `raw`, the first of them eager, so it should be a stored table.
    Pass `find_duplicate_keys(raw, ORDER_KEY)` as `duplicate_keys` to skip the first scan.
    """
    candidates, unique_rows = split_duplicate_candidates(raw, ORDER_KEY, duplicate_keys)
    return cleanse(candidates).unionByName(
        to_silver(unique_rows.where(is_valid_order()))
    )


def to_silver(valid_orders: DataFrame) -> DataFrame:
    """Transform validated raw orders into the seventeen silver columns."""
    return valid_orders.select(*cleansed_columns().values()).withColumns(
        audit_columns()
    )
