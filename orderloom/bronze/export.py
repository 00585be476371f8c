"""Load the shop's bulk export into the bronze layer."""

import logging
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.sources import inputs
from orderloom.sources.warehouse import (
    BRONZE,
    AnyTable,
    AnyWarehouse,
    CatalogOptions,
    open_warehouse,
)

PREVIEW_ROWS = 20

logger = logging.getLogger(__name__)


def bronze_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Overwrite the bronze table with the unmodified raw export and return the table's contents."""
    table = get_bronze_table(open_warehouse(spark, output_dir, **options))
    load_export(inputs.validated_raw_orders(spark, source_dir), table)
    return table.read()


def orders_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview 20 arbitrary rows of the export without a full scan."""
    return inputs.raw_orders(spark, source_dir).limit(PREVIEW_ROWS)


def get_bronze_table(warehouse: AnyWarehouse) -> AnyTable:
    return warehouse.table(BRONZE, "orders")


def load_export(export: DataFrame, table: AnyTable, **metadata: Any) -> int:
    """Overwrite the table with the export and return the number of rows written.

    Raises `SchemaMismatchError` before writing anything if the export does not match the bronze schema.
    """
    table.replace(schemas.enforce_schema(export, schemas.BRONZE), **metadata)
    row_count = table.read().count()
    logger.info("loaded %d raw orders", row_count)
    return row_count
