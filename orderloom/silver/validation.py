"""Data quality checks for a stored silver table, which manual edits and old loads can leave invalid."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    count,
    count_if,
    when,
)

from orderloom import schemas
from orderloom.functions.contacts import is_email, is_phone
from orderloom.operators.joins import is_hot_key, lookup_join
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet
from orderloom.sources.warehouse import SILVER, AnyTable, Warehouse


def silver_validation(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the stored silver rows that fail each check and write them to a violations table."""
    orders = inputs.validated_order_history(spark, source_dir)
    return validate(
        orders, Warehouse(spark, output_dir).table(SILVER, "orders_violations")
    )


def validate(orders: DataFrame, violations_table: AnyTable) -> DataFrame:
    """Write the failing rows to `violations_table` and return one summary row per check.

    Raises `SchemaMismatchError` if `orders` does not match the silver schema.
    """
    violations_table.replace(
        find_violations(schemas.enforce_schema(orders, schemas.SILVER))
    )
    checks = list(_failure_conditions())
    counts = violations_table.read().agg(
        *[count_if(array_contains("failed_checks", c)).alias(c) for c in checks]
    )
    report = counts.unpivot([], checks, "check_name", "failed_rows")
    return report.withColumns(
        {
            "total_rows": orders.agg(count("*")).scalar(),
            "passed": col("failed_rows") == 0,
        }
    )


def find_violations(orders: DataFrame) -> DataFrame:
    """Return the rows that fail any check, with the names of those checks in `failed_checks`."""
    keys = orders.groupBy(*schemas.ORDER_KEY).agg((count("*") > 1).alias("_repeated"))
    duplicate_keys = materialise_to_parquet(keys.where("_repeated"))
    conditions = _failure_conditions()
    flagged = lookup_join(
        orders,
        duplicate_keys,
        schemas.ORDER_KEY,
        "left",
        is_hot_key(orders, *schemas.ORDER_KEY),
    )
    violations = flagged.where(reduce(operator.or_, conditions.values()))
    failed_checks = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return violations.select(*orders.columns, failed_checks.alias("failed_checks"))


def _failure_conditions() -> dict[str, Column]:
    return {
        "quantity": col("quantity") < 1,
        "amount": col("amount") < 0,
        "email": ~is_email(col("email")),
        "phone": ~is_phone(col("phone")),
        "delivery_flag": col("delivery_before_order")
        != (col("order_date") > col("delivery_date")),
        "unique_key": col("_repeated").isNotNull(),
    }
