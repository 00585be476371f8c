"""Customer data erasure across all tables that contain contact details.

All names, emails and phones are redacted from a requester's own rows. Their valid emails and phones are also
redacted from all other rows, such as their guest orders. Valid contacts are replaced with valid placeholders and
invalid contacts with invalid ones, so the same orders pass validation as before and no mart changes.
"""

import logging
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    grouping,
    isnotnull,
    lit,
    sha2,
    when,
    xxhash64,
)

from orderloom.bronze.export import get_bronze_table
from orderloom.functions.contacts import (
    extract_digits,
    is_email,
    is_phone,
    normalise_email,
)
from orderloom.functions.orders import is_sale
from orderloom.gold.refresh import MARTS, Mart
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.duplicates import find_duplicate_keys
from orderloom.operators.joins import semi_join, lookup_join
from orderloom.operators.sieve import BloomFilter
from orderloom.schemas import ORDER_KEY
from orderloom.silver.orders import cleanse_with_prefilter, silver_table
from orderloom.silver.quarantine import (
    quarantine_table,
    rejected_rows,
    dropped_duplicates,
)
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import BRONZE, SILVER, Warehouse

ERASED = "erased"
PLACEHOLDERS = {"email": "erased@erased.invalid", "phone": "000000000000"}
SHOWN_COLUMNS = ("order_id", "customer_id", "amount", "full_name", "email", "phone")

# Marts whose row count and control total can be derived from amounts summed by status, refund flag and this column.
SUBTOTAL_COLUMNS = {
    "daily_sales": "order_date",
    "monthly_trend": "order_date",
    "status_summary": "order_date",
    "product_performance": "product_name",
    "city_performance": "city",
    "payment_analysis": "payment_method",
}

logger = logging.getLogger(__name__)


def customer_erasure(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the six tables that contain contact details, apply all erasure requests, and return the resulting rows.

    Unredacted files written by this run are deleted. Those left by earlier runs are logged in a warning.
    """
    tables = _stored_tables(Warehouse(spark, output_dir), source_dir)
    totals_before = _mart_totals(_orders_before_erasure(tables))
    erase_contacts(
        tables, inputs.read_with_schema(spark, source_dir, inputs.ERASURE_REQUESTS)
    )
    if _mart_totals(_orders_after_erasure(tables)) != totals_before:
        raise ValueError(
            "erasing contacts has changed the marts; the versions before it are kept"
        )
    for table in tables.values():
        table.discard_own_retired()
        if remaining_folders := table.retired_folders():
            logger.warning(
                "these folders of earlier runs may still hold erased contacts: %s",
                ", ".join(remaining_folders),
            )
    report_dfs = [
        table.read().select(
            lit(name).alias("table_name"),
            *set(SHOWN_COLUMNS).intersection(table.columns()),
        )
        for name, table in tables.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    ).select("table_name", *SHOWN_COLUMNS)


def erase_contacts(tables: Mapping[str, Table], requests: DataFrame) -> None:
    """Rewrite each table with the requesters' contacts redacted. All tables are scanned before any is modified.

    A Bloom filter prefilters rows ahead of the exact joins, which avoids a full-table shuffle when the
    requesters or their contacts are too large to broadcast.
    """
    requesters = materialise_to_parquet(
        requests.select("customer_id").dropna().distinct()
    )
    all_contacts = reduce(
        DataFrame.union,
        [
            table.read().select("customer_id", *PLACEHOLDERS)
            for table in tables.values()
        ],
    )
    customer_hash = xxhash64("customer_id")
    contact_hashes = _prefilter_hashes()
    requester_hashes = requesters.select(customer_hash)
    candidate_contacts, _ = BloomFilter(requester_hashes).split(
        all_contacts, customer_hash
    )
    valid_hashes = {
        f"{name}_trace": when(isnotnull(f"{name}_hash"), expr)
        for name, expr in contact_hashes.items()
    }
    requester_contacts = (
        semi_join(candidate_contacts, requesters)
        .withColumns(_contact_fingerprints())
        .withColumns(valid_hashes)
    )
    hashed_contacts = materialise_to_parquet(
        requester_contacts.drop(*all_contacts.columns).distinct()
    )
    bloom_filter = BloomFilter(
        reduce(
            DataFrame.union,
            [hashed_contacts.select(name) for name in valid_hashes],
            requester_hashes,
        )
    )
    fingerprints = {
        name: materialise_to_parquet(
            hashed_contacts.select(f"{name}_hash").dropna().distinct()
        )
        for name in PLACEHOLDERS
    }

    # Rewrite tables sequentially, since each rewrite builds several broadcasts.
    for table in tables.values():
        candidates, unaffected = bloom_filter.split(
            table.read(), customer_hash, *contact_hashes.values()
        )
        table.replace(
            table.gathered(
                unaffected.unionByName(
                    _redact_contacts(candidates, requesters, fingerprints)
                )
            ),
            **table.notes(),
        )


def _contact_fingerprints() -> dict[str, Column]:
    """Return SHA-256 join keys, null for invalid contacts. Hashing keeps plaintext out of intermediate files."""
    email, phone = col("email"), col("phone")
    return {
        "email_hash": when(is_email(email), sha2(normalise_email(email), 256)),
        "phone_hash": when(is_phone(phone), sha2(extract_digits(phone), 256)),
    }


def _prefilter_hashes() -> dict[str, Column]:
    """Return contact hashes for the Bloom filter: cheaper than the fingerprints, and equal whenever those match."""
    return {
        "email": xxhash64(normalise_email(col("email"))),
        "phone": xxhash64(extract_digits(col("phone"))),
    }


def _redact_contacts(
    df: DataFrame, requesters: DataFrame, fingerprints: Mapping[str, DataFrame]
) -> DataFrame:
    requester_flags = requesters.withColumn("asked", lit(True))
    joined = lookup_join(
        df.withColumns(_contact_fingerprints()),
        requester_flags,
        ["customer_id"],
        "left",
    )
    redacted_columns = {
        name: when(col("asked") & isnotnull(name), ERASED).otherwise(col(name))
        for name in {"full_name", *PLACEHOLDERS}.intersection(df.columns)
    }
    for name, placeholder in PLACEHOLDERS.items():
        joined = lookup_join(
            joined,
            fingerprints[name].withColumn(f"new_{name}", lit(placeholder)),
            [f"{name}_hash"],
            "left",
        )
        redacted_columns[name] = coalesce(f"new_{name}", redacted_columns[name])
    return joined.withColumns(redacted_columns).select(df.columns)


def _stored_tables(warehouse: Warehouse, source_dir: str) -> dict[str, Table]:
    def get_target_and_source(layer: str, name: str) -> tuple[Table, DataFrame]:
        return warehouse.table(layer, name), inputs.read_validated(
            warehouse.spark, source_dir, name
        )

    raw = inputs.validated_raw_orders(warehouse.spark, source_dir)
    duplicate_keys = find_duplicate_keys(raw, ORDER_KEY)
    writes = {
        "bronze_orders": (get_bronze_table(warehouse), raw),
        "silver_orders": (
            silver_table(warehouse),
            cleanse_with_prefilter(raw, duplicate_keys),
        ),
        "silver_quarantine": (
            quarantine_table(warehouse),
            rejected_rows(raw).unionByName(dropped_duplicates(raw, duplicate_keys)),
        ),
        "order_history": get_target_and_source(SILVER, inputs.ORDER_HISTORY),
        "order_feed": get_target_and_source(BRONZE, inputs.ORDER_FEED),
        "customer_signups": get_target_and_source(BRONZE, inputs.CUSTOMER_SIGNUPS),
    }
    run_concurrently(
        warehouse.spark, *[partial(table.replace, df) for table, df in writes.values()]
    )
    return {name: table for name, (table, _) in writes.items()}


def _orders_before_erasure(tables: Mapping[str, Table]) -> DataFrame:
    """Union cleansed bronze, silver and the history. Silver was just built from bronze, so it is used for both."""
    duplicated_silver = (
        tables["silver_orders"]
        .read()
        .withColumn("layer", explode(lit([BRONZE, SILVER])))
        .drop("layer")
    )
    return duplicated_silver.unionByName(tables["order_history"].read()).drop(
        *PLACEHOLDERS
    )


def _orders_after_erasure(tables: Mapping[str, Table]) -> DataFrame:
    """Union bronze, silver and the history, re-cleansing bronze to verify that the same orders pass after redaction."""
    cleansed = materialise_to_parquet(
        cleanse_with_prefilter(tables["bronze_orders"].read()).drop(*PLACEHOLDERS)
    )
    stored_dfs = [
        tables[name].read().drop(*PLACEHOLDERS)
        for name in ("silver_orders", "order_history")
    ]
    return reduce(DataFrame.unionByName, stored_dfs, cleansed)


def _mart_totals(orders: DataFrame) -> list[tuple]:
    """Return each mart's row count and control total. Only marts that count orders or track customers scan all rows."""
    subtotals = _subtotals(orders)

    def compute_totals(mart: Mart) -> tuple:
        mart_df = mart.build(subtotals.get(mart.name, orders))
        return tuple(mart_df.agg(count("*"), F.sum(mart.control_column)).first())

    return run_concurrently(
        orders.sparkSession, *[partial(compute_totals, mart) for mart in MARTS]
    )


def _subtotals(orders: DataFrame) -> dict[str, DataFrame]:
    """Pre-aggregate the orders for each mart in `SUBTOTAL_COLUMNS` in a single scan, preserving the mart's totals.

    Columns that the totals do not depend on are null, so the result cannot be used for a mart's other metrics.
    """
    common_keys = ["status", "is_refund"]
    dimensions = sorted(set(SUBTOTAL_COLUMNS.values()))
    # Null out the dimensions of non-sale orders, which only contribute by status.
    keyed = orders.withColumns(
        {column: when(is_sale(), col(column)) for column in dimensions}
    )
    grouped = keyed.groupingSets(
        [[*common_keys, column] for column in dimensions], *common_keys, *dimensions
    )
    grouping_flags = [
        (grouping(column) == 0).alias(f"by_{column}") for column in dimensions
    ]
    subtotals = materialise_to_parquet(
        grouped.agg(F.sum("amount").alias("amount"), *grouping_flags)
    )
    null_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in orders.dtypes
        if name not in subtotals.columns
    }
    return {
        mart: subtotals.where(f"by_{column}").withColumns(null_columns)
        for mart, column in SUBTOTAL_COLUMNS.items()
    }
