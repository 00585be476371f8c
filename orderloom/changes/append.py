"""Append a new export to silver without rewriting existing data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, xxhash64

from orderloom.functions.cleansing import is_valid_order
from orderloom.functions.dates import format_month_number, month_number, read_order_date
from orderloom.functions.numbers import coalesce_zero
from orderloom.functions.orders import latest_order_date
from orderloom.operators.duplicates import (
    deduplicate_by_key,
    split_duplicate_candidates,
)
from orderloom.operators.joins import semi_join
from orderloom.operators.sieve import BloomFilter
from orderloom.schemas import ORDER_KEY
from orderloom.silver.orders import to_silver, monthly_silver_table
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import Warehouse

# Deduplication priority (the `standing` column): the row with the lowest value is kept for each order.
STORED, ADMITTED, REJECTED = range(3)


def silver_append_new_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the export's new orders to their monthly silver partitions and return a load report for every month."""
    table = monthly_silver_table(
        Warehouse(spark, output_dir), inputs.validated_order_history(spark, source_dir)
    )
    return append_new_orders(inputs.validated_raw_orders(spark, source_dir), table)


def append_new_orders(raw: DataFrame, table: Table) -> DataFrame:
    """Cleanse and append raw orders whose key (id, customer, date) is not in the table, and report by month.

    Existing orders enter deduplication as key-only rows that take priority over their duplicates in the export.
    Only duplicate candidates are shuffled for this step. Other rows are shuffled once, to write few files per month.
    `raw` is scanned four times, twice in full, so it should be a materialised table.
    """
    before = table.read()
    skipped = materialise_to_parquet(
        _find_existing_orders(raw.where(is_valid_order()), table)
    )
    existing_keys = skipped.select(
        lit(STORED), "order_id", "customer_id", "date_text"
    ).toDF("standing", *ORDER_KEY)
    # Rank invalid rows instead of filtering them out, so that duplicate detection reads only the key columns.
    incoming = raw.withColumn(
        "standing", when(is_valid_order(), ADMITTED).otherwise(REJECTED)
    )
    candidates, unique = split_duplicate_candidates(
        existing_keys.unionByName(incoming, allowMissingColumns=True), ORDER_KEY
    )
    new_orders = (
        deduplicate_by_key(candidates, ORDER_KEY)
        .unionByName(unique)
        .where(col("standing") == ADMITTED)
    )
    table.append(table.gathered(to_silver(new_orders)))
    return _build_load_report(before, skipped, table.read())


def _find_existing_orders(valid_orders: DataFrame, table: Table) -> DataFrame:
    """Return the key and raw `date_text` of each incoming order that is already in the table.

    Orders after the table's latest date cannot match, so only the partitions of the remaining orders are scanned.
    A Bloom filter on the incoming keys prunes non-matching existing keys before the join.
    """
    date_text = col("order_date")
    keys = valid_orders.select(*ORDER_KEY).withColumns(
        {"date_text": date_text, "order_date": read_order_date(date_text)}
    )
    incoming = materialise_to_parquet(
        keys.where(col("order_date") <= latest_order_date(table.read())).distinct()
    )
    existing = table.read(table.partitions_of(incoming)).select(*ORDER_KEY)
    key_hash = xxhash64(*ORDER_KEY)
    candidates, _ = BloomFilter(incoming.select(key_hash)).split(existing, key_hash)
    return semi_join(incoming, candidates.distinct())


def _build_load_report(
    before: DataFrame, skipped: DataFrame, after: DataFrame
) -> DataFrame:
    month = month_number("order_date").alias("month")
    row_count = count("*")
    monthly_totals = (
        after.groupBy(month)
        .agg(row_count.alias("rows_after"), F.sum("amount").alias("amount_after"))
        .join(before.groupBy(month).agg(row_count.alias("before")), "month", "left")
        .join(skipped.groupBy(month).agg(row_count.alias("skipped")), "month", "left")
    )
    return monthly_totals.select(
        format_month_number("month").alias("order_month"),
        coalesce_zero("before").alias("rows_before"),
        (col("rows_after") - coalesce_zero("before")).alias("rows_added"),
        coalesce_zero("skipped").alias("rows_skipped"),
        "rows_after",
        "amount_after",
    )
