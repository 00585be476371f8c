"""Upsert the change feed into silver and build a change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    when,
    xxhash64,
)

from orderloom import schemas
from orderloom.functions.cleansing import is_valid_order
from orderloom.functions.messages import MESSAGE_SORT_COLUMNS, is_delete
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.operators.joins import is_hot_key, lookup_join
from orderloom.operators.sieve import BloomFilter
from orderloom.operators.upsert import Upsert
from orderloom.silver.orders import to_silver, monthly_silver_table
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet
from orderloom.sources.warehouse import Warehouse


def silver_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each order's latest message to silver in a single commit and return the updated table."""
    table = monthly_silver_table(
        Warehouse(spark, output_dir), inputs.validated_order_history(spark, source_dir)
    )
    build_feed_upsert(inputs.order_feed(spark, source_dir), table.read()).write_to(
        table
    )
    return table.read()


def silver_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the net effect of merging the feed on each order: row counts, amount delta and changed columns."""
    existing = inputs.order_history(spark, source_dir)
    return build_change_log(
        existing, build_feed_upsert(inputs.order_feed(spark, source_dir), existing)
    )


def filter_valid_messages(feed: DataFrame) -> DataFrame:
    """Return valid messages. Deletes only need an order id; all others must pass silver validation."""
    return feed.where(col("order_id").isNotNull() & (is_delete() | is_valid_order()))


def get_latest_messages(feed: DataFrame) -> DataFrame:
    """Return the latest valid message for each order."""
    valid_messages = filter_valid_messages(feed).select(
        *MESSAGE_SORT_COLUMNS, "change_type", *schemas.BRONZE.names
    )
    return deduplicate_by_key(valid_messages, ["order_id"], F.max)


def build_feed_upsert(feed: DataFrame, existing: DataFrame) -> Upsert:
    """Build the silver upsert: an order's latest valid message deletes all its rows or replaces them with one row."""
    latest, has_hot_key = run_concurrently(
        feed.sparkSession,
        lambda: materialise_to_parquet(get_latest_messages(feed)),
        lambda: is_hot_key(existing, "order_id"),
    )
    return Upsert(
        keys=latest.select("order_id"),
        rows=to_silver(latest.where(~is_delete())),
        hot=has_hot_key,
    )


def build_change_log(existing: DataFrame, upsert: Upsert) -> DataFrame:
    """Return one row per order id that the upsert inserts, deletes or updates, ignoring audit columns.

    The merged table is never materialised. Ids are matched first, and only the matched existing rows are
    compared with their replacements. A Bloom filter on those ids prunes other rows before the comparison's shuffles.
    """
    value_columns = [name for name in schemas.ORDER_COLUMNS if name != "order_id"]
    matched_ids = materialise_to_parquet(
        upsert.displaced(existing.select("order_id")).distinct()
    )
    id_hash = xxhash64("order_id")
    bloom_filter = BloomFilter(matched_ids.select(id_hash))
    old_rows, _ = bloom_filter.split(existing, id_hash)
    new_rows, _ = bloom_filter.split(
        upsert.rows.select("order_id", struct(*value_columns).alias("new")), id_hash
    )
    replacements = matched_ids.join(new_rows, "order_id", "left")
    change_flags = [
        (col("new").isNotNull() & ~col(c).eqNullSafe(col("new")[c])).alias(c)
        for c in value_columns
    ]
    removals = lookup_join(old_rows, replacements, ["order_id"], hot=upsert.hot).select(
        "order_id",
        lit(True).alias("is_old"),
        (-col("amount").cast("long")).alias("delta"),
        *change_flags
    )
    additions = upsert.rows.select(
        "order_id", lit(True).alias("is_new"), col("amount").alias("delta")
    )
    order_diffs = (
        removals.unionByName(additions, allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            count_if("is_old").alias("old_rows"),
            count_if("is_new").alias("new_rows"),
            F.sum("delta").alias("amount_delta"),
            concat_ws(
                ",", *[when(bool_or(name), name) for name in value_columns]
            ).alias("changed_columns"),
        )
    )
    change_kind = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "removed")
        .otherwise("changed")
    )
    changed = order_diffs.where(
        (col("old_rows") != col("new_rows")) | (col("changed_columns") != "")
    )
    return changed.select(
        "order_id", change_kind.alias("change_kind"), *order_diffs.columns[1:]
    )
