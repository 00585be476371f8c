"""Incremental mart refresh after a merge. Only days and customers with a changed order are updated.

Distinct counts, first dates and last dates cannot be updated from a delta, so each affected key is
recomputed from its orders. This also makes the refresh idempotent.
"""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    to_date,
    when,
    xxhash64,
    year,
)

from orderloom.changes.merge import build_feed_upsert
from orderloom.functions.orders import sales
from orderloom.gold.marts import sales_by_customer, sales_by_day
from orderloom.gold.refresh import CUSTOMER_CLV, DAILY_SALES
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.joins import semi_join, is_hot_key
from orderloom.operators.upsert import Upsert
from orderloom.session import shuffle_partitions
from orderloom.sources import inputs
from orderloom.sources.literals import literal_dataframe
from orderloom.sources.scratch import cached, materialise_to_parquet
from orderloom.sources.tables import Partitioning, Table
from orderloom.sources.warehouse import GOLD, Warehouse

MIN_DEFAULT_BUCKETS = 16
_BUCKET_COLUMN_PREFIX = "customer_bucket_of_"

BY_ORDER_YEAR = Partitioning("order_year", lambda: year("order_date"))


def daily_sales_incremental(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the daily sales mart, recompute the days affected by the feed, and return it with those days flagged."""
    orders = inputs.validated_order_history(spark, source_dir)
    feed = inputs.order_feed(spark, source_dir)
    mart = get_daily_mart(Warehouse(spark, output_dir))
    _, change = run_concurrently(
        spark,
        lambda: mart.replace(sales_by_day(orders)),
        lambda: build_feed_upsert(feed, orders),
    )
    days = refresh_days(mart, orders, change)
    return mart.read().withColumn("was_refreshed", _is_order_date_in(days))


def customer_clv_incremental(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the lifetime value mart, recompute the customers affected by the feed, and return the changes."""
    orders = inputs.validated_order_history(spark, source_dir)
    feed = inputs.order_feed(spark, source_dir)
    mart = get_customer_mart(Warehouse(spark, output_dir), buckets)
    clv_df = mart.gathered(sales_by_customer(orders))
    _, change = run_concurrently(
        spark, lambda: mart.replace(clv_df), lambda: build_feed_upsert(feed, orders)
    )
    return refresh_customers(mart, orders, change)


def get_daily_mart(warehouse: Warehouse) -> Table:
    return warehouse.table(GOLD, DAILY_SALES.name, BY_ORDER_YEAR)


def get_customer_mart(warehouse: Warehouse, buckets: int | None = None) -> Table:
    """Return the lifetime value mart, hash-partitioned by customer so a refresh rewrites only affected buckets.

    The bucket count is encoded in the partition directory names and reused unless `buckets` overrides it.
    It should be several times the number of customers affected by a feed. For a new mart, the default is
    based on the session's shuffle partition count.
    """
    stored_buckets = (
        CUSTOMER_CLV.table(warehouse).partition_column() or ""
    ).removeprefix(_BUCKET_COLUMN_PREFIX)
    default_buckets = (
        int(stored_buckets)
        if stored_buckets.isdigit()
        else max(shuffle_partitions(warehouse.spark), MIN_DEFAULT_BUCKETS)
    )
    n_buckets = buckets or default_buckets
    by_bucket = Partitioning(
        f"{_BUCKET_COLUMN_PREFIX}{n_buckets}",
        lambda: pmod(xxhash64("customer_id"), lit(n_buckets)),
    )
    return warehouse.table(GOLD, CUSTOMER_CLV.name, by_bucket)


def refresh_days(
    mart: Table, orders: DataFrame, change: Upsert, **notes: Any
) -> list[str]:
    """Update the daily sales mart for a change to `orders`, and return the days that lose or gain an order."""
    with change.matched(orders, col("order_date").cast("string")) as (
        matched,
        affected_keys,
    ):
        # The list is bounded by the number of calendar days, and a literal filter enables file skipping.
        days = sorted(day for (day,) in affected_keys.collect() if day)
        keys = literal_dataframe(mart.spark, zip(days), "day string").select(
            to_date("day").alias("order_date")
        )
        with cached(
            sales_by_day(
                matched.applied_to(sales(orders).where(_is_order_date_in(days)))
            )
        ) as recomputed_df:
            Upsert(keys, recomputed_df).write_to(mart, **notes)
    return days


def refresh_customers(
    mart: Table, orders: DataFrame, change: Upsert, **notes: Any
) -> DataFrame:
    """Update the lifetime value mart for a change to `orders`, and return the `diff_customer_values` result."""
    with change.matched(orders, col("customer_id")) as (matched, affected_keys):
        customers = materialise_to_parquet(affected_keys.toDF("customer_id"))
        affected_sales = semi_join(
            sales(orders), customers, is_hot_key(orders, "customer_id")
        )
        mart_upsert = Upsert(
            customers,
            materialise_to_parquet(
                sales_by_customer(matched.applied_to(affected_sales))
            ),
        )
    old_df = mart_upsert.displaced(mart.read())
    mart_upsert.write_to(mart, **notes)
    return diff_customer_values(old_df, mart_upsert.rows)


def diff_customer_values(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the customers whose order count or lifetime value differs between two versions of the mart."""
    measures = {
        "orders": "total_orders",
        "value": "lifetime_value",
        "segment": "customer_segment",
    }

    def select_prefixed(mart: DataFrame, prefix: str) -> DataFrame:
        columns = {"customer": "customer_id", **measures}
        return mart.select(
            [col(column).alias(f"{prefix}_{name}") for name, column in columns.items()]
        )

    def is_equal(name: str) -> Column:
        return col(f"old_{name}").eqNullSafe(col(f"new_{name}"))

    joined_df = select_prefixed(old_df, "old").join(
        select_prefixed(new_df, "new"), is_equal("customer"), "full"
    )
    change_kind = (
        when(isnull("old_orders"), "added")
        .when(isnull("new_orders"), "removed")
        .otherwise("changed")
    )
    return joined_df.where(~(is_equal("orders") & is_equal("value"))).select(
        coalesce("old_customer", "new_customer").alias("customer_id"),
        change_kind.alias("change_kind"),
        *[f"{prefix}_{name}" for name in measures for prefix in ("old", "new")],
    )


def _is_order_date_in(days: list[str]) -> Column:
    """Build an IN predicate on `order_date` as SQL text, which takes one JVM call instead of several per day."""
    # Predicate pushdown mishandles dates in the Gregorian cutover gap; a string comparison is not pushed down.
    cast_type = "string" if any(day.startswith("1582-10") for day in days) else "date"
    literals = ", ".join(f"{cast_type}('{day}')" for day in days)
    return expr(f"{cast_type}(order_date) IN ({literals})") if days else lit(False)
