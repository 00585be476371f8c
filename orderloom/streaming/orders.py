"""Streams that maintain the current state of each order and the daily sales derived from it.

Spark's keyed state holds each order's latest message and every week partition the order has belonged to.
A micro-batch therefore contains only orders that received a message, and reads only their partitions.
There is no watermark, so late messages are never dropped. A deleted order stays in the state as a
tombstone so that older messages cannot restore it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, isnotnull, struct, when, xxhash64

from orderloom import schemas
from orderloom.changes.merge import filter_valid_messages
from orderloom.functions.cleansing import cleansed_columns
from orderloom.functions.messages import MESSAGE_SORT_COLUMNS, is_delete
from orderloom.functions.orders import sales
from orderloom.gold.marts import sales_by_day
from orderloom.operators.upsert import Upsert
from orderloom.sources import inputs
from orderloom.sources.scratch import cached
from orderloom.sources.warehouse import GOLD, SILVER, Warehouse
from orderloom.streaming.base import StatefulStream, by_week, collect_week_partitions

BY_ORDER_WEEK = by_week("order_week", lambda: col("order_date"))

_SALE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "quantity",
    "amount",
    "status",
    "is_refund",
)


def stream_silver_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a current snapshot of the source orders, applying the silver cleansing rules."""
    return CurrentOrders(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


def stream_daily_sales(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update daily sales between batch runs; a return, correction or delete reverses the original sale."""
    return LiveDailySales(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


class CurrentOrders(StatefulStream):
    """Maintain one cleansed row per non-deleted order, with the ID and timestamp of its source message."""

    name = "current_orders"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, warehouse.table(SILVER, self.name, BY_ORDER_WEEK))

    def prepare(self, feed: DataFrame) -> DataFrame:
        return _latest_versions(
            feed, [*schemas.ORDER_COLUMNS, "message_id", "changed_at"]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            Upsert(
                updates.select("order_id"), _active_orders(updates)
            ).write_to_partitions(self.table, collect_week_partitions(updates))


class LiveDailySales(StatefulStream):
    """Maintain the daily sales mart.

    Distinct customer counts cannot be updated from deltas, so order-level sales are stored as well.
    """

    name = "live_daily_sales"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, warehouse.table(GOLD, self.name))
        self.sales = warehouse.table(SILVER, f"{self.name}_orders", BY_ORDER_WEEK)

    def prepare(self, feed: DataFrame) -> DataFrame:
        return _latest_versions(feed, _SALE_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as updates:
            weeks = collect_week_partitions(updates)
            Upsert(
                updates.select("order_id"), sales(_active_orders(updates))
            ).write_to_partitions(self.sales, weeks)
        daily_sales = sales_by_day(self.sales.read(weeks))
        if self.table.exists():
            daily_sales = daily_sales.unionByName(
                self.table.read().where(~BY_ORDER_WEEK.value().isin(weeks))
            )
        self.table.replace(daily_sales.hint("rebalance"))


def _latest_versions(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the latest version of each `order_id`.

    `order` holds the cleansed `columns` of the latest message, or null for a delete.
    `weeks` lists every week partition the order has belonged to.
    """
    cleansed = filter_valid_messages(feed).select(
        "change_type", *MESSAGE_SORT_COLUMNS, *cleansed_columns().values()
    )
    version = struct(
        *MESSAGE_SORT_COLUMNS, when(~is_delete(), struct(*columns)).alias("order")
    )
    weeks = collect_set(BY_ORDER_WEEK.value())
    # This is a sort-based aggregate and IDs with a common prefix sort slowly; a leading hash resolves most comparisons.
    by_order = cleansed.groupBy(xxhash64("order_id").alias("hash"), "order_id")
    return by_order.agg(F.max(version)["order"].alias("order"), weeks.alias("weeks"))


def _active_orders(versions: DataFrame) -> DataFrame:
    return versions.where(isnotnull("order")).select("order.*")
