"""Streaming hourly aggregation of newly placed orders."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, unix_micros, when

from orderloom.functions.dates import MICROS_PER_HOUR, period_start
from orderloom.functions.messages import booked_amount, is_insert
from orderloom.functions.numbers import total
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.upsert import Upsert
from orderloom.sources import inputs
from orderloom.sources.scratch import cached
from orderloom.sources.warehouse import GOLD, SILVER, Warehouse
from orderloom.streaming.base import (
    FeedStream,
    by_utc_day,
    by_utc_month,
    record_messages,
)

LATE_AFTER_HOURS = 24


def stream_hourly_bookings(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate new orders by hour. Messages more than a day late are counted and stored separately."""
    return HourlyBookings(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


class HourlyBookings(FeedStream):
    """Aggregates insert messages by UTC hour of `changed_at`. Late ones are counted separately and stored in `late`.

    Lateness is computed from `changed_at` and `received_at`, not from a watermark, so replays are deterministic.
    """

    name = "hourly_bookings"

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            warehouse.table(
                GOLD, self.name, by_utc_month("booking_month", "hour_start")
            ),
        )
        self.ledger = warehouse.table(
            SILVER, f"{self.name}_messages", by_utc_day("changed_date", "changed_at")
        )
        self.late = warehouse.table(
            SILVER, "late_bookings", by_utc_month("changed_month", "changed_at")
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.where(is_insert() & col("order_id").isNotNull())

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Record the messages, then recompute the affected days from the ledger and upsert their hourly totals."""
        run_concurrently(
            batch.sparkSession,
            lambda: record_messages(batch.where(_is_late()), self.late),
            lambda: record_messages(
                batch.select("message_id", "changed_at", "received_at", "amount"),
                self.ledger,
            ),
        )
        with cached(
            bookings_by_hour(self.ledger.read(self.ledger.partitions_of(batch)))
        ) as hourly_totals:
            Upsert(hourly_totals.select("hour_start"), hourly_totals).write_to(
                self.table
            )


def bookings_by_hour(messages: DataFrame) -> DataFrame:
    """Compute hourly booking metrics from already deduplicated insert messages."""
    return messages.groupBy(
        period_start("changed_at", MICROS_PER_HOUR).alias("hour_start")
    ).agg(
        count_if(~_is_late()).alias("booked_orders"),
        total(when(~_is_late(), booked_amount())).alias("booked_amount"),
        count_if(_is_late()).alias("late_orders"),
    )


def _is_late() -> Column:
    return (
        unix_micros("received_at") - unix_micros("changed_at")
        > LATE_AFTER_HOURS * MICROS_PER_HOUR
    )
