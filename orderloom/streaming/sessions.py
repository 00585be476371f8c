"""Sessionize each customer's newly placed orders by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from orderloom.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    period_start,
    to_utc_date,
)
from orderloom.functions.messages import booked_amount, is_insert
from orderloom.operators.joins import lookup_join
from orderloom.operators.upsert import Upsert
from orderloom.sources import inputs
from orderloom.sources.scratch import cached
from orderloom.sources.tables import Partitioning
from orderloom.sources.warehouse import GOLD, SILVER, Warehouse
from orderloom.streaming.base import FeedStream, by_utc_day, unseen_messages

SESSION_GAP_MICROS = 30 * MICROS_PER_MINUTE

# Partition by days since the Unix epoch, so that partition values can be compared numerically.
BY_LAST_DAY = Partitioning("last_day", lambda: unix_date(to_utc_date("session_end")))


def stream_customer_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group incoming orders into customer sessions that end after 30 minutes of inactivity."""
    return CustomerSessions(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


class CustomerSessions(FeedStream):
    """Maintain all sessions, including open ones. A late message may extend a stored session or merge two.

    Spark's `session_window` would drop such messages once they fall behind the watermark.
    """

    name = "customer_sessions"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, warehouse.table(GOLD, self.name, BY_LAST_DAY))
        self.ledger = warehouse.table(
            SILVER, f"{self.name}_messages", by_utc_day("changed_date", "changed_at")
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        placed_orders = feed.where(is_insert() & col("customer_id").isNotNull())
        return placed_orders.select("message_id", "changed_at", "customer_id", "amount")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Add new orders to sessions, committing the batch ID with them so that a replay cannot double-count."""
        with cached(unseen_messages(batch, self.ledger)) as new_orders:
            if not self.table.exists():
                self.table.replace(
                    self.table.gathered(
                        merge_sessions(build_partial_sessions(new_orders))
                    ),
                    batch_id=batch_id,
                )
            elif self.table.notes()["batch_id"] != batch_id:
                self._extend(new_orders, batch_id)
            self.ledger.append(
                self.ledger.gathered(new_orders.select("message_id", "changed_at"))
            )
        self.ledger.compact()

    def _extend(self, new_orders: DataFrame, batch_id: int) -> None:
        """Recompute the sessions affected by the new orders, rewriting only their end-date partitions."""
        min_micros, max_micros = new_orders.select(
            unix_micros(F.min("changed_at")), unix_micros(F.max("changed_at"))
        ).first()
        if min_micros is None:
            return
        if not self.table.is_partitioned():
            self.table.replace(
                self.table.gathered(self.table.read()), **self.table.notes()
            )
        existing = self._sessions_during(
            min_micros - SESSION_GAP_MICROS, max_micros + SESSION_GAP_MICROS
        )
        time_ranges = new_orders.groupBy("customer_id").agg(
            F.min("changed_at").alias("first"), F.max("changed_at").alias("last")
        )
        within_gap = ~_exceeds_session_gap(
            "session_end", "first"
        ) & ~_exceeds_session_gap("last", "session_start")
        affected = (
            lookup_join(existing, time_ranges, ["customer_id"])
            .where(within_gap)
            .select(existing.columns)
        )
        with cached(affected), cached(
            merge_sessions(affected.unionByName(build_partial_sessions(new_orders)))
        ) as sessions:
            upsert = Upsert(affected.select("customer_id", "session_start"), sessions)
            partitions = self.table.partitions_of(affected.unionByName(sessions))
            upsert.write_to_partitions(self.table, partitions, batch_id=batch_id)

    def _sessions_during(self, start_micros: int, end_micros: int) -> DataFrame:
        """Read the stored sessions that overlap a time range, pruning partitions for earlier days."""
        partitions = {
            day
            for day in self.table.partitions()
            if int(day) >= start_micros // (24 * MICROS_PER_HOUR)
        }
        start = timestamp_micros(lit(start_micros))
        end = timestamp_micros(lit(end_micros))
        return self.table.read(partitions).where(
            (col("session_end") >= start) & (col("session_start") <= end)
        )


def build_partial_sessions(orders: DataFrame) -> DataFrame:
    """Pre-aggregate orders by customer and half-hour bucket, within which they always share a session.

    This limits even a hot key, such as a guest account, to one row per half hour.
    """
    half_hour = period_start("changed_at", SESSION_GAP_MICROS).alias("half_hour")
    partial_sessions = orders.groupBy("customer_id", half_hour).agg(
        F.min("changed_at").alias("session_start"),
        F.max("changed_at").alias("session_end"),
        count("*").alias("order_count"),
        F.sum(booked_amount()).alias("total_amount"),
    )
    return partial_sessions.drop("half_hour")


def merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each customer's partial or stored sessions that overlap or fall within the session gap."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_start")
    latest_end = F.max("session_end").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "after_pause", _exceeds_session_gap(latest_end, "session_start")
    )
    numbered = flagged.withColumn(
        "session", count_if("after_pause").over(customer_window)
    )
    sessions = numbered.groupBy("customer_id", "session").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("order_count").alias("order_count"),
        F.sum("total_amount").alias("total_amount"),
    )
    return sessions.drop("session")


def _exceeds_session_gap(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start) > SESSION_GAP_MICROS
