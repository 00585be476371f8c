"""Track order deadlines by matching placed orders with their closing events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    date_add,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    transform,
    unix_micros,
    when,
    xxhash64,
)

from orderloom.functions.dates import MICROS_PER_HOUR, to_utc_date
from orderloom.functions.messages import is_delete, is_insert, order_state
from orderloom.operators.joins import lookup_join
from orderloom.operators.upsert import Upsert
from orderloom.sources import inputs
from orderloom.sources.scratch import cached
from orderloom.sources.warehouse import GOLD, SILVER, Warehouse
from orderloom.streaming.base import (
    StatefulStream,
    by_week,
    collect_week_partitions,
    week_number,
)

DEADLINE_HOURS = 240
CLOSING_STATUSES = ("delivered", "cancelled", "returned")

BY_PLACED_WEEK = by_week("placed_week", lambda: to_utc_date("placed_at"))
BY_CLOSING_WEEK = by_week("closing_week", lambda: to_utc_date("closing"))

_EVENT_CLOCK_KEY = "latest_change_micros"


def stream_overdue_orders(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag orders that are still open ten days after placement, for customer support."""
    return OrderDeadlines(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


class OrderDeadlines(StatefulStream):
    """Classify each placed order as 'closed' (by its deadline), 'overdue' or 'waiting'.

    The streaming state per order has a fixed size: the first insert time and the first and last closing
    times. These determine the outcome unless the order has closing events both before and after placement.
    Only then is the `closings` table read, and only the week partitions up to the order's deadline.
    """

    name = "order_deadlines"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, warehouse.table(GOLD, self.name, BY_PLACED_WEEK))
        self.closings = warehouse.table(
            SILVER, f"{self.name}_closings", BY_CLOSING_WEEK
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Aggregate to one summary row per order (null `closing`), plus one row per distinct closing time."""
        is_closing = is_delete() | order_state().isin(*CLOSING_STATUSES)
        changed_at = col("changed_at")
        events = feed.withColumns(
            {
                "placed_at": when(is_insert(), changed_at),
                "closed": when(is_closing, changed_at),
            }
        )
        exploded = events.withColumn(
            "closing", explode(array_distinct(array(lit(None), "closed")))
        )
        return exploded.groupBy(
            xxhash64("order_id").alias("hash"), "order_id", "closing"
        ).agg(
            F.min("placed_at").alias("placed_at"),
            F.min("closed").alias("first_closing"),
            F.max("closed").alias("last_closing"),
            F.max(unix_micros("changed_at")).alias("clock"),
            collect_set(BY_PLACED_WEEK.value()).alias("weeks"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Append closing events and upsert the changed orders.

        A replayed batch appends duplicates to `closings`, which does not affect the earliest closing time.
        """
        with cached(batch) as updates:
            (max_event_micros,) = updates.agg(
                greatest(F.max("clock"), self._clock())
            ).first()
            valid_updates = updates.dropna(subset="order_id")
            self.closings.append(
                self.closings.gathered(
                    valid_updates.select("order_id", "closing").dropna()
                )
            )
            self.closings.compact()
            placed_orders = valid_updates.where(
                isnull("closing") & isnotnull("placed_at")
            )
            upsert = Upsert(
                placed_orders.select("order_id"), self._matched(placed_orders)
            )
            upsert.write_to_partitions(
                self.table,
                collect_week_partitions(placed_orders),
                **{_EVENT_CLOCK_KEY: max_event_micros},
            )

    def read(self) -> DataFrame:
        """Derive `outcome` at read time, so an order becomes overdue without being rewritten."""
        is_overdue = self._clock() > _deadline_micros()
        outcome = (
            when(isnotnull("closed_at"), "closed")
            .when(is_overdue, "overdue")
            .otherwise("waiting")
        )
        return self.table.read().withColumn("outcome", outcome)

    def _matched(self, placed_orders: DataFrame) -> DataFrame:
        """Return each order with `closed_at`, its earliest closing time between placement and the deadline."""
        ambiguous = placed_orders.where(
            "first_closing < placed_at AND placed_at < last_closing"
        ).select("order_id", "placed_at")
        day_offsets = sequence(lit(0), lit(DEADLINE_HOURS // 24 + 1))
        weeks = transform(
            day_offsets,
            lambda offset: week_number(date_add(to_utc_date("placed_at"), offset)),
        )
        stored_closings = lookup_join(
            self.closings.read(
                collect_week_partitions(ambiguous.withColumn("weeks", weeks))
            ),
            ambiguous,
            ["order_id"],
        )
        state_closings = placed_orders.select(
            "order_id", "placed_at", explode(array("first_closing", "last_closing"))
        )
        closings = state_closings.toDF("order_id", "placed_at", "closing").unionByName(
            stored_closings
        )
        within_deadline = unix_micros("closing").between(
            unix_micros("placed_at"), _deadline_micros()
        )
        closed_at = F.min(when(within_deadline, col("closing")))
        return closings.groupBy("order_id", "placed_at").agg(
            closed_at.alias("closed_at")
        )

    def _clock(self) -> Column:
        """Return the maximum event time seen in the feed, which is used as the current time."""
        return lit(self.table.notes().get(_EVENT_CLOCK_KEY)).cast("long")


def _deadline_micros() -> Column:
    return unix_micros("placed_at") + DEADLINE_HOURS * MICROS_PER_HOUR
