"""Lateness metrics for the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, unix_micros

from orderloom.functions.dates import MICROS_PER_DAY, MICROS_PER_HOUR, to_utc_date
from orderloom.operators.ordered import OrderedGroups
from orderloom.sources import inputs


def feed_lateness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report late, out-of-order and redelivered messages by day, to show how long live metrics take to stabilise."""
    return compute_daily_lateness(inputs.order_feed(spark, source_dir))


def compute_daily_lateness(feed: DataFrame) -> DataFrame:
    """Return lateness metrics per UTC day. A message is out of order if a later change to its order arrived first."""
    messages = feed.groupBy("message_id", "order_id", "received_at", "changed_at").agg(
        count("*").alias("copies")
    )
    # Break ties on change time, so that simultaneous arrivals are not out of order relative to each other.
    arrivals = OrderedGroups.of(
        messages, ["order_id"], ["received_at", "changed_at", "message_id"]
    )
    with_latest_change = arrivals.running_max("latest_change_seen", "changed_at").rows()
    is_out_of_order = col("order_id").isNotNull() & (
        col("latest_change_seen") > col("changed_at")
    )
    delay = unix_micros("received_at") - unix_micros("changed_at")
    return with_latest_change.groupBy(
        to_utc_date("received_at").alias("received_date")
    ).agg(
        count("*").alias("message_count"),
        F.sum(col("copies") - 1).alias("redelivered_rows"),
        count_if(delay > MICROS_PER_HOUR).alias("late_over_hour"),
        count_if(delay > MICROS_PER_DAY).alias("late_over_day"),
        F.max(delay).alias("max_delay_micros"),
        count_if(is_out_of_order).alias("out_of_order"),
    )
