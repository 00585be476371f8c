"""Data quality monitoring and alerting for the order feed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, window
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.cleansing import get_validation_checks
from orderloom.functions.messages import is_delete
from orderloom.operators.upsert import Upsert
from orderloom.session import SHUFFLE_PARTITIONS_KEY, temporary_setting
from orderloom.sources import inputs
from orderloom.sources.scratch import cached
from orderloom.sources.warehouse import GOLD, Warehouse
from orderloom.streaming.base import FeedStream, by_utc_month

PERIOD, PERIOD_STEP = "6 hours", "1 hour"
ALERT_THRESHOLD = 0.25
COUNT_BY_CHECK = {
    "order_id": "missing_ids",
    "order_date": "bad_dates",
    "email": "bad_emails",
    "phone": "bad_phones",
}
STATE_PARTITIONS = 4

logger = logging.getLogger(__name__)


def stream_quality_monitor(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count invalid incoming orders over six-hour sliding windows, and alert when they exceed 25%."""
    return QualityMonitor(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


class QualityMonitor(FeedStream):
    """Count validation failures per arrival-time window, including duplicate messages.

    The streaming state holds one row of counts per hour.
    """

    name = "feed_quality"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            warehouse.table(
                GOLD, self.name, by_utc_month("period_month", "period_start")
            ),
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        failure_flags = [
            (~is_valid).alias(COUNT_BY_CHECK[name])
            for name, is_valid in get_validation_checks().items()
        ]
        flagged = feed.where(~is_delete()).select("received_at", *failure_flags)
        rejected_count = count_if(greatest(*COUNT_BY_CHECK.values()))
        window_counts = flagged.groupBy(window("received_at", PERIOD, PERIOD_STEP)).agg(
            count("*").alias("row_count"),
            *[count_if(name).alias(name) for name in COUNT_BY_CHECK.values()],
            rejected_count.alias("rejected_rows"),
            (rejected_count > count("*") * ALERT_THRESHOLD).alias("is_alert"),
        )
        return window_counts.select(
            col("window.start").alias("period_start"), *window_counts.columns[1:]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the new totals of the windows that changed, and log any alerts."""
        with cached(batch) as window_counts:
            Upsert(window_counts.select("period_start"), window_counts).write_to(
                self.table
            )
            if alert_count := window_counts.where("is_alert").count():
                logger.warning(
                    "over %.0f%% of incoming orders are defective in %d periods",
                    100 * ALERT_THRESHOLD,
                    alert_count,
                )

    def start(
        self, feed: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with few shuffle partitions, since each has a state store and the state is small."""
        with temporary_setting(
            feed.sparkSession, SHUFFLE_PARTITIONS_KEY, str(STATE_PARTITIONS)
        ):
            return super().start(feed, trigger_interval)
