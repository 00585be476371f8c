"""Streaming ingestion of the raw change feed into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.dates import to_utc_date
from orderloom.sources import inputs
from orderloom.sources.warehouse import BRONZE, Warehouse
from orderloom.streaming.base import FeedStream, by_utc_day, record_messages


def stream_bronze_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the change feed for later replay, deduplicating redelivered messages."""
    return MessageArchive(Warehouse(spark, output_dir)).catch_up(
        inputs.order_feed_stream(spark, source_dir)
    )


class MessageArchive(FeedStream):
    """Store every raw message, including invalid and late ones, partitioned by UTC date of first arrival."""

    name = "order_messages"

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse,
            warehouse.table(
                BRONZE, self.name, by_utc_day("received_date", "received_at")
            ),
        )

    def prepare(self, feed: DataFrame) -> DataFrame:
        return feed.withColumn("received_date", to_utc_date("received_at"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        record_messages(batch, self.table)
