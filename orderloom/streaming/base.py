"""Base classes and helpers for change feed streams: startup, checkpoint recovery and message deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from orderloom import schemas
from orderloom.functions.dates import format_month, to_utc_date
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.operators.joins import anti_join
from orderloom.session import temporary_setting
from orderloom.sources.literals import empty_dataframe
from orderloom.sources.tables import Partitioning, Table
from orderloom.sources.warehouse import Warehouse

_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FeedStream(ABC):
    """A streaming job that keeps `table` up to date. It resumes from its checkpoint in the warehouse."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse, table: Table):
        self.warehouse = warehouse
        self.table = table

    def prepare(self, feed: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return feed

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, because Spark can replay the last batch after a restart."""

    def read(self) -> DataFrame:
        """Read the current result."""
        return self.table.read()

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '5 minutes', or else process available messages and stop."""
        writer = (
            self.prepare(feed)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", self.warehouse.stream_checkpoint(self.name)
        ).start()

    def catch_up(self, feed: DataFrame) -> DataFrame:
        """Process all available messages and return the result."""
        self.start(feed).awaitTermination()
        if not self.table.exists():
            # A feed with no files triggers no batch, so apply an empty batch to create the tables.
            self.apply(
                self.prepare(empty_dataframe(feed.sparkSession, schemas.FEED)), -1
            )
        return self.read()


class StatefulStream(FeedStream):
    """A stream with per-order Spark state. Each batch holds the new state of the orders that received a message."""

    output_mode = "update"

    def start(self, feed: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with the RocksDB state store, since the state outgrows memory.

        Changelog checkpointing is enabled so that each batch uploads only its changes.
        """
        with (
            temporary_setting(
                feed.sparkSession, f"{_STATE_STORE}.providerClass", _ROCKSDB
            ),
            temporary_setting(
                feed.sparkSession,
                f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled",
                "true",
            ),
        ):
            return super().start(feed, interval)


def week_number(date: Column) -> Column:
    """Return the number of whole weeks since the Unix epoch, as a string partition value."""
    return floor(unix_date(date) / 7).cast("string")


def by_week(name: str, date: Callable[[], Column]) -> Partitioning:
    return Partitioning(name, lambda: week_number(date()))


def collect_week_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct partition values in the `weeks` array column. There is at most one per calendar week."""
    return {week for (week,) in df.select(explode("weeks")).distinct().collect()}


def by_utc_day(name: str, timestamp_column: str) -> Partitioning:
    return Partitioning(name, lambda: to_utc_date(timestamp_column))


def by_utc_month(name: str, timestamp_column: str) -> Partitioning:
    return Partitioning(name, lambda: format_month(to_utc_date(timestamp_column)))


def unseen_messages(messages: DataFrame, ledger: Table) -> DataFrame:
    """Deduplicate messages by `message_id` and drop those already in the ledger.

    Duplicates have identical timestamps, so only the ledger partitions covering this batch are scanned.
    """
    deduplicated = deduplicate_by_key(messages, ["message_id"])
    if not ledger.exists():
        return deduplicated
    return anti_join(
        deduplicated, ledger.read(ledger.partitions_of(messages)).select("message_id")
    )


def record_messages(messages: DataFrame, ledger: Table, **notes: object) -> None:
    """Append the unseen messages to a ledger."""
    ledger.append(ledger.gathered(unseen_messages(messages, ledger)), **notes)
    ledger.compact()
