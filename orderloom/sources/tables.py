"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old data before writing the new, so a job that fails midway
leaves a partial table. Here Spark always writes to a new folder, and a small commit file then lists
the folders that make up the table:

    orders/data/write=3f9c.../order_month=2025-01/part-....parquet
    orders/commits/00000002.json

Readers see either the old snapshot or the new one, never a mix. A table supports one writer at a time.
Writes never delete data; `retired_folders` lists the unreferenced folders for cleanup.
"""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from orderloom.functions.dates import format_month
from orderloom.sources.files import StoragePath
from orderloom.sources.literals import empty_dataframe

_WRITE = "write"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: the partition column's name and the expression that computes its value.

    Values are calendar periods or bucket numbers: never null, and of low enough cardinality to list.
    """

    name: str
    value: Callable[[], Column]


BY_ORDER_MONTH = Partitioning("order_month", lambda: format_month("order_date"))


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    schema: dict[str, Any] | None = None
    partition_column: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


def _partition_of(folder: str) -> str:
    """Return a folder's partition value, which is an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]


class Table:
    """A path-based table. Each write may include `notes`: metadata committed atomically with its rows."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        partitioning: Partitioning | None = None,
    ):
        self.spark = spark
        self.location = location
        self.partitioning = partitioning
        self._version_seen = 0
        self._own_writes: set[str] = set()

    def version(self) -> int:
        """Return the number of commits. Streams produce many, so the commit log is listed only once."""
        version = self._version_seen
        if not version:
            names = StoragePath(self.spark, f"{self.location}/commits").child_names()
            version = max(
                (
                    int(name.removesuffix(".json"))
                    for name in names
                    if name.endswith(".json")
                ),
                default=0,
            )
        # Increment a local variable so that threads sharing this instance never count a commit twice.
        while self._commit_file(version + 1).exists():
            version += 1
        self._version_seen = version
        return version

    def exists(self) -> bool:
        return self.version() > 0

    def is_partitioned(self) -> bool:
        """Return whether the stored table is partitioned by this instance's partition column."""
        return (
            self.partitioning is not None
            and self.partition_column() == self.partitioning.name
        )

    def partition_column(self) -> str | None:
        """Return the stored table's partition column, or None if it is unpartitioned."""
        return self._latest().partition_column

    def columns(self) -> list[str]:
        return StructType.fromJson(self._latest().schema).names

    def notes(self) -> dict[str, Any]:
        """Return the notes of the latest commit."""
        return self._latest().notes

    def folders(self) -> list[str]:
        """Return the folders of plain Parquet files in the current snapshot."""
        return [f"{self.location}/data/{folder}" for folder in self._latest().folders]

    def partitions(self) -> set[str]:
        """Return the non-empty partitions in the current snapshot."""
        return {_partition_of(folder) for folder in self._latest().folders}

    def retired_folders(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, safe to delete once no job is using the table."""
        write_dirs = StoragePath(self.spark, f"{self.location}/data").child_names()
        folders = {
            folder
            for write_dir in write_dirs
            for folder in self._partition_folders(write_dir) or [write_dir]
        }
        return [
            f"{self.location}/data/{folder}"
            for folder in sorted(folders.difference(self._latest().folders))
        ]

    def discard_own_retired(self) -> None:
        """Delete only the folders that this instance wrote and has since fully replaced."""
        in_use = {folder.partition("/")[0] for folder in self._latest().folders}
        for write_dir in self._own_writes - in_use:
            StoragePath(self.spark, f"{self.location}/data/{write_dir}").discard()
        self._own_writes &= in_use

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot. If `partitions` is given, only those partitions are scanned."""
        commit = self._latest()
        if commit.schema is None:
            raise FileNotFoundError(f"no table has been stored in {self.location}")
        schema = StructType.fromJson(commit.schema)
        folders = [
            folder
            for folder in commit.folders
            if partitions is None or _partition_of(folder) in partitions
        ]
        if not folders:
            return empty_dataframe(self.spark, schema)
        partition_columns = filter(None, (_WRITE, commit.partition_column))
        hidden = [
            StructField(name, StringType())
            for name in partition_columns
            if name not in schema.names
        ]
        reader = self.spark.read.schema(StructType([*schema, *hidden])).option(
            "basePath", f"{self.location}/data"
        )
        return reader.parquet(
            *[f"{self.location}/data/{folder}" for folder in folders]
        ).select(schema.names)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of `rows`."""
        values = rows.select(self.partitioning.value().cast("string")).distinct()
        return {value for (value,) in values.collect()}

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by partition to avoid small files, while still splitting large partitions across tasks.

        Writes do not shuffle on their own: each task writes one file per table partition in its rows.
        """
        if not self.partitioning:
            return rows
        return (
            rows.withColumn("_folder", self.partitioning.value())
            .hint("rebalance", "_folder")
            .drop("_folder")
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the whole table with `rows`."""
        self._commit(rows, lambda folder: False, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append `rows` without modifying existing files."""
        self._commit(rows, lambda folder: True, notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], **notes: Any
    ) -> None:
        """Drop the given partitions and append `rows`. Other partitions keep their files."""
        self._commit(
            rows, lambda folder: _partition_of(folder) not in partitions, notes
        )

    def compact(self, most_folders: int = 16) -> None:
        """Compact the partitions that appends have fragmented across more than `most_folders` folders."""
        commit = self._latest()
        folder_counts = Counter(_partition_of(folder) for folder in commit.folders)
        fragmented = {
            partition
            for partition, count in folder_counts.items()
            if count > most_folders
        }
        if fragmented:
            self.replace_partitions(
                self.gathered(self.read(fragmented)), fragmented, **commit.notes
            )

    def _latest(self) -> _Commit:
        version = self.version()
        return (
            _Commit(**json.loads(self._commit_file(version).read_text()))
            if version
            else _Commit()
        )

    def _commit_file(self, version: int) -> StoragePath:
        return StoragePath(self.spark, f"{self.location}/commits/{version:08d}.json")

    def _commit(
        self,
        rows: DataFrame,
        should_retain: Callable[[str], bool],
        notes: dict[str, Any],
    ) -> None:
        previous = self._latest()
        retained = [folder for folder in previous.folders if should_retain(folder)]
        partition_column = self.partitioning.name if self.partitioning else None
        if (
            retained
            and StructType.fromJson(previous.schema).simpleString()
            != rows.schema.simpleString()
        ):
            raise ValueError(
                f"the rows do not have the columns of the table in {self.location}"
            )
        if retained and previous.partition_column != partition_column:
            raise ValueError(
                f"the table in {self.location} is filed by {previous.partition_column}"
            )
        commit = _Commit(
            previous.version + 1,
            rows.schema.jsonValue(),
            partition_column,
            retained + self._write(rows),
            notes,
        )
        self._commit_file(commit.version).publish_text(json.dumps(asdict(commit)))

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"{_WRITE}={uuid.uuid4().hex}"
        writer = rows.write
        if self.partitioning:
            name = self.partitioning.name
            output_df = (
                rows
                if name in rows.columns
                else rows.withColumn(name, self.partitioning.value())
            )
            writer = output_df.write.partitionBy(name)
        writer.parquet(f"{self.location}/data/{write_dir}")
        self._own_writes.add(write_dir)
        return self._partition_folders(write_dir) if self.partitioning else [write_dir]

    def _partition_folders(self, write_dir: str) -> list[str]:
        names = StoragePath(
            self.spark, f"{self.location}/data/{write_dir}"
        ).child_names()
        return sorted(f"{write_dir}/{name}" for name in names if "=" in name)
