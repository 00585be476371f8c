"""Line statistics for a growing corpus, stored as tiered, LSM-style sorted runs of line hashes.

Each run is a Parquet directory, bucketed and sorted by hash, so runs can be merged bucket by bucket
without a shuffle. Each batch adds a level-0 run, and `fanout` runs at one level are compacted into a
single run at the next. This keeps both read amplification and write amplification logarithmic in
the number of batches.
"""

import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderloom.session import shuffle_partitions
from orderloom.sources.files import StoragePath
from orderloom.sources.literals import empty_dataframe

# The high and low 64 bits of a line's 128-bit hash.
HASH_COLUMNS = ["hash_high", "hash_low"]

_RUN_SCHEMA = "hash_high long, hash_low long, n_docs long, keeper long"


class LineRunStore:
    """Single-writer store of sorted runs, in a directory that must be accessible to all executors.

    Each entry records how many documents contain a line (`n_docs`) and their largest id (`keeper`). A versioned
    manifest of the active runs is written last, so an interrupted job leaves the committed state unchanged.
    Compacted runs are not deleted; `retired_folders` lists them for cleanup.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("compaction needs at least two runs")
        self.spark = spark
        self.folder = folder
        self.fanout = fanout
        filenames = [
            name
            for name in StoragePath(spark, f"{folder}/manifests").child_names()
            if name.endswith(".json")
        ]
        manifest = (
            json.loads(
                StoragePath(spark, f"{folder}/manifests/{max(filenames)}").read_text()
            )
            if filenames
            else {}
        )
        self.buckets: int = manifest.get("buckets", shuffle_partitions(spark))
        self.batches: list[str] = manifest.get("batches", [])
        self.levels: list[list[str]] = manifest.get("levels", [])

    def entries(self) -> DataFrame:
        """Merge all active runs and return one entry per line."""
        return self._merge([run for level in self.levels for run in level])

    def add(self, batch_name: str, entries: DataFrame) -> None:
        """Write a batch's entries (one per line) and compact any full levels. Skip batches already committed."""
        if batch_name in self.batches:
            return
        levels = [*self.levels, []]
        run = self._write(entries)
        for level, runs in enumerate(levels):
            if len(runs) + 1 < self.fanout:
                levels[level] = [*runs, run]
                break
            levels[level], run = [], self._write(self._merge([*runs, run]))
        batches = [*self.batches, batch_name]
        levels = levels if levels[-1] else levels[:-1]
        manifest = json.dumps(
            {"buckets": self.buckets, "batches": batches, "levels": levels}
        )
        StoragePath(
            self.spark, f"{self.folder}/manifests/{len(batches):08d}.json"
        ).publish_text(manifest)
        self.batches, self.levels = batches, levels

    def retired_folders(self) -> list[str]:
        """List the directories of compacted or uncommitted runs, which are safe to delete once no job is using them."""
        stored_runs = set(StoragePath(self.spark, f"{self.folder}/runs").child_names())
        return [
            self._location(run) for run in sorted(stored_runs.difference(*self.levels))
        ]

    def _merge(self, runs: list[str]) -> DataFrame:
        if not runs:
            return empty_dataframe(self.spark, StructType.fromDDL(_RUN_SCHEMA))
        # The filter drops no rows. Without it, Spark 4.1 plans a columnar union of the scans, which loses bucket alignment.
        entries = reduce(
            DataFrame.union, [self._read(run).where(col("n_docs") > 0) for run in runs]
        )
        return entries.groupBy(HASH_COLUMNS).agg(
            F.sum("n_docs").alias("n_docs"), F.max("keeper").alias("keeper")
        )

    def _write(self, entries: DataFrame) -> str:
        """Write a run through a short-lived external table, since Spark only supports bucketing via the catalog."""
        run = _generate_run_name()
        writer = (
            entries.repartition(self.buckets, *HASH_COLUMNS)
            .write.bucketBy(self.buckets, HASH_COLUMNS)
            .sortBy(HASH_COLUMNS)
        )
        writer.saveAsTable(run, format="parquet", path=self._location(run))
        self.spark.sql(f"DROP TABLE {run}")
        return run

    def _read(self, run: str) -> DataFrame:
        table = _generate_run_name()
        bucket_columns = ", ".join(HASH_COLUMNS)
        location = self._location(run).replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {self.buckets} BUCKETS"
        self.spark.sql(
            f"CREATE TABLE {table} ({_RUN_SCHEMA}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        entries = self.spark.table(table)
        self.spark.sql(f"DROP TABLE {table}")
        return entries

    def _location(self, run: str) -> str:
        return f"{self.folder}/runs/{run}"


def _generate_run_name() -> str:
    return f"line_run_{uuid.uuid4().hex}"
