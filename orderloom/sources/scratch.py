"""Checkpoint and cache intermediate results in ways that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import temporary_setting
from orderloom.sources.files import StoragePath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="orderloom-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/orderloom-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared storage, so a plan that reuses them computes them only once."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Write the rows as Parquet to a scratch directory, deleted on application exit, and read them back.

    This has slightly more overhead than `checkpoint`, but allows column pruning and gives Spark accurate
    size statistics: small results are broadcast in joins, avoiding a shuffle of the other side, and size
    estimates do not compound across loop iterations.
    """
    spark = rows.sparkSession
    scratch_dir = new_scratch_dir(spark)
    rows.write.parquet(scratch_dir, mode="errorifexists")
    StoragePath(spark, scratch_dir).discard_at_exit()
    return spark.read.schema(rows.schema).parquet(scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the rows for the duration of a `with` block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce partitions. Otherwise a small cached result keeps all shuffle partitions, slowing every read.
    with temporary_setting(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
