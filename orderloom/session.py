"""Spark session configuration tuned for these jobs.

These settings only affect performance; the jobs produce the same results in any session.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # AQE coalesces shuffle partitions, broadcasts join sides that turn out small and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketch aggregates have thousands of groups per task; by default Spark falls back to sorting at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Ten concurrent marts, or streaming micro-batches, reuse more compiled stages than the default 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_conf_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit; `settings` override the defaults."""
    builder = SparkSession.builder.appName("orderloom").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. A lock serialises threads so each restores the original value."""
    with _conf_lock:
        original_value = spark.conf.get(name, None)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)
