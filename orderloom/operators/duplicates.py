"""Operators for removing, counting and restoring duplicate rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from orderloom.operators.joins import semi_join, lookup_join
from orderloom.operators.sieve import BloomFilter
from orderloom.session import shuffle_partitions
from orderloom.sources.scratch import materialise_to_parquet

COPIES_PER_BATCH = 10_000
# Salt at most this many of the most frequent keys, and only those with over COPIES_PER_BATCH rows.
MAX_SALTED_KEYS = 100


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column] = F.min
) -> DataFrame:
    """Keep one row per key: the minimum by non-key columns, or the maximum with `F.max`. Null keys compare equal.

    Unlike `dropDuplicates`, this is deterministic regardless of row order or task retries. Rows are
    aggregated map-side before the shuffle, so a hot key costs no more than any other.
    """
    non_key_struct = struct(*[name for name in df.columns if name not in keys])
    # This aggregate sorts, and IDs with a common prefix sort slowly; a leading hash resolves most comparisons.
    deduplicated = df.groupBy(xxhash64(*keys), *keys).agg(
        agg_func(non_key_struct).alias("_row")
    )
    return deduplicated.select(
        [name if name in keys else f"_row.{name}" for name in df.columns]
    )


def filter_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return all rows with a duplicate key, plus rare false positives from hash collisions.

    This shuffles only eight bytes per row and lets more expensive steps run on just the candidates.
    Pass the result of `find_duplicate_keys` as `duplicate_keys` if it is already available.
    """
    if duplicate_keys is None:
        duplicate_keys = find_duplicate_keys(df, keys)
    candidates, _ = BloomFilter(duplicate_keys.select("_hash")).split(
        df.withColumn("_hash", xxhash64(*keys)), col("_hash")
    )
    hot_keys = (
        duplicate_keys.where(col("count") > COPIES_PER_BATCH)
        .orderBy(desc("count"))
        .take(MAX_SALTED_KEYS)
    )
    is_hot = col("_hash").isin([key["_hash"] for key in hot_keys]) if hot_keys else None
    return semi_join(candidates, duplicate_keys.select("_hash"), is_hot).drop("_hash")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], duplicate_keys: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible duplicates and rows whose key is definitely unique. Only hashes are shuffled.

    Pass the result of `find_duplicate_keys` as `duplicate_keys` if it is already available.
    """
    if duplicate_keys is None:
        duplicate_keys = _duplicate_key_hashes(df, keys)
    return BloomFilter(duplicate_keys.select("_hash")).split(df, xxhash64(*keys))


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hash and row count of each duplicate key, materialised for reuse across steps."""
    return materialise_to_parquet(_duplicate_key_hashes(df, keys))


def _duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(xxhash64(*keys).alias("_hash")).count().where(col("count") > 1)


def count_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct row with `surplus`, the number of its copies that `deduplicate_by_key` drops.

    The number of distinct rows per key is unbounded, so a join is used to compare them with the retained row.
    """
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("surplus"))
    deduplicated = deduplicate_by_key(row_counts, keys).withColumnRenamed(
        "surplus", "_kept"
    )
    dropped_count = col("surplus") - isnotnull("_kept").cast("long")
    return (
        lookup_join(row_counts, deduplicated, df.columns, "left")
        .withColumn("surplus", dropped_count)
        .drop("_kept")
    )


def repeat_rows(
    df: DataFrame,
    count_col: str,
    batch: int = COPIES_PER_BATCH,
    number: str | None = None,
) -> DataFrame:
    """Repeat each row `count_col` times and drop that column. `number` names an optional 1-based copy index column.

    Counts are first split into batches and repartitioned, so one very large count is spread across all tasks.
    """
    count = col(count_col)
    batches = df.where(count > 0).withColumn(
        "_done", explode(sequence(lit(0), count - 1, lit(batch)))
    )
    # An explicit partition count stops AQE from coalescing the batches, which are small in bytes.
    repartitioned = batches.repartition(
        shuffle_partitions(df.sparkSession), *batches.columns
    )
    copy_index = explode(sequence(lit(1), least(count - col("_done"), lit(batch))))
    copies = repartitioned.withColumn("_copy", copy_index)
    numbered = (
        copies.withColumn(number, col("_done") + col("_copy")) if number else copies
    )
    return numbered.drop(count_col, "_done", "_copy")
