"""Partition documents into shards of bounded size by extendible hashing, using only DataFrame operations.

A shard is a bucket of rows that share a hash prefix. All rows start in one bucket, and only
oversized buckets are split, on the next hash bit. As the corpus grows, a row therefore either
stays in its shard or moves to a descendant of that shard.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.llm.documents import (
    nest_extra_columns,
    materialise,
    unnest_extra_columns,
)
from orderloom.operators.joins import semi_join
from orderloom.operators.ordered import OrderedGroups

SHARD_BYTES = 64 << 20

# Broadcast the bucket directory up to this many buckets; use a shuffle join beyond that.
BROADCAST_BUCKETS = 2_500_000

_HASH_BITS = 62

# Extra hash bits examined per pass beyond what a uniform distribution needs, so one pass is usually enough.
_SPARE_BITS = 3


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add `shard`, `depth` (the shard's prefix length in bits) and `n_bytes` (the row's UTF-8 text size).

    Each shard is named after its hash prefix, e.g. `s0110`, and holds at most `max_bytes` of text, except
    that a single text over the limit gets its own shard. Null text counts as zero bytes.
    The hash covers both id and text, so duplicate texts and null ids do not cause skew. Rows equal in both
    cannot be split by hash; if they exceed the limit, they fill overflow shards `s0110-0`, `s0110-1`, etc.
    """
    if max_bytes < 1:
        raise ValueError("a shard must hold at least one byte")
    derived_columns = {
        "hash": shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS),
        "n_bytes": coalesce_zero(octet_length("text")).cast("long"),
    }
    rows = nest_extra_columns(docs).withColumns(derived_columns)
    directory = build_directory(rows.select(*derived_columns), max_bytes)
    directory = directory.select(
        "depth", "prefix", (col("bucket_bytes") > max_bytes).alias("overflows")
    )
    n_buckets, depths, has_overflow = directory.select(
        count("*"), collect_set("depth"), bool_or("overflows")
    ).first()

    # The directory is prefix-free, so probing the few depths in use gives exactly one match per row.
    probes = rows.withColumn("depth", explode(lit(depths or [0]))).withColumn(
        "prefix", _hash_prefix("depth")
    )
    sharded = probes.join(
        broadcast(directory) if n_buckets <= BROADCAST_BUCKETS else directory,
        ["depth", "prefix"],
    )
    sharded = sharded.withColumn(
        "shard", concat(lit("s"), lpad(F.bin("prefix"), col("depth"), "0"))
    )
    if has_overflow:
        sharded = sharded.where(~col("overflows")).unionByName(
            _assign_overflow_shards(sharded.where("overflows"), max_bytes)
        )
    return unnest_extra_columns(
        sharded, docs, shard="shard", depth="depth", n_bytes="n_bytes"
    )


def write_shards(
    docs: DataFrame, output_dir: str, max_bytes: int = SHARD_BYTES
) -> None:
    """Write each shard as one Parquet file under `shard=<name>` in `output_dir`, which must not already exist."""
    sharded = unnest_extra_columns(
        assign_shards(nest_extra_columns(docs), max_bytes), docs, shard="shard"
    )
    sharded.repartition("shard").write.partitionBy("shard").parquet(
        output_dir, mode="errorifexists"
    )


def build_directory(row_sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Compute `depth`, `prefix` and `bucket_bytes` for each non-empty bucket from rows of `hash` and `n_bytes`.

    Each pass aggregates the rows of all oversized buckets by their next few hash bits and decides
    the splits from those aggregates alone, so input rows are never shuffled.
    """
    pending = row_sizes.select(
        "hash", col("n_bytes").alias("bucket_bytes"), col("hash").alias("last_hash")
    )
    buckets = materialise(_aggregate_bucket_stats(pending.withColumn("depth", lit(0))))
    depth = 0
    leaf_buckets = []
    needs_split = _must_split(
        col("bucket_bytes"), col("hash"), col("last_hash"), max_bytes
    )
    while True:
        leaf_buckets.append(
            buckets.where(~needs_split).select("depth", "prefix", "bucket_bytes")
        )
        oversized = buckets.where(needs_split & (col("depth") == depth))
        (largest_bucket_bytes,) = oversized.select(F.max("bucket_bytes")).first()
        if largest_bucket_bytes is None:
            return reduce(DataFrame.union, leaf_buckets)
        if depth:
            pending = semi_join(
                pending.withColumn("prefix", _hash_prefix(depth)),
                oversized.select("prefix"),
            )
        target_depth = min(
            depth + (largest_bucket_bytes // max_bytes).bit_length() + _SPARE_BITS,
            _HASH_BITS,
        )
        buckets = materialise(_split_buckets(pending, depth, target_depth, max_bytes))
        depth = target_depth


def _split_buckets(
    pending: DataFrame, depth: int, target_depth: int, max_bytes: int
) -> DataFrame:
    """Return the buckets from `depth + 1` through `target_depth` whose parent must be split."""
    deepest_buckets = _aggregate_bucket_stats(
        pending.withColumn("depth", lit(target_depth))
    )
    buckets = _aggregate_bucket_stats(
        deepest_buckets.withColumn(
            "depth", explode(sequence(lit(depth + 1), lit(target_depth)))
        )
    )
    sibling_window = Window.partitionBy("depth", shiftright("prefix", 1))
    parent_stats = [
        agg.over(sibling_window)
        for agg in (F.sum("bucket_bytes"), F.min("hash"), F.max("last_hash"))
    ]
    return (
        buckets.withColumn("exists", _must_split(*parent_stats, max_bytes))
        .where(col("exists"))
        .drop("exists")
    )


def _aggregate_bucket_stats(rows: DataFrame) -> DataFrame:
    """Compute the total bytes and the minimum and maximum hash of each bucket."""
    return rows.groupBy("depth", _hash_prefix("depth").alias("prefix")).agg(
        F.sum("bucket_bytes").alias("bucket_bytes"),
        F.min("hash").alias("hash"),
        F.max("last_hash").alias("last_hash"),
    )


def _must_split(
    bucket_bytes: Column, min_hash: Column, max_hash: Column, max_bytes: int
) -> Column:
    return (bucket_bytes > max_bytes) & (min_hash < max_hash)


def _hash_prefix(depth: str | int) -> Column:
    return expr(f"shiftright(hash, {_HASH_BITS} - {depth})")


def _assign_overflow_shards(rows: DataFrame, max_bytes: int) -> DataFrame:
    """Assign each bucket's duplicate rows to consecutive overflow shards using a distributed row number."""
    ordered = OrderedGroups.of(
        materialise(rows.withColumn("copy", monotonically_increasing_id())),
        ["shard"],
        ["copy"],
    )
    overflow_index = expr(
        f"(place - 1) div greatest({max_bytes} div greatest(n_bytes, 1), 1)"
    )
    return (
        ordered.row_number("place")
        .rows()
        .withColumn("shard", concat_ws("-", "shard", overflow_index))
        .select(rows.columns)
    )
