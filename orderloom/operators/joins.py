"""Skew-resistant many-to-one joins that avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from orderloom.session import shuffle_partitions

HOT_KEY_THRESHOLD = 0.01


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Column | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must have one row per key, using null-safe equality.

    Spark broadcasts the lookup table if it is small enough. Otherwise, keys matching the `hot` predicate
    (see `is_hot_key`) are salted: their lookup row is replicated for every salt, so their rows in `df`
    stay distributed.

    Adaptive query execution (AQE) splits any other skewed key. It only does so when the join shuffles
    both inputs itself and no later step reuses its partitioning, which rules out the usual join of a
    table with its own aggregate. Null-safe keys are partitioned differently from the plain columns, so
    both conditions hold here, except for consecutive lookups on the same keys.
    """
    if hot is not None:
        num_salts = shuffle_partitions(df.sparkSession)
        # Salting by partition ID distributes even identical rows and is stable across task retries.
        salted_df = df.withColumn(
            "_salt", when(hot, spark_partition_id() % num_salts).otherwise(0)
        )
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), when(hot, num_salts - 1).otherwise(0)))
        )
        return lookup_join(salted_df, replicated_df, [*keys, "_salt"], how).drop(
            "_salt"
        )
    key_aliases = {key: f"_side_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())


def semi_join(
    df: DataFrame, keys_df: DataFrame, hot: Column | None = None
) -> DataFrame:
    """Return the rows of `df` with a match in `keys_df`, joining on all columns of `keys_df`."""
    return lookup_join(df, keys_df, keys_df.columns, "left_semi", hot)


def anti_join(
    df: DataFrame, keys_df: DataFrame, hot: Column | None = None
) -> DataFrame:
    """Return the rows of `df` with no match in `keys_df`, joining on all columns of `keys_df`."""
    return lookup_join(df, keys_df, keys_df.columns, "left_anti", hot)


def is_hot_key(df: DataFrame, *keys: str) -> Column:
    """Build a predicate matching every key whose share of the rows exceeds `HOT_KEY_THRESHOLD`.

    False positives are possible, but at most 1 / `HOT_KEY_THRESHOLD` keys match. Detection takes one
    scan of the key columns and shuffles no rows.
    """
    hash_expr = f"xxhash64({', '.join(keys)})"
    (hashes,) = (
        df.select(expr(hash_expr).alias("hash"))
        .freqItems(["hash"], HOT_KEY_THRESHOLD)
        .first()
    )
    return (
        expr(f"{hash_expr} IN ({', '.join(map(str, hashes))})")
        if hashes
        else lit(False)
    )
