"""Shared helpers for operators on document DataFrames.

A document DataFrame has `doc_id` and `text` columns. Both are nullable, and ids need not be unique.
Unless documented otherwise, an operator returns one row per input row. All other columns pass through
unchanged, except that a result column replaces an input column of the same name.
"""

import pickle
from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from orderloom.session import temporary_setting
from orderloom.sources.scratch import materialise_to_parquet

_CORE_COLUMNS = ("doc_id", "text")

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"

Value = TypeVar("Value")


def nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, nesting the remaining columns in an `others` struct to avoid name collisions."""
    names = [
        name if name in _CORE_COLUMNS else f"c{i}"
        for i, name in enumerate(docs.columns)
    ]
    # Parquet cannot store a struct without fields.
    extra_columns = [name for name in names if name not in _CORE_COLUMNS] or [
        lit(False).alias("unused")
    ]
    return docs.toDF(*names).select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        struct(extra_columns).alias("others"),
    )


def unnest_extra_columns(
    nested_df: DataFrame, docs: DataFrame, **results: Column | str
) -> DataFrame:
    """Restore the columns nested by `nest_extra_columns(docs)` and append the result columns."""
    input_columns = [
        col(name if name in _CORE_COLUMNS else f"others.c{i}").alias(name)
        for i, name in enumerate(docs.columns)
        if name.lower() not in results
    ]
    result_columns = [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in results.items()
    ]
    return nested_df.select(*input_columns, *result_columns)


def row_key() -> Column:
    """Build a non-null key for joining results back to input rows. It distinguishes texts that share an id."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return struct(doc_id, xxhash64("text").alias("text_hash")).alias("row_key")


def materialise(df: DataFrame) -> DataFrame:
    """Materialise `df` to the shared scratch directory and immediately clean up its upstream shuffle files."""
    with temporary_setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialise_to_parquet(df)


def broadcast(spark: SparkSession, value: Value) -> Callable[[], Value]:
    """Broadcast an object of bounded size with its class definition, and return a loader for tasks to call."""
    broadcast_var = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(broadcast_var.value)


def compute_num_groups(df: DataFrame, weight: Column, target_weight: int) -> int:
    """Return the number of groups needed to keep the average group weight below `target_weight`."""
    (total_weight,) = df.select(F.sum(weight)).first()
    return (total_weight or 0) // target_weight + 1
