"""Data profiling for the raw export: quality defects, column statistics and heavy-hitter keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    spark_partition_id,
    struct,
    trim,
    when,
)

from orderloom.functions.cleansing import get_validation_checks, cleansed_columns
from orderloom.functions.dates import ISO, parse_date_strict
from orderloom.functions.numbers import coalesce_zero, sum_if
from orderloom.schemas import ORDER_KEY
from orderloom.sources import inputs

KEY_COLUMNS = ("order_id", "customer_id", "email", "phone")

# A value is a heavy hitter above this share of rows. The threshold lies between 1 in 1000, which is
# too rare to report, and 1 in 500, which must be detected.
HEAVY_HITTER_SHARE = 0.0015
# With this many counters, the frequent-items sketch has an error below 1 row in 4000.
SKETCH_COUNTERS = 10_000
SKETCH_MERGE_GROUPS = 1024


def bronze_quality_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a one-row data quality summary of the export, to catch regressions before loading."""
    return count_defects(inputs.raw_orders(spark, source_dir))


def bronze_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each raw column: null, blank and distinct counts, maximum length and most frequent value."""
    return profile_columns(inputs.raw_orders(spark, source_dir))


def heavy_hitter_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect guest accounts and placeholder contacts, which distort customer metrics and skew joins."""
    return find_heavy_hitters(inputs.raw_orders(spark, source_dir), KEY_COLUMNS)


def count_defects(raw: DataFrame) -> DataFrame:
    """Count the rows with each defect, including duplicates. A row may have several defects."""
    cleansed = cleansed_columns()
    checks = get_validation_checks()
    defects = {
        "null_order_ids": ~checks["order_id"],
        "non_iso_dates": parse_date_strict(col("order_date"), ISO).isNull(),
        "nonpositive_quantities": col("quantity") < 1,
        "negative_amounts": cleansed["is_refund"],
        "null_amounts": isnull("amount"),
        "miscased_statuses": cleansed["status"] != col("status"),
        "untidy_cities": cleansed["city"] != col("city"),
        "null_cities": isnull("city"),
        "invalid_emails": ~checks["email"],
        "invalid_phones": ~checks["phone"],
    }
    counts = raw.agg(
        count("*").alias("total_rows"),
        *[count_if(defect).alias(name) for name, defect in defects.items()],
        count_if(cleansed["delivery_before_order"]).alias("early_deliveries"),
    )
    # Only this count needs a shuffle. A separate subquery limits that shuffle to the three key columns.
    distinct_count = raw.select(*ORDER_KEY).distinct().agg(count("*")).scalar()
    duplicate_count = (col("total_rows") - distinct_count).alias("duplicate_rows")
    return counts.select("total_rows", *defects, duplicate_count, "early_deliveries")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per column, with values cast to string. Top-value ties go to the smallest.

    Each column is scanned and aggregated separately. With a columnar format, no data is read twice.
    """
    return reduce(
        DataFrame.unionByName, [_profile_column(df, name) for name in df.columns]
    )


def _profile_column(df: DataFrame, column: str) -> DataFrame:
    value = col("value").cast("string")
    frequency = col("copies")
    value_counts = df.groupBy(col(column).alias("value")).agg(
        count("*").alias("copies")
    )
    most_frequent = F.min(
        when(
            value.isNotNull(), struct((-frequency).alias("rarity"), value.alias("text"))
        )
    )
    return value_counts.agg(
        lit(column).alias("column_name"),
        sum_if(value.isNull(), "copies").alias("null_count"),
        sum_if(trim(value) == "", "copies").alias("blank_count"),
        count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["text"].alias("top_value"),
        coalesce_zero(-most_frequent["rarity"]).alias("top_count"),
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return each column's values that occur in more than `min_share` of rows, with approximate row counts.

    Nearly all ids and contacts are rare, so exact counts would shuffle the whole table.
    Each task builds a frequent-items sketch instead, and the sketches are merged in two stages.
    """
    merge_group = (spark_partition_id() % SKETCH_MERGE_GROUPS).alias("merge_group")
    as_strings = df.select(merge_group, *[col(name).cast("string") for name in columns])
    unpivoted = as_strings.unpivot("merge_group", list(columns), "column_name", "value")
    sketches = unpivoted.groupBy("column_name", "merge_group").agg(
        _call_approx_top_k("accumulate", col("value"), SKETCH_COUNTERS).alias("sketch"),
        count("*").alias("table_rows"),
    )
    merged = sketches.groupBy("column_name").agg(
        _call_approx_top_k("combine", col("sketch"), SKETCH_COUNTERS).alias("sketch"),
        F.sum("table_rows").alias("table_rows"),
    )
    # At most 1 / min_share values can exceed the threshold; fetch twice that to allow for estimation error.
    top_items = inline(
        _call_approx_top_k(
            "estimate", col("sketch"), min(int(2 / min_share), SKETCH_COUNTERS)
        )
    )
    estimates = merged.select("column_name", "table_rows", top_items)
    heavy_hitters = estimates.where(
        col("item").isNotNull() & (col("count") > col("table_rows") * min_share)
    )
    return heavy_hitters.select(
        "column_name", col("item").alias("key_value"), col("count").alias("approx_rows")
    )


def _call_approx_top_k(step: str, column: Column, size: int) -> Column:
    return call_function(f"approx_top_k_{step}", column, lit(size))
