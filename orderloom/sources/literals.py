"""Build small DataFrames from Python values that are visible to the optimizer and need no Python worker."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the columns in `schema`."""
    return (
        spark.range(1)
        .select(
            [lit(None).cast(column.dataType).alias(column.name) for column in schema]
        )
        .limit(0)
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from `rows` and a DDL schema such as 'state string, odds double'."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return (
        spark.createDataFrame(pa.Table.from_pylist(records), schema)
        if records
        else empty_dataframe(spark, schema)
    )
