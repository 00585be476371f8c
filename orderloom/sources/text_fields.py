"""Cast parsed string fields to typed order columns. Shared by the CSV and JSON parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from orderloom.schemas import BRONZE

STRING_SCHEMA = StructType([StructField(name, StringType()) for name in BRONZE.names])
INTEGER_COLUMNS = [column.name for column in BRONZE if column.dataType == IntegerType()]


def with_order_columns(
    lines: DataFrame, struct_column: str, *error_flags: Column
) -> DataFrame:
    """Replace a `STRING_SCHEMA` struct column with `is_malformed` and the twelve order columns.

    A line is malformed if the struct is null, any of `error_flags` is true, or its quantity or amount is
    not a 32-bit integer. The order columns of a malformed line are null.
    """
    fields = col(struct_column)
    is_malformed = greatest(
        fields.isNull(),
        *[_is_invalid_integer(fields[name]) for name in INTEGER_COLUMNS],
        *error_flags
    )
    typed_columns = {
        c.name: when(~col("is_malformed"), fields[c.name].try_cast(c.dataType))
        for c in BRONZE
    }
    return (
        lines.withColumn("is_malformed", is_malformed)
        .withColumns(typed_columns)
        .drop(struct_column)
    )


def _is_invalid_integer(text: Column) -> Column:
    return text.isNotNull() & ~(
        text.rlike(r"\A[+-]?[0-9]++\z") & text.try_cast("int").isNotNull()
    )
