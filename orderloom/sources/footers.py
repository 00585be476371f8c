"""Validate the schema of every file in a Parquet table. By default, Spark inspects only one."""

import re
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.schemas import SchemaMismatchError, enforce_schema
from orderloom.sources.literals import literal_dataframe


def read_with_schema_check(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read the columns in `schema` from a Parquet table.

    Raises `SchemaMismatchError` if any file is missing a column or stores it with a different type.
    """
    df = spark.read.schema(schema).parquet(location).select(schema.names)
    for file in _find_suspect_files(spark, df.inputFiles(), to_arrow_schema(schema)):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        try:
            enforce_schema(
                spark.read.option("basePath", location).parquet(escaped_path), schema
            )
        except SchemaMismatchError as error:
            raise SchemaMismatchError(f"{error} in {file}") from None
    return df


def _find_suspect_files(
    spark: SparkSession, files: list[str], expected_schema: pa.Schema
) -> list[str]:
    """Return one file for each distinct footer schema that may not match, for Spark to validate.

    Every file that PyArrow cannot open is also returned. If there are several files, the footers are
    read on the executors. The helpers are nested so that they are serialised with the task and
    executors do not need this package installed.
    """

    def get_mismatched_layout(file: str) -> str | None:
        try:
            footer_schema = pq.read_metadata(re.sub("^s3[an]:", "s3:", file)).schema
        except (OSError, pa.ArrowException):
            return file
        actual_types = {
            column.name: column.type for column in footer_schema.to_arrow_schema()
        }
        if all(
            actual_types.get(column.name) == column.type for column in expected_schema
        ):
            return None
        return repr(
            [
                (column.path, column.physical_type, str(column.logical_type))
                for column in footer_schema
            ]
        )

    def add_layout(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(get_mismatched_layout, batch["file"].to_pylist()), pa.string()
                ),
            )

    if len(files) < 2:
        return list(filter(get_mismatched_layout, files))
    layouts = literal_dataframe(spark, zip(files), "file string").mapInArrow(
        add_layout, "file string, layout string"
    )
    return sorted(
        file
        for _, file in layouts.dropna().groupBy("layout").agg(F.min("file")).collect()
    )
