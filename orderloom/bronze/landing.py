"""Ingest marketplace order files into bronze and monitor schema drift."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from orderloom import schemas
from orderloom.functions.cleansing import is_valid_order
from orderloom.functions.numbers import sum_if
from orderloom.operators.joins import anti_join
from orderloom.sources import inputs
from orderloom.sources.csv_lines import parse_csv_lines
from orderloom.sources.json_lines import json_fields, parse_json_lines
from orderloom.sources.scratch import cached, materialise_to_parquet
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import BRONZE, Warehouse

PARSERS = {"csv": parse_csv_lines, "json": parse_json_lines}


def bronze_ingest_csv(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV order files into bronze, quarantine malformed lines, and return all ingested lines."""
    return LandedOrders(Warehouse(spark, output_dir), "csv").ingest(
        inputs.landing_lines(spark, source_dir)
    )


def bronze_ingest_json(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new JSON order files into bronze, quarantine malformed lines, and return all ingested lines."""
    return LandedOrders(Warehouse(spark, output_dir), "json").ingest(
        inputs.landing_lines(spark, source_dir)
    )


def json_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect added, renamed or retyped fields in marketplace JSON files, which ingestion would not report."""
    return field_usage(inputs.landing_lines(spark, source_dir))


def landing_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many lines of each landing file would reach silver, so that bad files can be sent back."""
    return file_yields(inputs.landing_lines(spark, source_dir))


class LandedOrders:
    """The bronze and quarantine tables for landing files of one format."""

    def __init__(self, warehouse: Warehouse, file_format: str):
        self.file_format = file_format
        self.orders = warehouse.table(BRONZE, f"{file_format}_orders")
        self.quarantine = warehouse.table(BRONZE, f"{file_format}_quarantine")

    def ingest(self, lines: DataFrame) -> DataFrame:
        """Ingest files that have not been loaded yet and return `read()`.

        Each table appends a file's lines in a single commit and skips files it already contains. The
        quarantine is written first, so a rerun recovers from a failure between the two writes.
        """
        new_lines = _filter_new_files(
            self.orders, lines.where(col("file_format") == self.file_format)
        )
        text_if_malformed = when(col("is_malformed"), col("line_text"))
        with cached(
            PARSERS[self.file_format](new_lines).withColumn(
                "line_text", text_if_malformed
            )
        ) as parsed:
            malformed = parsed.where("is_malformed").select(
                "line_id", "file_name", "line_text"
            )
            self.quarantine.append(_filter_new_files(self.quarantine, malformed))
            self.orders.append(
                parsed.where("NOT is_malformed").select(
                    "line_id", "file_name", *schemas.BRONZE.names
                )
            )
        return self.read()

    def read(self) -> DataFrame:
        """Return one row per ingested line. Order columns are null for malformed lines."""
        well_formed = self.orders.read().withColumn("is_malformed", lit(False))
        malformed = self.quarantine.read().withColumn("is_malformed", lit(True))
        all_lines = well_formed.unionByName(malformed, allowMissingColumns=True)
        return all_lines.select(
            "line_id", "file_name", "is_malformed", *schemas.BRONZE.names
        )


def _filter_new_files(table: Table, lines: DataFrame) -> DataFrame:
    return (
        anti_join(
            lines, materialise_to_parquet(table.read().select("file_name").distinct())
        )
        if table.exists()
        else lines
    )


def field_usage(lines: DataFrame) -> DataFrame:
    """Return the line count, file count and first file for each top-level JSON field and value type."""
    per_file = json_fields(lines.where(col("file_format") == "json"))
    return per_file.groupBy("field_name", "value_type").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("file_count"),
        F.min("file_name").alias("first_file"),
        col("field_name").isin(schemas.BRONZE.names).alias("is_declared"),
    )


def file_yields(lines: DataFrame) -> DataFrame:
    """Count each file's order lines by outcome: malformed, failed validation, duplicate within the file, or usable."""
    by_format = [
        parse(lines.where(col("file_format") == name))
        for name, parse in PARSERS.items()
    ]
    parsed = reduce(DataFrame.unionByName, by_format).withColumn(
        "is_admitted", is_valid_order()
    )
    orders = parsed.groupBy(
        "file_name", "is_malformed", "is_admitted", *schemas.ORDER_KEY
    ).count()
    is_malformed = col("is_malformed")
    is_valid = col("is_admitted")
    usable_count = count_if(is_valid)
    return orders.groupBy("file_name").agg(
        F.sum("count").alias("order_lines"),
        sum_if(is_malformed, "count").alias("malformed_lines"),
        sum_if(~is_malformed & ~is_valid, "count").alias("rejected_lines"),
        (sum_if(is_valid, "count") - usable_count).alias("repeated_lines"),
        usable_count.alias("usable_orders"),
        (usable_count / F.sum("count")).alias("usable_share"),
    )
