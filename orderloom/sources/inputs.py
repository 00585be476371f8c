"""Readers for the six input tables, each a Parquet file or folder at `<source_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, substring_index

from orderloom import schemas
from orderloom.sources.files import StoragePath
from orderloom.sources.footers import read_with_schema_check

RAW_ORDERS = "raw_orders"
ORDER_HISTORY = "order_history"
ORDER_FEED = "order_feed"
LANDING_LINES = "landing_lines"
CUSTOMER_SIGNUPS = "customer_signups"
ERASURE_REQUESTS = "erasure_requests"
SCHEMAS = {
    RAW_ORDERS: schemas.BRONZE,
    ORDER_HISTORY: schemas.SILVER,
    ORDER_FEED: schemas.FEED,
    LANDING_LINES: schemas.LANDING,
    CUSTOMER_SIGNUPS: schemas.SIGNUP,
    ERASURE_REQUESTS: schemas.ERASURE_REQUEST,
}


def read_with_schema(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir}/{name}.parquet")


def read_validated(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a table, raising unless every file has the declared columns and types. For jobs that store the data."""
    return read_with_schema_check(spark, f"{source_dir}/{name}.parquet", SCHEMAS[name])


def validated_raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read `raw_orders`, validating the schema of every file."""
    return read_validated(spark, source_dir, RAW_ORDERS)


def validated_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read `order_history`, validating the schema of every file."""
    return read_validated(spark, source_dir, ORDER_HISTORY)


def raw_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the shop's bulk export with the bronze schema."""
    return read_with_schema(spark, source_dir, RAW_ORDERS)


def order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the stored orders with the silver schema."""
    return read_with_schema(spark, source_dir, ORDER_HISTORY)


def order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the change messages received so far."""
    return read_with_schema(spark, source_dir, ORDER_FEED)


def landing_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the raw lines of the order files delivered by marketplaces.

    Parsing a line costs far more than shuffling it, so the table is repartitioned if it has too few
    partitions to use half the cores.
    """
    lines = read_with_schema(spark, source_dir, LANDING_LINES)
    cores = spark.sparkContext.defaultParallelism
    return (
        lines.repartition(cores, "line_id")
        if lines.rdd.getNumPartitions() < cores / 2
        else lines
    )


def order_feed_stream(
    spark: SparkSession, source_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the change messages as a stream that picks up new files in the feed folder."""
    reader = spark.readStream.schema(schemas.FEED)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = f"{source_dir}/{ORDER_FEED}.parquet"
    if StoragePath(spark, location).is_file():
        # The file stream source requires a folder or a glob, so match a single file with a glob.
        location = f"{source_dir}/{{{ORDER_FEED}.parquet}}"
    return reader.parquet(location)


def landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a folder's .csv and .json files, one row per line as in the `landing_lines` table.

    Line ids are unique only within a single read; across loads, a line is identified by its file and id.
    """
    lines = spark.read.text(
        folder, recursiveFileLookup=True, pathGlobFilter="*.{csv,json}"
    )
    return lines.select(
        monotonically_increasing_id().alias("line_id"),
        col("_metadata.file_path").alias("file_name"),
        substring_index("_metadata.file_name", ".", -1).alias("file_format"),
        col("value").alias("line_text"),
    )
