"""Path-based and catalog-based warehouses for the bronze, silver and gold tables."""

import json
import logging
from typing import Any, TypedDict, Unpack

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.scratch import new_scratch_dir
from orderloom.sources.tables import Partitioning, Table

BRONZE, SILVER, GOLD = LAYERS = ("bronze", "silver", "gold")

logger = logging.getLogger(__name__)


class Warehouse:
    """Tables stored at `<location>/<layer>/<name>`. The location defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self.location = (
            str(location).rstrip("/") if location else new_scratch_dir(spark)
        )
        if not location:
            logger.info("no warehouse was named, so tables go to %s", self.location)

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        return Table(self.spark, f"{self.location}/{layer}/{name}", partitioning)

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept next to its tables so that they move together."""
        return f"{self.location}/checkpoints/{stream_name}"


class CatalogTable:
    """A managed table that is always fully overwritten. Atomicity depends on the table format."""

    _NOTES = "orderloom.notes"

    def __init__(
        self, spark: SparkSession, database: str, name: str, table_format: str
    ):
        self.spark = spark
        self.database = database
        self.name = f"{database}.{name}"
        self.table_format = table_format

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def notes(self) -> dict[str, Any]:
        """Return the notes of the latest write, or an empty dict if it did not complete."""
        if not self.exists():
            return {}
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect())
        return json.loads(properties.get(self._NOTES, "{}"))

    def columns(self) -> list[str]:
        return self.read().columns

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the table with `rows`. Old notes are cleared before the write and new ones are set after it."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
        if self.exists():
            self._set_notes({})
        rows.write.saveAsTable(self.name, format=self.table_format, mode="overwrite")
        self._set_notes(notes)

    def _set_notes(self, notes: dict[str, Any]) -> None:
        escaped_json = json.dumps(notes).replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"ALTER TABLE {self.name} SET TBLPROPERTIES ('{self._NOTES}' = '{escaped_json}')"
        )


class CatalogWarehouse:
    """Managed tables named `<catalog>.<layer>.<name>`, in any installed format.

    The catalog and table format default to those of the session.
    """

    def __init__(
        self,
        spark: SparkSession,
        catalog: str | None = None,
        table_format: str | None = None,
    ):
        self.spark = spark
        self.catalog = catalog or spark.catalog.currentCatalog()
        self.table_format = table_format or spark.conf.get("spark.sql.sources.default")

    def table(
        self, layer: str, name: str, partitioning: Partitioning | None = None
    ) -> CatalogTable:
        """Return a managed table. `partitioning` is ignored because a partition column would appear in the schema."""
        quoted_catalog = "`" + self.catalog.replace("`", "``") + "`"
        return CatalogTable(
            self.spark, f"{quoted_catalog}.{layer}", name, self.table_format
        )


AnyWarehouse = Warehouse | CatalogWarehouse
AnyTable = Table | CatalogTable


class _CatalogOptions(TypedDict, total=False):
    catalog: str
    table_format: str


# Keyword arguments that make a job write managed tables. Use as `**options: CatalogOptions`.
CatalogOptions = Unpack[_CatalogOptions]


def open_warehouse(
    spark: SparkSession, output_dir: str | None = None, **options: CatalogOptions
) -> AnyWarehouse:
    """Return a `CatalogWarehouse` if `catalog` or `table_format` is given, otherwise a path-based `Warehouse`."""
    if options and output_dir:
        raise ValueError("tables go either to a folder or to a catalog")
    return (
        CatalogWarehouse(spark, **options) if options else Warehouse(spark, output_dir)
    )
