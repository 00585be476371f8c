"""Full medallion load: raw export to bronze, bronze to silver, silver to the ten marts."""

import logging
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderloom.bronze.export import get_bronze_table, load_export
from orderloom.gold.refresh import MARTS, compute_control_totals, write_marts
from orderloom.silver.orders import cleanse, silver_table
from orderloom.sources import inputs
from orderloom.sources.warehouse import (
    BRONZE,
    GOLD,
    LAYERS,
    SILVER,
    AnyTable,
    AnyWarehouse,
    CatalogOptions,
    CatalogWarehouse,
    Warehouse,
    open_warehouse,
)

logger = logging.getLogger(__name__)


def medallion_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
    **options: CatalogOptions,
) -> DataFrame:
    """Build all twelve tables from the raw export and return their row counts and control totals.

    Pass the `run_id` of an interrupted run to resume it instead of starting a new one.
    """
    run = MedallionRun(
        open_warehouse(spark, output_dir, **options), run_id or uuid.uuid4().hex
    )
    run.attempt(inputs.validated_raw_orders(spark, source_dir))
    return run.report().select("table_name", "layer", "row_count", "control_total")


def medallion_catalog_run(
    spark: SparkSession, source_dir: str, **options: CatalogOptions
) -> DataFrame:
    """Build all twelve tables in a catalog so they can be queried by name, and return their columns and totals."""
    run = MedallionRun(CatalogWarehouse(spark, **options), uuid.uuid4().hex)
    run.attempt(inputs.validated_raw_orders(spark, source_dir))
    return run.report().select(
        col("full_name").alias("table_name"),
        "column_names",
        "row_count",
        "control_total",
    )


def medallion_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_id: str = "staged",
) -> DataFrame:
    """Stop a run after silver, resume it in a second attempt, and report which attempt wrote each table.

    The second attempt relies only on persisted state, as it would after a cluster failure.
    """
    location = Warehouse(spark, output_dir).location
    export = inputs.validated_raw_orders(spark, source_dir)
    MedallionRun(Warehouse(spark, location), run_id).attempt(export, last_layer=SILVER)
    resumed_run = MedallionRun(Warehouse(spark, location), run_id)
    resumed_run.attempt(export)
    return resumed_run.report().select(
        "table_name", "row_count", "control_total", "written_in_attempt"
    )


@dataclass(frozen=True)
class _Output:
    name: str
    layer: str
    table: AnyTable
    control_column: str

    def summary(self, attempt: int) -> DataFrame:
        """Return one row with the stored table's name, columns and control totals."""
        metadata = {
            "layer": self.layer,
            "full_name": f"{self.layer}.{self.name.removeprefix(f'{self.layer}_')}",
            "column_names": ",".join(self.table.columns()),
            "written_in_attempt": attempt,
        }
        totals = compute_control_totals(self.name, self.table, self.control_column)
        return totals.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )


class MedallionRun:
    """A resumable load of one export, which may take several attempts.

    Each table is committed with the run id and attempt number as metadata. This is the only run state,
    so it is always consistent with the tables, and a partially written table is never marked complete.
    """

    def __init__(self, warehouse: AnyWarehouse, run_id: str):
        self.warehouse = warehouse
        self.run_id = run_id
        self.bronze = get_bronze_table(warehouse)
        self.silver = silver_table(warehouse)
        self._outputs = [
            _Output("bronze_orders", BRONZE, self.bronze, "amount"),
            _Output("silver_orders", SILVER, self.silver, "amount"),
            *[
                _Output(mart.name, GOLD, mart.table(warehouse), mart.control_column)
                for mart in MARTS
            ],
        ]

    def attempt(self, export: DataFrame, last_layer: str = GOLD) -> None:
        """Write the tables this run has not yet committed, layer by layer. Any failure aborts the attempt."""
        layers = LAYERS[: LAYERS.index(last_layer) + 1]
        attempt_by_table = {
            output.name: self._stored_in(output.table) for output in self._outputs
        }
        metadata = {
            "run_id": self.run_id,
            "attempt": max(filter(None, attempt_by_table.values()), default=0) + 1,
        }
        logger.info("run %(run_id)s, attempt %(attempt)d", metadata)
        if not attempt_by_table["bronze_orders"]:
            load_export(export, self.bronze, **metadata)
        if SILVER in layers and not attempt_by_table["silver_orders"]:
            self.silver.replace(cleanse(self.bronze.read()), **metadata)
        if GOLD in layers:
            pending_marts = [mart for mart in MARTS if not attempt_by_table[mart.name]]
            write_marts(self.silver.read(), self.warehouse, pending_marts, **metadata)

    def report(self) -> DataFrame:
        """Return one row per table written by this run, with metrics read back from storage."""
        summaries = [
            output.summary(attempt)
            for output in self._outputs
            if (attempt := self._stored_in(output.table))
        ]
        if not summaries:
            raise LookupError(f"run {self.run_id} has stored no table")
        return reduce(DataFrame.unionByName, summaries)

    def _stored_in(self, table: AnyTable) -> int | None:
        """Return the attempt number in which this run committed the table, or None if it has not."""
        metadata = table.notes()
        return metadata["attempt"] if metadata.get("run_id") == self.run_id else None
