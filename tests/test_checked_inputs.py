"""Tests that jobs validate every input file's schema before overwriting a table. The invalid files are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom import schemas
from orderloom.jobs import JOBS
from orderloom.sources import inputs
from tests.rows import raw_order, silver_order, write_file

SCHEMA_CORRUPTIONS = {
    "email is missing": lambda table: table.drop_columns("email"),
    "amount is bigint, not int": lambda table: table.set_column(
        5, "amount", table["amount"].cast(pa.int64())
    ),
}
WRITE_JOBS = [
    "bronze_load",
    "medallion_run",
    "medallion_update",
    "silver_orders",
    "silver_quarantine",
    "silver_validation",
    "silver_masked_export",
    "gold_refresh",
    "daily_sales",
]


def write_three_files(folder: Path, transform=lambda table: table) -> str:
    for name, row in (
        (inputs.RAW_ORDERS, raw_order()),
        (inputs.ORDER_HISTORY, silver_order()),
    ):
        files = [folder / f"{name}.parquet" / f"part [{i}].parquet" for i in range(3)]
        for file in files:
            write_file(file, [row], inputs.SCHEMAS[name])
        pq.write_table(transform(pq.read_table(files[1])), files[1])
    return str(folder)


@pytest.mark.parametrize("complaint", SCHEMA_CORRUPTIONS)
@pytest.mark.parametrize("name", WRITE_JOBS)
def test_schema_mismatch_in_later_file_fails_before_writing(
    spark, warehouse, tmp_path, name, complaint
):
    with pytest.raises(schemas.SchemaMismatchError, match=f"{complaint} in .*part"):
        JOBS[name](
            spark,
            write_three_files(tmp_path / "source", SCHEMA_CORRUPTIONS[complaint]),
            warehouse.location,
        )
    assert not Path(warehouse.location).exists()


def test_allows_extra_columns_and_different_column_positions(spark, tmp_path):
    source_dir = write_three_files(
        tmp_path, lambda table: table.add_column(0, "note", pa.array(["x"]))
    )
    assert (
        inputs.validated_raw_orders(spark, source_dir)
        .where("email IS NOT NULL")
        .count()
        == 3
    )


def test_validates_files_only_spark_can_read(spark, tmp_path):
    source_dir = write_three_files(tmp_path, SCHEMA_CORRUPTIONS["email is missing"])
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.shop.link./tables", Path(source_dir).as_uri()
    )
    with pytest.raises(schemas.SchemaMismatchError, match="email is missing"):
        inputs.validated_raw_orders(spark, "viewfs://shop/tables")
