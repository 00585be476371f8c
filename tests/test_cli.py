"""Tests for the command-line interface."""

import pytest

from orderloom import cli
from orderloom.jobs import JOBS
from tests.comparing import assert_matches_sql, values
from tests.rows import raw_order, write_tables


@pytest.fixture(autouse=True)
def same_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_job_writes_table_to_output_dir(odd_shop, warehouse, capsys):
    cli.main(["status_summary", odd_shop, "--output-dir", warehouse.location])
    assert "order_count" in capsys.readouterr().out
    assert_matches_sql(
        warehouse.table("gold", "status_summary").read(), "status_summary", odd_shop
    )


def test_run_registers_tables_in_catalog(spark, tmp_path):
    for amount in (5, 7):
        source_dir = write_tables(
            tmp_path / str(amount), raw_orders=[raw_order(amount=amount)]
        )
        cli.main(
            [
                "medallion_run",
                source_dir,
                "--catalog",
                "spark_catalog",
                "--table-format",
                "orc",
            ]
        )
    assert values(spark.table("gold.daily_sales"), "total_revenue") == [7]
    assert all(
        file.endswith(".orc") for file in spark.table("silver.orders").inputFiles()
    )


def test_save_option_writes_report_as_parquet(spark, odd_shop, tmp_path):
    cli.main(["silver_row_funnel", odd_shop, "--save", str(tmp_path / "funnel")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "funnel")), "silver_row_funnel", odd_shop
    )


def test_report_rejects_output_dir_option(odd_shop):
    with pytest.raises(SystemExit):
        cli.main(["silver_row_funnel", odd_shop, "--output-dir", "unused"])
