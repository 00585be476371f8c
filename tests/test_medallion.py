"""Medallion pipeline failure recovery and runs against catalog tables."""

from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest

from orderloom.changes.append import append_new_orders
from orderloom.changes.merge import build_feed_upsert
from orderloom.gold.refresh import MARTS, Mart, gold_refresh
from orderloom.operators.concurrent import run_concurrently
from orderloom.plans.medallion import MedallionRun, medallion_catalog_run
from orderloom.plans.update import apply_feed, medallion_update
from orderloom.schemas import SchemaMismatchError
from orderloom.silver.orders import monthly_silver_table, silver_table
from orderloom.sources import inputs
from orderloom.sources.files import StoragePath
from orderloom.sources.warehouse import SILVER, CatalogWarehouse
from tests.comparing import assert_matches_sql, assert_same_table, values
from tests.rows import (
    bronze_df,
    feed_df,
    silver_df,
    message,
    raw_order,
    silver_order,
    write_tables,
)

REPORT_COLUMNS = ("table_name", "layer", "row_count", "control_total")


@contextmanager
def stopping_before_commit_of(table: str):
    """Inject a failure between writing the table's files and committing them, and expect the block to raise it."""
    original_publish = StoragePath.publish_text

    def publish_or_fail(path, text):
        if f"/{table}/" in path.location:
            raise OSError("the cluster was lost")
        original_publish(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(StoragePath, "publish_text", publish_or_fail)
        yield


def test_failure_skips_downstream_layers(warehouse):
    run = MedallionRun(warehouse, "nightly")
    with pytest.raises(SchemaMismatchError):
        run.attempt(bronze_df(raw_order()).drop("email"))
    assert not Path(warehouse.location).exists()
    with pytest.raises(LookupError):
        run.report()


def test_retry_rewrites_only_uncommitted_mart(spark, warehouse, odd_shop):
    raw = inputs.raw_orders(spark, odd_shop)
    with stopping_before_commit_of("gold/monthly_trend"):
        MedallionRun(warehouse, "nightly").attempt(raw)
    resumed = MedallionRun(warehouse, "nightly")
    resumed.attempt(raw)
    assert values(resumed.report().where("written_in_attempt = 2"), "table_name") == [
        "monthly_trend"
    ]
    assert_matches_sql(
        resumed.report().select(*REPORT_COLUMNS), "medallion_run", odd_shop
    )

    files = set(Path(warehouse.location).rglob("*"))
    MedallionRun(warehouse, "nightly").attempt(raw)
    assert set(Path(warehouse.location).rglob("*")) == files


def test_new_run_does_not_reuse_previous_output(warehouse):
    MedallionRun(warehouse, "monday").attempt(
        bronze_df(raw_order("old")), last_layer=SILVER
    )
    run = MedallionRun(warehouse, "tuesday")
    run.attempt(bronze_df(raw_order("fresh")), last_layer=SILVER)
    assert values(run.silver.read(), "order_id") == ["fresh"]


def assert_marts_equal_a_rebuild(warehouse):
    orders = silver_table(warehouse).read()

    def check_mart(mart):
        assert_same_table(mart.read(warehouse).toArrow(), mart.build(orders).toArrow())

    run_concurrently(warehouse.spark, *[partial(check_mart, mart) for mart in MARTS])


def test_retried_update_matches_full_rebuild(spark, warehouse, odd_shop):
    gold_refresh(spark, odd_shop, warehouse.location)
    silver = monthly_silver_table(warehouse, inputs.order_history(spark, odd_shop))
    with stopping_before_commit_of("silver/orders"):
        medallion_update(spark, odd_shop, warehouse.location)
    assert medallion_update(spark, odd_shop, warehouse.location).count() == len(MARTS)
    assert_matches_sql(silver.read(), "silver_upsert", odd_shop)
    assert_marts_equal_a_rebuild(warehouse)


@pytest.mark.parametrize(
    "event", ["nothing", "append", "upsert", "silver/orders", "gold/customer_clv"]
)
def test_update_matches_full_rebuild_after_intervening_write_or_failure(
    warehouse, monkeypatch, event
):
    silver = monthly_silver_table(
        warehouse, silver_df(silver_order("A"), silver_order("B", customer_id="bob"))
    )
    apply_feed(feed_df(), silver, warehouse)
    first_update = message("A", "update", order_date="2025-01-01", customer_id="cy")
    if event == "append":
        append_new_orders(
            bronze_df(raw_order("C", order_date="2025-03-03", customer_id="di")), silver
        )
    elif event == "upsert":
        build_feed_upsert(feed_df(first_update), silver.read()).write_to(silver)
    elif event != "nothing":
        with stopping_before_commit_of(event):
            apply_feed(feed_df(first_update), silver, warehouse)
    rebuilt, original_store = [], Mart.store
    monkeypatch.setattr(
        Mart,
        "store",
        lambda *args, **kwargs: rebuilt.append(original_store(*args, **kwargs)),
    )
    apply_feed(
        feed_df(
            first_update, message("A", "update", minute=1, order_date="2025-02-02")
        ),
        silver,
        warehouse,
    )
    assert_marts_equal_a_rebuild(warehouse)
    assert len(rebuilt) == {
        "nothing": 8,
        "silver/orders": 8,
        "gold/customer_clv": 9,
    }.get(event, 10)


def test_run_on_catalog_tables(spark, odd_shop, monkeypatch):
    catalog = CatalogWarehouse(spark)
    MedallionRun(catalog, "monday").attempt(bronze_df(raw_order()), last_layer=SILVER)
    run = MedallionRun(catalog, "tuesday's")
    run.attempt(inputs.raw_orders(spark, odd_shop))
    assert_matches_sql(run.report().select(*REPORT_COLUMNS), "medallion_run", odd_shop)
    assert_matches_sql(spark.table("silver.orders"), "silver_orders", odd_shop)
    assert {table.name for table in spark.catalog.listTables("gold")} == {
        mart.name for mart in MARTS
    }

    monkeypatch.setattr(
        Mart,
        "store",
        lambda *args, **kwargs: pytest.fail("a finished mart was stored again"),
    )
    run.attempt(bronze_df())
    assert not run.bronze.read().isEmpty()


def test_catalog_run_reports_own_tables_and_preserves_unrelated_tables(spark, tmp_path):
    source_dir = write_tables(
        tmp_path, raw_orders=[raw_order("A"), raw_order("A"), raw_order(None, amount=5)]
    )
    medallion_catalog_run(spark, source_dir)
    spark.range(3).write.saveAsTable("bronze.unrelated")
    report = {
        name: stats
        for name, *stats in medallion_catalog_run(spark, source_dir).collect()
    }
    assert set(report) == {
        "bronze.orders",
        "silver.orders",
        *(f"gold.{mart.name}" for mart in MARTS),
    }
    assert report["bronze.orders"][1:] == [3, 205]
    assert report["gold.status_summary"] == [
        "status,order_count,total_amount,average_amount,percentage",
        1,
        100,
    ]
    assert spark.table("bronze.unrelated").count() == 3
