"""Incremental update between full loads: apply the change feed to the silver table and all ten marts."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.changes.merge import build_feed_upsert
from orderloom.gold.incremental import (
    get_customer_mart,
    get_daily_mart,
    refresh_customers,
    refresh_days,
)
from orderloom.gold.refresh import (
    CUSTOMER_CLV,
    DAILY_SALES,
    MARTS,
    compute_mart_totals,
    write_marts,
)
from orderloom.silver.orders import monthly_silver_table
from orderloom.sources import inputs
from orderloom.sources.tables import Table
from orderloom.sources.warehouse import Warehouse


def medallion_update(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into silver, refresh all ten marts, and return their control totals."""
    warehouse = Warehouse(spark, output_dir)
    silver = monthly_silver_table(
        warehouse, inputs.validated_order_history(spark, source_dir)
    )
    apply_feed(inputs.order_feed(spark, source_dir), silver, warehouse)
    return compute_mart_totals(warehouse)


def apply_feed(feed: DataFrame, silver: Table, warehouse: Warehouse) -> None:
    """Upsert the feed into silver, then refresh the marts. If interrupted, rerun with the same or an extended feed.

    Each mart is committed with the silver version it reflects. The daily and customer marts are refreshed
    incrementally if that is exactly the version before this upsert. Otherwise another job or an interrupted
    run intervened, and they are rebuilt. The other marts are always rebuilt, because nearly any feed
    affects their few large groups.

    Silver does not track which message wrote a row, so the feed must include the latest message so far
    for every order it contains.
    """
    version_before = silver.version()
    orders_before = silver.read()
    upsert = build_feed_upsert(feed, orders_before)
    upsert.write_to(silver)
    incremental_marts = {
        DAILY_SALES: (get_daily_mart(warehouse), refresh_days),
        CUSTOMER_CLV: (get_customer_mart(warehouse), refresh_customers),
    }
    stale_marts = list(MARTS)
    for mart, (table, refresh) in incremental_marts.items():
        if table.notes().get("silver_version") == version_before:
            refresh(table, orders_before, upsert, silver_version=silver.version())
            stale_marts.remove(mart)
    write_marts(silver.read(), warehouse, stale_marts, silver_version=silver.version())
