"""Full refresh of the gold marts, individually or all ten together."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from orderloom.functions.numbers import total
from orderloom.gold import marts
from orderloom.operators.concurrent import run_concurrently
from orderloom.sources import inputs
from orderloom.sources.warehouse import (
    GOLD,
    AnyTable,
    AnyWarehouse,
    CatalogOptions,
    open_warehouse,
)


@dataclass(frozen=True)
class Mart:
    """A gold table definition: its build function, sort order and the column summed for its control total."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    control_column: str
    sorted_by: tuple[str, ...] = ()
    ascending: bool = True

    def table(self, warehouse: AnyWarehouse) -> AnyTable:
        return warehouse.table(GOLD, self.name)

    def store(self, orders: DataFrame, warehouse: AnyWarehouse, **notes: Any) -> None:
        """Build the mart from the given silver orders and overwrite its table."""
        self.table(warehouse).replace(self._sorted(self.build(orders)), **notes)

    def read(self, warehouse: AnyWarehouse) -> DataFrame:
        """Read the mart in sort order. Multi-file tables are re-sorted because Spark does not guarantee file order."""
        df = self.table(warehouse).read()
        return self._sorted(df) if len(df.inputFiles()) > 1 else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return (
            df.sort(*self.sorted_by, ascending=self.ascending) if self.sorted_by else df
        )


DAILY_SALES = Mart("daily_sales", marts.sales_by_day, "total_revenue", ("order_date",))
CUSTOMER_CLV = Mart("customer_clv", marts.sales_by_customer, "lifetime_value")
PRODUCT_PERFORMANCE = Mart(
    "product_performance", marts.sales_by_product, "total_revenue"
)
CITY_PERFORMANCE = Mart(
    "city_performance", marts.sales_by_city, "total_revenue", ("total_revenue",), False
)
PAYMENT_ANALYSIS = Mart(
    "payment_analysis",
    marts.sales_by_payment_method,
    "total_amount",
    ("total_amount",),
    False,
)
MONTHLY_TREND = Mart(
    "monthly_trend", marts.sales_by_month, "total_revenue", ("year_month",)
)
STATUS_SUMMARY = Mart("status_summary", marts.orders_by_status, "total_amount")
DELIVERY_PERFORMANCE = Mart(
    "delivery_performance",
    marts.delivery_times_by_city,
    "order_count",
    ("avg_delivery_days",),
)
COHORT_ANALYSIS = Mart(
    "cohort_analysis",
    marts.cohorts_by_month,
    "cohort_revenue",
    ("cohort_month", "order_month"),
)
QUALITY_DASHBOARD = Mart("quality_dashboard", marts.quality_figures, "total_records")

MARTS = (
    DAILY_SALES,
    CUSTOMER_CLV,
    PRODUCT_PERFORMANCE,
    CITY_PERFORMANCE,
    PAYMENT_ANALYSIS,
    MONTHLY_TREND,
    STATUS_SUMMARY,
    DELIVERY_PERFORMANCE,
    COHORT_ANALYSIS,
    QUALITY_DASHBOARD,
)


def gold_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild all ten marts and return each stored table's row count and control total."""
    warehouse = open_warehouse(spark, output_dir, **options)
    write_marts(inputs.validated_order_history(spark, source_dir), warehouse)
    return compute_mart_totals(warehouse)


def write_marts(
    orders: DataFrame,
    warehouse: AnyWarehouse,
    selected_marts: Iterable[Mart] = MARTS,
    **notes: Any
) -> None:
    """Write marts concurrently. All of them use the file listing captured when `orders` was opened.

    Nothing is cached: each mart reads only a few columns, so scanning Parquet is faster than populating a cache.
    """
    run_concurrently(
        orders.sparkSession,
        *[partial(mart.store, orders, warehouse, **notes) for mart in selected_marts]
    )


def compute_mart_totals(warehouse: AnyWarehouse) -> DataFrame:
    """Return row counts and control totals for all ten stored marts."""
    totals = [
        compute_control_totals(mart.name, mart.table(warehouse), mart.control_column)
        for mart in MARTS
    ]
    return reduce(DataFrame.unionByName, totals)


def compute_control_totals(
    name: str, table: AnyTable, control_column: str
) -> DataFrame:
    """Return one row with the table's row count and control total, for reconciliation with related tables."""
    return table.read().agg(
        lit(name).alias("table_name"),
        count("*").alias("row_count"),
        total(control_column).alias("control_total"),
    )


def daily_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the daily sales mart, the shop's main dashboard time series."""
    return _refresh_mart(
        DAILY_SALES, source_dir, open_warehouse(spark, output_dir, **options)
    )


def customer_clv(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of lifetime value to date and value segment per customer."""
    return _refresh_mart(
        CUSTOMER_CLV, source_dir, open_warehouse(spark, output_dir, **options)
    )


def product_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of total revenue, revenue per unit and distinct customers per product."""
    return _refresh_mart(
        PRODUCT_PERFORMANCE, source_dir, open_warehouse(spark, output_dir, **options)
    )


def city_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of sales, distinct customers and distinct products per city."""
    return _refresh_mart(
        CITY_PERFORMANCE, source_dir, open_warehouse(spark, output_dir, **options)
    )


def payment_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of revenue per payment method."""
    return _refresh_mart(
        PAYMENT_ANALYSIS, source_dir, open_warehouse(spark, output_dir, **options)
    )


def monthly_trend(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of month-over-month growth, skipping months without sales."""
    return _refresh_mart(
        MONTHLY_TREND, source_dir, open_warehouse(spark, output_dir, **options)
    )


def status_summary(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of order count, amount and percentage of orders per status."""
    return _refresh_mart(
        STATUS_SUMMARY, source_dir, open_warehouse(spark, output_dir, **options)
    )


def delivery_performance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of mean, minimum, maximum and median delivery time per city."""
    return _refresh_mart(
        DELIVERY_PERFORMANCE, source_dir, open_warehouse(spark, output_dir, **options)
    )


def cohort_analysis(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the mart of monthly activity per customer acquisition cohort."""
    return _refresh_mart(
        COHORT_ANALYSIS, source_dir, open_warehouse(spark, output_dir, **options)
    )


def quality_dashboard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    **options: CatalogOptions
) -> DataFrame:
    """Rebuild and return the one-row mart that summarises the data quality flags stored in silver."""
    return _refresh_mart(
        QUALITY_DASHBOARD, source_dir, open_warehouse(spark, output_dir, **options)
    )


def _refresh_mart(mart: Mart, source_dir: str, warehouse: AnyWarehouse) -> DataFrame:
    mart.store(inputs.validated_order_history(warehouse.spark, source_dir), warehouse)
    return mart.read(warehouse)
