"""Edge-case tests for the marts' business rules, with expected values calculated by hand."""

from datetime import date

import pytest

from orderloom.gold import gold_refresh, marts
from orderloom.gold.refresh import MARTS
from orderloom.sources.warehouse import Warehouse
from tests.comparing import values
from tests.odd_rows import INT_MAX
from tests.rows import silver_df, silver_order


def test_sales_include_only_delivered_non_refund_orders():
    sale = silver_order(amount=INT_MAX, quantity=2)
    excluded = [
        silver_order(is_refund=True),
        silver_order(status=" Delivered"),
        silver_order(status="Returned"),
    ]
    assert values(marts.sales_by_day(silver_df(sale, sale, *excluded))) == [
        (date(2024, 1, 15), 2, 2 * INT_MAX, INT_MAX, 1, 4, 2 * INT_MAX)
    ]


def test_ratios_round_half_away_from_zero_and_are_null_for_zero_divisor():
    orders = silver_df(
        silver_order(amount=201, quantity=200),
        silver_order(product_name="Pan", quantity=0),
    )
    assert values(
        marts.sales_by_product(orders),
        "product_name",
        "revenue_per_unit",
        "revenue_rank",
    ) == [
        ("Kettle", 1.01, 1),
        ("Pan", None, 1),
    ]
    anonymous_orders = silver_df(silver_order(customer_id=None))
    assert values(
        marts.sales_by_city(anonymous_orders), "unique_customer", "order_per_customer"
    ) == [(0, None)]


def test_segment_lower_bounds_are_exclusive():
    segments = {
        20_000: "New",
        20_001: "Regular",
        50_000: "Regular",
        50_001: "Premium",
        100_000: "Premium",
    }
    segments[100_001] = "VIP"
    orders = silver_df(
        *[silver_order(customer_id=str(value), amount=value) for value in segments]
    )
    assert (
        dict(
            values(
                marts.sales_by_customer(orders), "lifetime_value", "customer_segment"
            )
        )
        == segments
    )


def test_order_frequency_uses_inclusive_tenure():
    orders = silver_df(
        silver_order(),
        silver_order(order_date="2024-01-17"),
        silver_order(customer_id="bob"),
    )
    assert values(
        marts.sales_by_customer(orders), "customer_tenure_dayes", "order_frequency"
    ) == [(0, 1.0), (2, 0.67)]


def test_growth_skips_empty_months_and_is_null_after_zero_revenue():
    amounts = {"2023-12-31": 0, "2024-01-01": 300, "2024-04-01": 100}
    trend = marts.sales_by_month(
        silver_df(
            *[silver_order(order_date=day, amount=x) for day, x in amounts.items()]
        )
    )
    assert values(trend, "year_month", "prev_month_revenue", "mom_growth_pct") == [
        ("2023-12", None, None),
        ("2024-01", 0, None),
        ("2024-04", 300, -66.67),
    ]


def test_delivery_times_use_lower_median_and_exclude_negative_durations():
    orders = silver_df(
        *[silver_order(wait=days, is_refund=days == 7) for days in (-1, 0, 2, 3, 7)]
    )
    assert values(marts.delivery_times_by_city(orders)) == [("Easton", 4, 3.0, 0, 7, 2)]


def test_cohort_starts_at_first_delivered_order_even_if_refunded():
    orders = silver_df(
        silver_order(order_date="2023-11-01", status="Cancelled"),
        silver_order(order_date="2023-12-01", is_refund=True),
        silver_order(),
        silver_order(),
        silver_order(customer_id=None),
    )
    assert values(marts.cohorts_by_month(orders)) == [
        ("2023-12", "2023-12", 1, 100),
        ("2023-12", "2024-01", 1, 200),
    ]


def test_quality_dashboard_handles_empty_table():
    assert values(marts.quality_figures(silver_df())) == [
        (0, None, None, None, 0, 0, None)
    ]


@pytest.fixture(scope="module")
def refreshed_twice(spark, odd_shop, shop):
    warehouse = Warehouse(spark)
    gold_refresh(spark, odd_shop, warehouse.location)
    return warehouse, gold_refresh(spark, shop, warehouse.location)


def test_refresh_overwrites_previous_results(spark, refreshed_twice, shop):
    _, report = refreshed_twice
    assert values(report) == values(gold_refresh(spark, shop))


@pytest.mark.parametrize(
    "mart", [mart for mart in MARTS if mart.sorted_by], ids=lambda mart: mart.name
)
def test_mart_is_written_in_sort_order(refreshed_twice, mart):
    warehouse, _ = refreshed_twice
    rows = mart.table(warehouse).read().select(*mart.sorted_by).collect()
    assert rows == sorted(rows, reverse=not mart.ascending)
