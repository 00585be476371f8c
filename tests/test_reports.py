"""Boundary tests for reports, with hand-calculated expected values."""

from datetime import UTC, date, datetime, timedelta

from orderloom.analytics.baskets import mine_frequent_itemsets, count_product_pairs
from orderloom.analytics.customer_value import (
    compute_purchase_intervals,
    compute_rfm_scores,
)
from orderloom.analytics.finance import compute_restatements, compute_revenue_bridge
from orderloom.analytics.fulfilment import compute_order_aging, detect_order_spikes
from orderloom.analytics.products import detect_price_outliers, rank_products_by_revenue
from orderloom.analytics.revenue import compute_rolling_sales
from tests.comparing import values
from tests.rows import silver_df, silver_order


def day(offset: int) -> date:
    return date(2024, 1, 1) + timedelta(offset)


def make_baskets(*baskets: str):
    """Build orders with one customer per string and one purchased product per character."""
    return silver_df(
        *[
            silver_order(customer_id=str(n), product_name=p)
            for n, items in enumerate(baskets)
            for p in items
        ]
    )


def test_abc_class_uses_cumulative_share_of_higher_ranked_products():
    orders = silver_df(
        *[
            silver_order(product_name=p, amount=x)
            for p, x in zip("abcde", (40, 40, 15, 4, 1))
        ]
    )
    assert values(rank_products_by_revenue(orders), "revenue_rank", "abc_class") == [
        (1, "A"),
        (1, "A"),
        (3, "B"),
        (4, "C"),
        (5, "C"),
    ]


def test_exactly_ten_times_median_price_is_not_an_outlier():
    orders = silver_df(
        *[silver_order(amount=amount) for amount in (9, 10, 100, 500, 1000, 1001)]
    )
    assert values(
        detect_price_outliers(orders), "amount", "median_unit_price", "direction"
    ) == [
        (9, 100, "low"),
        (1001, 100, "high"),
    ]


def test_tied_customers_get_equal_rfm_scores():
    orders = silver_df(
        *[
            silver_order(customer_id=name, amount=x)
            for name, x in zip("abcde", (1, 2, 2, 2, 3))
        ]
    )
    assert values(compute_rfm_scores(orders), "m_score", "f_score") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (2, 1),
        (5, 1),
    ]


def test_customer_is_overdue_only_beyond_twice_median_purchase_interval():
    offsets = {"due": (0, 2, 6), "overdue": (0, 2, 5), "once": (12, 12)}
    orders = silver_df(
        *[
            silver_order(customer_id=name, order_date=day(n))
            for name in offsets
            for n in offsets[name]
        ]
    )
    assert values(compute_purchase_intervals(orders)) == [
        ("due", 3, 2, 4, 3.0, False),
        ("overdue", 3, 2, 3, 2.5, True),
    ]


def test_window_boundaries_for_7_day_sales_30_day_buyers_and_year_to_date():
    orders = silver_df(
        silver_order(order_date=day(-1)),
        silver_order(customer_id=None, order_date=day(29), amount=1),
    )
    series = {
        sales_date: metrics
        for sales_date, *metrics in compute_rolling_sales(orders).collect()
    }
    assert [series[day(n)] for n in (-1, 5, 6, 28, 29)] == [
        [100, 100, 100, 1],
        [0, 100, 0, 1],
        [0, 0, 0, 1],
        [0, 0, 0, 1],
        [1, 1, 1, 0],
    ]


def test_age_band_bounds_are_inclusive():
    orders = silver_df(
        *[
            silver_order(order_date=day(-age), status=" ON hold")
            for age in (0, 7, 8, 30, 31, 90, 91)
        ]
    )
    assert values(compute_order_aging(orders), "age_band", "order_count") == [
        ("0-7", 2),
        ("31-90", 2),
        ("8-30", 2),
        ("91+", 1),
    ]


def test_spike_requires_over_three_times_baseline_and_five_orders():
    counts = {
        ("level", 0): 56,
        ("level", 28): 6,
        ("peak", 0): 56,
        ("peak", 28): 7,
        ("tiny", 28): 4,
    }
    orders = silver_df(
        *[
            silver_order(city=c, order_date=day(n))
            for (c, n), count in counts.items()
            for _ in range(count)
        ]
    )
    assert values(detect_order_spikes(orders), "city", "baseline", "is_spike") == [
        ("level", 2, False),
        ("peak", 2, True),
        ("tiny", 0, False),
    ]


def test_product_pair_counts_include_largest_baskets():
    assert values(
        count_product_pairs(make_baskets("abcde", "abcd", "ab", "a", "c"))
    ) == [("a", "b", 4, 3, 3, 0.75, 1.25)]


def test_itemset_at_minimum_support_is_frequent():
    itemsets = mine_frequent_itemsets(make_baskets(*["abc"] * 9, "ab", "z"))
    assert values(itemsets, "products", "customer_count") == [
        (["a"], 10),
        (["a", "b"], 10),
        (["b"], 10),
    ]


def test_revenue_bridge_splits_growth_into_volume_price_and_assortment():
    january = [
        silver_order(quantity=2, amount=200),
        silver_order(product_name="Rug", amount=50),
    ]
    february = [
        silver_order(order_date=day(31), quantity=3, amount=330),
        silver_order(order_date=day(31), product_name="Tent", amount=70),
    ]
    assert values(compute_revenue_bridge(silver_df(*january, *february))) == [
        ("2024-01", 0, 0, 0, 250, 0, 250),
        ("2024-02", 250, 100, 30, 70, -50, 400),
    ]


def test_period_closes_at_end_of_fifth_day_of_next_month():
    close_time = datetime(2024, 2, 6, tzinfo=UTC)
    on_time = silver_order(processed_timestamp=close_time - timedelta(microseconds=1))
    late = silver_order(processed_timestamp=close_time, amount=7)
    assert values(compute_restatements(silver_df(on_time, late))) == [
        ("2024-01", 100, 1, 7, 107, 1)
    ]
