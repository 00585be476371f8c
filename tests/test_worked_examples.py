"""Test reports on small datasets against hand-calculated results, independent of any SQL."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import unix_seconds

from orderloom.analytics.products import detect_price_outliers
from orderloom.jobs import JOBS
from tests.comparing import assert_same_rows, values
from tests.rows import NOON, silver_df, message, raw_order, silver_order, write_tables

MINUTES_PER_DAY = 24 * 60

RAW_ORDERS = [
    raw_order("A"),
    raw_order("A"),
    raw_order("A", order_date="15/01/2025"),
    raw_order(
        "B", order_date="02/01/2025", quantity=0, amount=-30, payment_method=" card"
    ),
    raw_order(
        "B",
        customer_id="bob",
        amount=None,
        status="pending",
        city=None,
        delivery_date="2025-01-01",
    ),
    raw_order(None, city=" easton"),
    raw_order("C", order_date="soon", quantity=-1, amount=5),
    raw_order("D", email="nobody", amount=7, payment_method="Cash"),
    raw_order("E", phone="123", amount=9, payment_method=" "),
]
ORDER_HISTORY = [
    silver_order("1", "2024-01-10", wait=2, amount=15_000),
    silver_order(
        "2",
        "2024-01-20",
        wait=9,
        amount=5_000,
        product_name="Pan",
        quantity=2,
        customer_id="bob",
    ),
    silver_order("3", "2024-01-25", wait=0, amount=1_000, is_refund=True),
    silver_order(
        "4",
        "2024-02-05",
        amount=400,
        status="Cancelled",
        payment_method="Cash",
        email="new@shop.example",
    ),
    silver_order(
        "5",
        "2024-03-05",
        amount=10_000,
        payment_method="Cash",
        email="new@shop.example",
    ),
]
DUPLICATE_MESSAGE = message("A", status="Pending")
ORDER_FEED = [
    DUPLICATE_MESSAGE,
    DUPLICATE_MESSAGE,
    message("A", "update", minute=10, delay=timedelta(hours=25), status=" pending"),
    message("A", "update", minute=MINUTES_PER_DAY, amount=-120),
    message("B", status=None, amount=50, delay=timedelta(hours=1)),
    message("B", "delete", minute=MINUTES_PER_DAY),
]

JANUARY_15 = date(2025, 1, 15)
JANUARY_16 = date(2025, 1, 16)
ANN = "ann@shop.example"
NEW = "new@shop.example"
PHONE = "+999000000001"
HOUR_MICROS = 3_600_000_000

EXPECTED = {
    "bronze_quality_profile": [(9, 1, 3, 2, 1, 1, 1, 1, 1, 1, 1, 1, 1)],
    "silver_row_funnel": [
        (1, "raw", 9, 0),
        (2, "deduplicated", 8, 1),
        (3, "order_id", 7, 1),
        (4, "order_date", 6, 1),
        (5, "email", 5, 1),
        (6, "phone", 4, 1),
    ],
    "ambiguous_order_dates": [
        ("B", "ann", "02/01/2025", date(2025, 1, 2), date(2025, 2, 1), "day_first")
    ],
    "nonpositive_quantity": [
        (
            "B",
            "ann",
            date(2025, 1, 2),
            "Kettle",
            0,
            -30,
            "Delivered",
            "Easton",
            " card",
            ANN,
            PHONE,
            date(2025, 1, 18),
        )
    ],
    "distinct_payment_methods": [("Card",), (" card",)],
    "repeated_order_ids": [
        ("A", 2, 1, 1, 200, "resent"),
        ("B", 2, 2, 2, 30, "conflict"),
    ],
    "revenue_reconciliation": [
        ("2025-01", "rejected", 3, 116),
        ("2025-01", "duplicate", 1, 100),
        ("2025-01", "refund", 1, 30),
        ("2025-01", "revenue", 2, 200),
        ("2025-01", "other_status", 1, 0),
        ("unreadable", "rejected", 1, 5),
    ],
    "silver_repair_summary": [
        ("order_date_reformatted", 2, 0.5),
        ("quantity_set_to_one", 1, 0.25),
        ("amount_set_to_zero", 1, 0.25),
        ("amount_taken_as_refund", 1, 0.25),
        ("status_set_to_unknown", 0, 0.0),
        ("city_set_to_unknown", 1, 0.25),
        ("payment_method_set_to_unknown", 0, 0.0),
        ("status_tidied", 1, 0.25),
        ("city_tidied", 0, 0.0),
        ("payment_method_tidied", 1, 0.25),
        ("email_tidied", 0, 0.0),
        ("delivery_date_assumed", 0, 0.0),
    ],
    "silver_load_drift": [
        ("product_name", 0.2, 0, 0, 1),
        ("status", 0.25, 1, 1, 1),
        ("city", 0.25, 1, 1, 0),
        ("payment_method", 0.4, 0, 0, 1),
        ("is_refund", 0.05, 0, 0, 0),
        ("quantity", 0.2, 0, 0, 1),
        ("amount", 1.0, 3, 4, 5),
        ("delivery_days", 0.25, 2, 2, 3),
    ],
    "payment_analysis": [
        ("Card", 2, 20_000, 10_000.0, 0, 0, 0.0),
        ("Cash", 1, 10_000, 10_000.0, 0, 0, 0.0),
    ],
    "status_summary": [
        ("Delivered", 4, 31_000, 7_750.0, 80.0),
        ("Cancelled", 1, 400, 400.0, 20.0),
    ],
    "daily_order_backlog": [
        (JANUARY_15, "pending", 1, 100),
        (JANUARY_15, "unknown", 1, 50),
        (JANUARY_16, "delivered", 1, 120),
    ],
    "feed_lateness": [
        (JANUARY_15, 2, 1, 0, 0, HOUR_MICROS, 0),
        (JANUARY_16, 3, 0, 1, 1, 25 * HOUR_MICROS, 1),
    ],
    "customer_contact_history": [
        ("ann", 1, ANN, PHONE, date(2024, 1, 10), date(2024, 2, 5), False),
        ("ann", 2, NEW, PHONE, date(2024, 2, 5), None, True),
        ("bob", 1, ANN, PHONE, date(2024, 1, 20), None, True),
    ],
    "top_products_by_city_month": [
        ("Easton", "2024-01", 1, "Kettle", 15_000, 1, 0.75),
        ("Easton", "2024-01", 2, "Pan", 5_000, 2, 0.25),
        ("Easton", "2024-03", 1, "Kettle", 10_000, 1, 1.0),
    ],
    "payment_refund_rates": [
        ("Card", "2024-01", 2, 20_000, 1, 1_000, 19_000, 1 / 3),
        ("Cash", "2024-03", 1, 10_000, 0, 0, 10_000, 0.0),
    ],
    "city_monthly_growth": [
        ("Easton", "2024-01", 20_000, None, None, None, None),
        ("Easton", "2024-02", 0, 20_000, None, -1.0, None),
        ("Easton", "2024-03", 10_000, 0, None, None, None),
    ],
    "product_status_mix": [
        ("Kettle", 3, 1, 0, 0, 4, 0.25, 0.0),
        ("Pan", 1, 0, 0, 0, 1, 0.0, 0.0),
    ],
    "delivery_time_percentiles": [
        ("Easton", "2024-01", 2, 2, 9, 9, 0.5),
        ("Easton", "2024-03", 1, 3, 3, 3, 1.0),
    ],
    "cohort_retention": [
        ("2024-01", 0, 2, 2, 1.0, 10_500.0),
        ("2024-01", 1, 2, 0, 0.0, 10_500.0),
        ("2024-01", 2, 2, 1, 0.5, 15_500.0),
    ],
    "customer_segment_migration": [
        ("2024-01", "None", "New", 2, 20_000),
        ("2024-03", "New", "Regular", 1, 10_000),
    ],
    "customer_growth_accounting": [
        ("2024-01", 2, 2, 0, 0, 0),
        ("2024-02", 0, 0, 0, 0, 2),
        ("2024-03", 1, 0, 0, 1, 0),
    ],
    "customer_revenue_concentration": [
        ("ann", 25_000, 1, 25_000, 5 / 6),
        ("bob", 5_000, 2, 30_000, 1.0),
    ],
    "customer_profile": [
        ("ann", 4, 1, 1, date(2024, 3, 5), NEW, PHONE, "Kettle", "Easton", "Card"),
        ("bob", 1, 0, 0, date(2024, 1, 20), ANN, PHONE, "Pan", "Easton", "Card"),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    tables = {
        "raw_orders": RAW_ORDERS,
        "order_history": ORDER_HISTORY,
        "order_feed": ORDER_FEED,
    }
    source_dir = write_tables(tmp_path_factory.mktemp("worked"), **tables)
    return lambda job_name: JOBS[job_name](spark, source_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(run, name):
    assert_same_rows(run(name).collect(), EXPECTED[name])


def test_column_profile(run):
    profile = {
        column: tuple(stats)
        for column, *stats in run("bronze_column_profile").collect()
    }
    assert len(profile) == 12
    assert profile["order_id"] == (1, 0, 5, 1, "A", 3)
    assert profile["amount"] == (1, 0, 5, 3, "100", 4)
    assert profile["payment_method"] == (0, 1, 4, 5, "Card", 6)


def test_status_history(run):
    minute_offsets = {
        name: (unix_seconds(name) - NOON.timestamp()) / 60
        for name in ("valid_from", "valid_to")
    }
    assert_same_rows(
        run("order_status_history").withColumns(minute_offsets).collect(),
        [
            ("A", 1, "pending", 0.0, float(MINUTES_PER_DAY), False),
            ("A", 2, "delivered", float(MINUTES_PER_DAY), None, True),
            ("B", 1, "unknown", 0.0, float(MINUTES_PER_DAY), False),
            ("B", 2, "deleted", float(MINUTES_PER_DAY), None, True),
        ],
    )


def test_sales_cube(run):
    january = (2, 20_000, 3, 2)
    march = (1, 10_000, 1, 1)
    total = (3, 30_000, 4, 2)
    month_payment_groups = [
        (0, "2024-01", "Card", january),
        (0, "2024-03", "Cash", march),
        (1, "2024-01", None, january),
        (1, "2024-03", None, march),
        (4, None, "Card", january),
        (4, None, "Cash", march),
        (5, None, None, total),
    ]
    expected = [
        (grouping_id + city_bit, month, city, payment_method, *metrics)
        for grouping_id, month, payment_method, metrics in month_payment_groups
        for city_bit, city in ((0, "Easton"), (2, None))
    ]
    assert_same_rows(run("sales_cube").collect(), expected)


def test_price_at_exactly_ten_times_median_is_not_an_outlier():
    prices = [(101, 3)] * 5 + [(1010, 3), (1011, 3), (101, 30), (101, 31)]
    orders_df = silver_df(
        *[silver_order(amount=amount, quantity=quantity) for amount, quantity in prices]
    )
    assert values(
        detect_price_outliers(orders_df), "amount", "quantity", "direction"
    ) == [(101, 31, "low"), (1011, 3, "high")]
