"""Tests for merges and appends: conflict resolution, untouched partitions and idempotency."""

import random
from datetime import date
from pathlib import Path

from orderloom.changes.append import append_new_orders
from orderloom.changes.merge import build_change_log, build_feed_upsert
from orderloom.gold import marts
from orderloom.gold.incremental import (
    get_customer_mart,
    get_daily_mart,
    refresh_customers,
    refresh_days,
)
from orderloom.session import temporary_setting
from orderloom.silver.orders import monthly_silver_table, silver_table
from orderloom.sources import inputs
from tests.comparing import assert_same_table, values
from tests.counters import counted
from tests.rows import bronze_df, feed_df, silver_df, message, raw_order, silver_order


def long_product_names(count: int) -> list[str]:
    """Generate long, random product names that dominate shuffle size if their rows are shuffled."""
    rng = random.Random(1)
    return [rng.randbytes(2000).hex() for _ in range(count)]


def test_upsert_applies_latest_valid_message_and_preserves_other_partitions(warehouse):
    duplicate_order = silver_order("twice", "2024-02-01")
    existing_df = silver_df(
        silver_order("quiet"),
        duplicate_order,
        duplicate_order,
        silver_order("gone", "2024-03-01"),
    )
    table = monthly_silver_table(warehouse, existing_df)
    january_folder = table.folders()[0]
    messages = feed_df(
        message("twice", "update", minute=2, amount=2),
        message("twice", "update", minute=1, amount=1),
        message("twice", "update", minute=3, amount=3, phone="cut"),
        message("gone", "delete"),
        message("back", "delete"),
        message("back", "insert", amount=4),
    )
    for _ in range(2):
        build_feed_upsert(messages, table.read()).write_to(table)
        assert values(table.read(), "order_id", "amount") == [
            ("back", 4),
            ("quiet", 100),
            ("twice", 2),
        ]
    assert january_folder in table.folders() and len(table.folders()) == 2


def test_change_log_ignores_no_op_messages():
    existing_df = silver_df(
        *[
            silver_order(order_id, "2025-01-15")
            for order_id in ("same", "twin", "twin", "moved")
        ]
    )
    messages = feed_df(
        message("same"), message("twin"), message("moved", city="Weston", amount=-130)
    )
    assert values(
        build_change_log(existing_df, build_feed_upsert(messages, existing_df))
    ) == [
        ("moved", "changed", 1, 1, 30, "amount,city,is_refund"),
        ("twin", "changed", 2, 1, -100, ""),
    ]


def test_change_log_handles_nulls_duplicates_and_empty_tables():
    day = "2025-01-15"
    existing_df = silver_df(
        *[
            silver_order(order_id, day)
            for order_id in (None, "", "quiet", "gone", "gone", "reused")
        ],
        silver_order("reused", day, customer_id="bob", amount=None),
        *[
            silver_order(order_id, day, product_name=None)
            for order_id in ("still null", "named")
        ],
    )
    messages = feed_df(
        message(None, amount=1),
        message(None, "delete"),
        message("", customer_id=None),
        *[message("gone", "delete"), message("fresh", amount=None)] * 2,
        message("never stored", "delete"),
        message("reused"),
        message("still null", product_name=None),
        message("named"),
    )
    assert values(
        build_change_log(existing_df, build_feed_upsert(messages, existing_df))
    ) == [
        ("", "changed", 1, 1, 0, "customer_id"),
        ("fresh", "added", 0, 1, 0, ""),
        ("gone", "removed", 2, 0, -200, ""),
        ("named", "changed", 1, 1, 0, "product_name"),
        ("reused", "changed", 2, 1, 0, "customer_id,amount"),
    ]
    assert (
        values(build_change_log(existing_df, build_feed_upsert(feed_df(), existing_df)))
        == []
    )
    assert values(
        build_change_log(
            silver_df(), build_feed_upsert(feed_df(message("A")), silver_df())
        )
    ) == [("A", "added", 0, 1, 100, "")]


def test_change_log_shuffles_full_rows_only_for_matched_orders(spark):
    names = long_product_names(300)
    existing_df = silver_df(
        silver_order("moved", "2025-01-15"),
        *[silver_order(product_name=name) for name in names],
    )
    upsert = build_feed_upsert(
        feed_df(
            message("moved", city="Weston"),
            *[message(product_name=name) for name in names],
        ),
        existing_df,
    )
    with temporary_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), counted(spark) as metrics:
        changes = values(
            build_change_log(existing_df, upsert), "change_kind", "changed_columns"
        )
    assert metrics.bytes_shuffled < sum(map(len, names)) / 10
    assert changes == [*[("added", "")] * 300, ("changed", "city")]


def test_append_skips_existing_orders_without_rewriting_files(warehouse):
    table = monthly_silver_table(
        warehouse, silver_df(silver_order("A", customer_id=None))
    )
    existing_folders = set(table.folders())
    raw_df = bronze_df(
        raw_order("A", customer_id=None, order_date="15/01/2024", amount=1),
        raw_order("late", order_date="2024-01-20"),
        raw_order("B"),
        raw_order("B", order_date="2025/01/15"),
    )
    assert values(append_new_orders(raw_df, table)) == [
        ("2024-01", 1, 1, 1, 2, 200),
        ("2025-01", 0, 2, 0, 2, 200),
    ]
    assert values(append_new_orders(raw_df, table)) == [
        ("2024-01", 2, 0, 2, 2, 200),
        ("2025-01", 2, 0, 2, 2, 200),
    ]
    assert existing_folders < set(table.folders())


def test_append_handles_null_keys_duplicates_invalid_rows_and_empty_export(warehouse):
    existing_orders = [silver_order("held", customer_id=None)] * 2 + [
        silver_order("spoilt"),
        silver_order(""),
    ]
    table = monthly_silver_table(warehouse, silver_df(*existing_orders))
    assert values(append_new_orders(bronze_df(), table)) == [
        ("2024-01", 4, 0, 0, 4, 400)
    ]
    # The invalid contact details and dates are synthetic.
    raw_df = bronze_df(
        *[
            raw_order("held", customer_id=None, order_date=day)
            for day in ("2024-01-15", "2024-01-15", "2024/01/15")
        ],
        raw_order("held", customer_id="", order_date="2024-01-15", amount=1),
        raw_order("spoilt", order_date="2024-01-15", phone=None),
        raw_order("", order_date="2024-01-15"),
        raw_order("copied", customer_id=None, amount=2, email="none"),
        *[raw_order("copied", customer_id=None, amount=amount) for amount in (4, 3, 3)],
        *[raw_order(None), raw_order("undated", order_date=None)] * 2,
        raw_order("misdated", order_date="soon"),
        {},
    )
    assert values(append_new_orders(raw_df, table)) == [
        ("2024-01", 4, 1, 3, 5, 401),
        ("2025-01", 0, 1, 0, 1, 3),
    ]
    assert values(table.read().where("amount < 100"), "order_id", "amount") == [
        ("copied", 3),
        ("held", 1),
    ]


def test_append_shuffles_unique_orders_only_once(spark, warehouse):
    names = long_product_names(300)
    table = monthly_silver_table(warehouse, silver_df(silver_order()))
    with counted(spark) as metrics:
        report = append_new_orders(
            bronze_df(*[raw_order(product_name=name) for name in names]), table
        )
    assert metrics.bytes_shuffled < 1.3 * sum(map(len, names))
    assert values(report, "rows_added") == [0, 300]


def test_append_does_not_shuffle_existing_keys_absent_from_batch(spark, warehouse):
    table = monthly_silver_table(
        warehouse, silver_df(*[silver_order(str(i)) for i in range(1000)])
    )
    with temporary_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), counted(spark) as metrics:
        report = append_new_orders(
            bronze_df(raw_order("7", order_date="2024-01-15")), table
        )
    assert metrics.rows_shuffled < 100
    assert values(report, "rows_added", "rows_skipped") == [(0, 1)]


def test_load_writes_one_file_per_small_partition_regardless_of_task_count(
    spark, warehouse
):
    days = [f"2024-{1 + i % 4:02d}-10" for i in range(120)]
    with temporary_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        table = monthly_silver_table(
            warehouse,
            silver_df(*[silver_order(order_date=day) for day in days]).repartition(6),
        )
        append_new_orders(
            bronze_df(*[raw_order(order_date=day) for day in days]).repartition(6),
            table,
        )
    assert [
        len(list(Path(folder).glob("*.parquet"))) for folder in table.folders()
    ] == [1] * 8


def test_small_feed_leaves_most_customer_buckets_unchanged(warehouse):
    orders = silver_df(*[silver_order(str(i), customer_id=f"c{i}") for i in range(300)])
    mart = get_customer_mart(warehouse, buckets=40)
    mart.replace(mart.gathered(marts.sales_by_customer(orders)))
    folders_before = set(mart.folders())
    deletes = feed_df(*[message(str(i), "delete") for i in range(3)])
    refresh_customers(
        get_customer_mart(warehouse), orders, build_feed_upsert(deletes, orders)
    )
    assert (
        len(folders_before) == 40
        and 37 <= len(folders_before & set(mart.folders())) < 40
    )
    assert mart.read().count() == 297


def test_fully_rebuilt_table_is_repartitioned_by_month(warehouse):
    silver_table(warehouse).replace(
        silver_df(silver_order("A"), silver_order("B", "2024-02-01"))
    )
    table = monthly_silver_table(warehouse, silver_df(silver_order("unused")))
    assert values(table.read(["2024-02"]), "order_id") == ["B"]
    assert values(silver_table(warehouse).read(), "order_id") == ["A", "B"]


def test_order_date_change_refreshes_both_days_and_preserves_other_years(warehouse):
    orders = silver_df(
        silver_order(order_date="2023-05-01"), silver_order("moved", "2024-01-15")
    )
    mart = get_daily_mart(warehouse)
    mart.replace(marts.sales_by_day(orders))
    unaffected_folder = mart.folders()[0]
    upsert = build_feed_upsert(feed_df(message("moved", "update")), orders)
    assert refresh_days(mart, orders, upsert) == ["2024-01-15", "2025-01-15"]
    assert values(mart.read(), "order_date") == [date(2023, 5, 1), date(2025, 1, 15)]
    assert unaffected_folder in mart.folders()


def test_incremental_customer_refresh_matches_full_rebuild(spark, warehouse, any_shop):
    orders = inputs.order_history(spark, any_shop)
    upsert = build_feed_upsert(inputs.order_feed(spark, any_shop), orders)
    mart = get_customer_mart(warehouse)
    mart.replace(marts.sales_by_customer(orders))
    refresh_customers(mart, orders, upsert)
    assert_same_table(
        mart.read().toArrow(),
        marts.sales_by_customer(upsert.applied_to(orders)).toArrow(),
    )
