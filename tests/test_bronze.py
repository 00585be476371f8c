"""Tests for loading and profiling the raw export."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from orderloom.bronze import bronze_load, heavy_hitter_keys, orders_preview
from orderloom.bronze.export import get_bronze_table, load_export
from orderloom.bronze.profiles import KEY_COLUMNS
from orderloom.schemas import SchemaMismatchError
from tests.comparing import values
from tests.rows import bronze_df, raw_order, read_rows


def test_load_overwrites_table_and_returns_row_count(warehouse):
    table = get_bronze_table(warehouse)
    assert load_export(bronze_df(raw_order("old")), table) == 1
    assert (
        load_export(bronze_df(raw_order(None), raw_order("A"), raw_order("A")), table)
        == 3
    )
    assert values(table.read(), "order_id") == [None, "A", "A"]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda df: df.drop("phone"), "phone is missing"),
        (
            lambda df: df.withColumn("amount", col("amount").cast("long")),
            "amount is bigint, not int",
        ),
    ],
)
def test_load_rejects_schema_mismatch_and_leaves_table_unchanged(
    spark, warehouse, tmp_path, damage, complaint
):
    load_export(bronze_df(raw_order("old")), get_bronze_table(warehouse))
    damage(bronze_df(raw_order())).write.parquet(str(tmp_path / "raw_orders.parquet"))
    with pytest.raises(SchemaMismatchError, match=complaint):
        bronze_load(spark, str(tmp_path), warehouse.location)
    assert values(get_bronze_table(warehouse).read(), "order_id") == ["old"]


def test_preview_returns_up_to_twenty_unmodified_rows(spark, any_shop):
    source_rows = Counter(
        tuple(order.values()) for order in read_rows(any_shop, "raw_orders")
    )
    preview_rows = Counter(map(tuple, orders_preview(spark, any_shop).collect()))
    assert (
        preview_rows.total() == min(20, source_rows.total())
        and preview_rows <= source_rows
    )


@pytest.mark.parametrize("tables", ["large_shop", "odd_shop", "empty_shop"])
def test_heavy_hitters_are_within_error_bounds(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    orders = read_rows(source_dir, "raw_orders")
    exact_counts = Counter(
        (name, order[name])
        for order in orders
        for name in KEY_COLUMNS
        if order[name] is not None
    )
    approx_counts = {
        (name, value): count
        for name, value, count in heavy_hitter_keys(spark, source_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count > len(orders) / 500
    } <= set(approx_counts)
    for key, count in approx_counts.items():
        assert exact_counts[key] >= len(orders) / 1000 >= abs(count - exact_counts[key])
