"""Tests for customer PII erasure. All names and contact details are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orderloom.gold.refresh import MARTS
from orderloom.plans import customer_erasure, erasure
from orderloom.session import temporary_setting
from orderloom.sources import inputs
from tests.comparing import values
from tests.counters import counted
from tests.rows import NOON, silver_df, message, raw_order, silver_order, write_tables

NO_EMAIL = "erased@erased.invalid"
NO_PHONE = "000000000000"
BOB = {"email": "bob@shop.example", "phone": "+999000000002"}


def test_erases_pii_from_all_tables_and_files(spark, warehouse, tmp_path):
    source_dir = write_tables(
        tmp_path / "source",
        raw_orders=[raw_order("A"), raw_order("B", email="ann at home", phone=None)],
        order_history=[
            silver_order(
                "C", customer_id="guest", email=" ANN@shop.example", phone=BOB["phone"]
            ),
            silver_order("D", customer_id="bob", **BOB),
        ],
        order_feed=[
            message("E", customer_id=None, email="ann at home", phone="999-000-000-007")
        ],
        customer_signups=[
            {"customer_id": "ann", "full_name": "Ann Example", "phone": "999000000007"}
        ],
        erasure_requests=[
            {"customer_id": customer_id, "requested_at": NOON}
            for customer_id in ("ann", "ann", None, "nobody")
        ],
    )
    assert values(customer_erasure(spark, source_dir, warehouse.location)) == [
        ("bronze_orders", "A", "ann", 100, None, NO_EMAIL, NO_PHONE),
        ("bronze_orders", "B", "ann", 100, None, "erased", None),
        ("customer_signups", None, "ann", None, "erased", None, NO_PHONE),
        ("order_feed", "E", None, 100, None, "ann at home", NO_PHONE),
        ("order_history", "C", "guest", 100, None, NO_EMAIL, BOB["phone"]),
        ("order_history", "D", "bob", 100, None, *BOB.values()),
        ("silver_orders", "A", "ann", 100, None, NO_EMAIL, NO_PHONE),
        ("silver_quarantine", "B", "ann", 100, None, "erased", None),
    ]
    file_contents = str(
        [
            pq.ParquetFile(file).read().to_pylist()
            for file in Path(warehouse.location).rglob("*.parquet")
        ]
    )
    assert "bob@" in file_contents
    assert not [
        pii
        for pii in ("ann@", "ANN@", "Ann Example", "000000001", "000000007")
        if pii in file_contents
    ]


def shuffled_bytes(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def test_unaffected_rows_are_not_shuffled_when_requests_exceed_broadcast_threshold(
    spark, warehouse, tmp_path
):
    # Use long, random emails so that shuffling these rows even once would dominate the shuffle size.
    rng = random.Random(1)
    emails = [f"{rng.randbytes(2000).hex()}@shop.example" for _ in range(500)]
    unaffected_orders = [
        raw_order(customer_id="bob", email=email, phone=BOB["phone"])
        for email in emails
    ]
    source_dir = write_tables(
        tmp_path / "source",
        raw_orders=[
            raw_order("A"),
            raw_order("A"),
            raw_order("B", customer_id="guest"),
            *unaffected_orders,
        ],
        erasure_requests=[{"customer_id": "ann", "requested_at": NOON}],
    )
    bytes_before = shuffled_bytes(spark)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result_df = customer_erasure(spark, source_dir, warehouse.location)
    assert shuffled_bytes(spark) - bytes_before < sum(map(len, emails)) / 10
    assert values(result_df, "email") == sorted(
        2 * [*emails, NO_EMAIL, NO_EMAIL, NO_EMAIL]
    )


def test_orders_are_not_rescanned_for_each_mart(spark, warehouse, tmp_path):
    unaffected_orders = [raw_order(customer_id="bob", **BOB) for _ in range(1000)]
    edge_case_orders = [
        *[raw_order("A", customer_id=None)] * 3,
        *[raw_order(None, email="", phone=None)] * 2,
    ]
    source_dir = write_tables(
        tmp_path / "source",
        raw_orders=edge_case_orders + unaffected_orders,
        erasure_requests=[{"customer_id": "ann", "requested_at": NOON}],
    )
    with counted(spark) as metrics:
        result_df = customer_erasure(spark, source_dir, warehouse.location)
    # Expected scans: 6 to write the tables, 6 to erase bronze and silver, and 5 and 13 for the two checks.
    assert metrics.rows_read < 31 * len(unaffected_orders)
    assert values(
        result_df.where("email != 'bob@shop.example'"),
        "table_name",
        "order_id",
        "email",
    ) == [
        *[("bronze_orders", None, "erased")] * 2,
        *[("bronze_orders", "A", "ann@shop.example")] * 3,
        ("silver_orders", "A", "ann@shop.example"),
        *[("silver_quarantine", None, "erased")] * 2,
        *[("silver_quarantine", "A", "ann@shop.example")] * 2,
    ]


def test_control_totals_match_fully_built_marts(spark, any_shop):
    orders = inputs.order_history(spark, any_shop)
    if not orders.isEmpty():
        orders = orders.union(
            silver_df(*[silver_order() | {name: None} for name in orders.columns])
        )
    expected = [
        tuple(mart.build(orders).agg(count("*"), F.sum(mart.control_column)).first())
        for mart in MARTS
    ]
    assert erasure._mart_totals(orders) == expected


def test_job_fails_when_cleansing_rejects_placeholder(
    spark, warehouse, tmp_path, monkeypatch
):
    source_dir = write_tables(
        tmp_path / "source",
        raw_orders=[raw_order()],
        erasure_requests=[{"customer_id": "ann", "requested_at": NOON}],
    )
    monkeypatch.setitem(erasure.PLACEHOLDERS, "phone", "none")
    with pytest.raises(ValueError, match="changed the marts"):
        customer_erasure(spark, source_dir, warehouse.location)


def test_table_instance_deletes_only_retired_folders_it_wrote(spark, warehouse):
    warehouse.table("silver", "numbers").replace(spark.range(1))
    table = warehouse.table("silver", "numbers")
    existing_folders = table.folders()
    table.replace(spark.range(2))
    table.replace(spark.range(3))
    table.discard_own_retired()
    assert table.retired_folders() == existing_folders and table.read().count() == 3
