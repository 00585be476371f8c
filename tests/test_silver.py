"""Side outputs of the silver jobs (quarantine, violations and masked exports), and contact recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from orderloom.schemas import SchemaMismatchError
from orderloom.silver import silver_masked_export
from orderloom.silver.orders import cleanse, silver_table
from orderloom.silver.quarantine import cleanse_with_quarantine, quarantine_table
from orderloom.silver.recovery import recover_contacts
from orderloom.silver.validation import validate
from tests.comparing import values
from tests.rows import bronze_df, silver_df, raw_order, silver_order, write_tables


def test_every_raw_row_is_written_to_silver_or_quarantine(warehouse):
    valid = raw_order("A", amount=None)
    duplicate = raw_order("A", amount=2)
    invalid = raw_order("B", email="nobody", phone=None)
    cleanse_with_quarantine(
        bronze_df(duplicate, valid, valid, invalid, invalid, raw_order(None)), warehouse
    )
    assert values(silver_table(warehouse).read(), "order_id", "amount") == [("A", 0)]
    assert values(
        quarantine_table(warehouse).read(), "order_id", "amount", "reject_reason"
    ) == [
        (None, 100, "missing_order_id"),
        ("A", None, "duplicate"),
        ("A", 2, "duplicate"),
        ("B", 100, "bad_email"),
        ("B", 100, "bad_email"),
    ]


def test_validation_stores_invalid_rows_with_all_failed_checks(warehouse):
    dup = silver_order("twin")
    orders = silver_df(
        silver_order("good"),
        silver_order("bad", quantity=0, delivery_before_order=True),
        dup,
        dup,
    )
    violations_table = warehouse.table("silver", "violations")
    report = validate(orders, violations_table)
    assert values(report.where("passed"), "check_name") == ["amount", "email", "phone"]
    assert values(violations_table.read(), "order_id", "failed_checks") == [
        ("bad", ["quantity", "delivery_flag"]),
        ("twin", ["unique_key"]),
        ("twin", ["unique_key"]),
    ]


def test_validation_rejects_schema_mismatch(warehouse):
    with pytest.raises(SchemaMismatchError, match="order_date is string, not date"):
        validate(bronze_df(raw_order()), warehouse.table("silver", "violations"))


def test_masked_export_is_partitioned_by_month_and_omits_contact_columns(
    spark, warehouse, tmp_path
):
    earlier = [silver_order(order_date="2023-12-01")]
    orders = [silver_order("A", "2024-01-31"), silver_order("B", "2024-02-01")]
    silver_masked_export(
        spark,
        write_tables(tmp_path / "earlier", order_history=earlier),
        warehouse.location,
    )
    silver_masked_export(
        spark,
        write_tables(tmp_path / "later", order_history=orders),
        warehouse.location,
    )
    export_dir = Path(warehouse.location, "exports", "masked_orders")
    partitions = sorted(
        str(file.parent.relative_to(export_dir))
        for file in export_dir.rglob("*.parquet")
    )
    assert partitions == ["order_month=2024-01", "order_month=2024-02"]
    assert pq.read_table(export_dir)["order_id"].to_pylist() == ["A", "B"]
    february = spark.read.parquet(str(export_dir / "order_month=2024-02"))
    assert values(february, "order_id", "email_domain", "phone_last4") == [
        ("B", "shop.example", "0001")
    ]
    for file in Path(warehouse.location).rglob("*.parquet"):
        assert not {"email", "phone"} & set(pq.read_schema(file).names)


def test_contact_is_recovered_only_from_same_person():
    orders = bronze_df(
        raw_order(phone="(999) 000 000 001"),
        raw_order("no phone", email=" ANN@shop.example", phone="1"),
        raw_order("no email", email=None),
        raw_order(customer_id="guest"),
        raw_order(
            "stranger", customer_id="guest", email="bob@shop.example", phone=None
        ),
        raw_order(customer_id="two phones"),
        raw_order(customer_id="two phones", phone="+999000000002"),
        raw_order("ambiguous", customer_id="two phones", phone=None),
    )
    assert values(cleanse(recover_contacts(orders)), "order_id", "email", "phone") == [
        ("no email", "ann@shop.example", "+999000000001"),
        ("no phone", "ann@shop.example", "+999000000001"),
    ]
