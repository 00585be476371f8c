"""Each cleansing rule on hand-made orders."""

from datetime import date

import pytest
from pyspark.sql.functions import coalesce, col, try_to_date

from orderloom import schemas
from orderloom.functions.dates import ORDER_DATE_FORMATS, format_month, read_order_date
from orderloom.silver.date_audits import profile_date_strings
from orderloom.silver.orders import cleanse
from tests.comparing import values
from tests.odd_rows import INT_MAX, INT_MIN, ORDER_DATES
from tests.rows import bronze_df, make_df, raw_order

DROPPED = "the order is dropped"

RULES = {
    "order_id": {"A1": "A1", "": "", None: DROPPED},
    "quantity": {3: 3, 1: 1, 0: 1, -2: 1, None: 1},
    "amount": {5: 5, 0: 0, -5: 5, None: 0, INT_MIN: INT_MAX},
    "status": {
        "DELIVERED": "Delivered",
        "on hold": "On Hold",
        " pending ": " Pending ",
        "": "",
        None: "Unknown",
    },
    "city": {
        "  port öst ": "Port Öst",
        "bay-side": "Bay-side",
        "\teaston": "\teaston",
        " ": "",
        None: "Unknown",
    },
    "payment_method": {"QZP": "Qzp", " pay  at door": "Pay  At Door", None: "Unknown"},
    "email": {
        " Ann@Shop.Example ": "ann@shop.example",
        "@": "@",
        "ann": DROPPED,
        None: DROPPED,
    },
    "phone": {
        "(999) 000-000 001": "(999) 000-000 001",
        "+99900000001": DROPPED,
        "+9990000000012": DROPPED,
        "+99900000000١": DROPPED,
        None: DROPPED,
    },
    "product_name": {" KETTLE ": " KETTLE ", None: None},
    "order_date": {"03/04/2025": date(2025, 4, 3), "soon": DROPPED, None: DROPPED},
    "delivery_date": {
        "2025-01-20": date(2025, 1, 20),
        "20/01/2025": date(2025, 1, 15),
        None: date(2025, 1, 15),
    },
}


@pytest.mark.parametrize("column", RULES)
def test_rule(column):
    cases = {repr(raw): clean for raw, clean in RULES[column].items()}
    orders = bronze_df(
        *[raw_order(**{column: raw, "customer_id": repr(raw)}) for raw in RULES[column]]
    )
    kept = dict(values(cleanse(orders), "customer_id", column))
    assert {case: kept.get(case, DROPPED) for case in cases} == cases


def test_flags_describe_the_order_before_its_repair():
    orders = bronze_df(
        raw_order("early", delivery_date="2025-01-14"),
        raw_order("refund", amount=-5, delivery_date="2025-01-15"),
        raw_order("unknown", amount=None, delivery_date=None),
    )
    assert values(
        cleanse(orders),
        "order_id",
        "is_refund",
        "delivery_before_order",
        "is_valid_phone",
    ) == [
        ("early", False, True, True),
        ("refund", True, False, True),
        ("unknown", False, False, True),
    ]


def test_copies_are_told_by_id_customer_and_date_as_written():
    order = raw_order("A")
    anonymous = raw_order("A", customer_id=None)
    resent = order | {"order_date": "15/01/2025"}
    assert values(
        cleanse(bronze_df(order, order, resent, anonymous, anonymous)), "customer_id"
    ) == [None, "ann", "ann"]


def test_row_order_does_not_decide_between_unequal_copies():
    cheap = raw_order("A", amount=1)
    dear = raw_order("A", amount=2)
    assert (
        values(cleanse(bronze_df(cheap, dear)), "amount")
        == values(cleanse(bronze_df(dear, cheap)), "amount")
        == [1]
    )


def test_result_has_the_silver_schema_and_one_load_stamp():
    silver = cleanse(bronze_df(raw_order(), raw_order()).repartition(2))
    assert silver.schema.simpleString() == schemas.SILVER.simpleString()
    ((loaded_at, source),) = set(values(silver, *schemas.AUDIT_COLUMNS))
    assert loaded_at is not None and source == "ecommerce_orders"


def test_first_fitting_layout_reads_a_date():
    expected = {
        "2024-01-15": ("yyyy-MM-dd", date(2024, 1, 15)),
        "03/04/2024": ("dd/MM/yyyy", date(2024, 4, 3)),
        "04/13/2024": ("MM/dd/yyyy", date(2024, 4, 13)),
        "2024/01/15": ("yyyy/MM/dd", date(2024, 1, 15)),
        "2024-1-5": ("loose_iso", date(2024, 1, 5)),
        "2024-02": ("loose_iso", date(2024, 2, 1)),
        "2024": ("loose_iso", date(2024, 1, 1)),
        "2024-01-15T10:00:00": ("loose_iso", date(2024, 1, 15)),
        "  2024-01-15 ": ("loose_iso", date(2024, 1, 15)),
    } | dict.fromkeys(
        ["1/2/2024", "15/01/24", "31/02/2024", "2024-02-30", "20240115", "", None],
        (None, None),
    )
    spellings = profile_date_strings(
        bronze_df(*[raw_order(order_date=text) for text in expected])
    )
    assert {
        text: (layout, day) for text, layout, day, _ in spellings.collect()
    } == expected


def test_dates_are_read_as_by_sparks_pattern_parser():
    texts = make_df("text string", [(text,) for text in ORDER_DATES])
    by_pattern = coalesce(
        *[try_to_date("text", layout) for layout in (*ORDER_DATE_FORMATS, None)]
    )
    assert (
        texts.where(~read_order_date(col("text")).eqNullSafe(by_pattern)).collect()
        == []
    )


def test_a_mistyped_year_still_has_a_month():
    months = make_df("text string", [("920250-01-15",)]).select(
        format_month(read_order_date(col("text")))
    )
    assert months.first()[0] == "+920250-01"
