"""Generate small, skewed tables of edge-case values, with a third of the rows on one key.

All data is synthetic, including the corrupted lines and contact details.
"""

import csv
import io
import json
import random
from datetime import UTC, date, datetime, time, timedelta

from orderloom.schemas import BRONZE, ORDER_KEY
from tests.rows import landing_file_rows, message, silver_order

INT_MIN, INT_MAX = -(2**31), 2**31 - 1
# These two characters sort in opposite orders by code point and by UTF-16 code unit.
HIGH, ASTRAL = "ｚ", "\U0001d41a"

ORDER_DATES = [
    *[
        "2025-01-15",
        "15/01/2025",
        "2025/01/15",
        "2025-01-15T10:00:00",
        "  2025-01-15 ",
        "2025-01-15\n",
        "2025-1-5",
    ],
    *[
        "03/04/2025",
        "04/13/2025",
        "02/01/2025",
        "01/02/2025",
        "05/05/2025",
        "2024-02-29",
        "2024-02",
        "2024",
    ],
    *[
        "1582-10-10",
        "3/4/2025",
        "31/02/2025",
        "2025-02-30",
        "20250115",
        "15/01/2025\n",
        "٢٠٢٥-01-15",
        "now",
        "",
        None,
    ],
]
EDGE_CASE_VALUES = {
    "order_id": [None, "", " ", "o1", "O1 ", HIGH, ASTRAL],
    "customer_id": [None, "", "c1", HIGH, ASTRAL],
    "order_date": ORDER_DATES,
    "product_name": [
        None,
        "",
        "Unknown",
        "KETTLE",
        " Kettle",
        'Pan, 14" wide',
        "Café " * 400,
        HIGH,
        ASTRAL,
    ],
    "quantity": [None, 0, -1, INT_MIN, INT_MAX],
    "amount": [None, 0, -1, -250, 1, 20_000, 50_000, INT_MIN, INT_MAX],
    "status": [
        None,
        "",
        "Unknown",
        "delivered",
        "DELIVERED",
        " Delivered ",
        "Delivered\t",
        "on HOLD",
        "deleted",
    ],
    "city": [
        None,
        "",
        "  ",
        "Unknown",
        "Unknowm",
        " easton ",
        "\teaston",
        "Eastn",
        "Eaton",
        "Eaten",
        "öst  am-see",
    ],
    "payment_method": [None, "", " card ", "PAY  LATER", "Unknown", "a=b/c%"],
    "email": [
        None,
        "",
        "@",
        "nobody",
        " Ann@Shop.Example ",
        "a@b@",
        "\tann@shop.example",
    ],
    "phone": [
        None,
        "",
        "123",
        "(999) 000-000 001",
        "+9990000000012",
        "+99900000000١",
        "999000000000\n",
    ],
    "delivery_date": [
        None,
        "",
        "2025-01-10",
        "2025-03-10",
        "2025-04-05",
        "2025-1-20",
        "18/01/2025",
        "2025-02-30",
    ],
}


def edge_case_tables(seed: int, n_rows: int = 600) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    distinct_orders = {
        tuple(map(order.get, ORDER_KEY)): order for order in _random_orders(rng, n_rows)
    }
    return {
        "raw_orders": _with_duplicates(rng, list(distinct_orders.values())),
        "order_history": _with_duplicates(
            rng,
            [_random_silver_order(rng, order) for order in _random_orders(rng, n_rows)],
        ),
        "order_feed": _with_duplicates(
            rng, [_random_message(rng, order) for order in _random_orders(rng, n_rows)]
        ),
        "landing_lines": [
            line
            for file_index in range(4)
            for line in _random_landing_file(rng, file_index, n_rows // 4)
        ],
    }


def _random_orders(rng: random.Random, n_rows: int) -> list[dict]:
    def make_order() -> dict:
        customer = rng.choice([0, rng.randrange(40), rng.randrange(40)])
        base_order = {
            "order_id": f"O{rng.choice([0, rng.randrange(n_rows // 3), rng.randrange(n_rows)])}",
            "customer_id": f"C{customer}",
            "order_date": rng.choice(ORDER_DATES[:14]),
            "product_name": rng.choice(["Kettle", "Kettle", "Pan", "Rug", "Tent"]),
            "quantity": rng.randint(1, 3),
            "amount": rng.choice([100, 100, 250, 1000, 10_000]),
            "status": rng.choice(
                ["Delivered"] * 6 + ["Pending", "Shipped", "Cancelled", "Returned"]
            ),
            "city": rng.choice(["Easton", "Easton", "Weston", "Norton"]),
            "payment_method": rng.choice(["Card", "Cash"]),
            "email": f"buyer{customer % 35}@shop.example",
            "phone": f"+999{customer % 37:09d}",
            "delivery_date": "2025-01-18",
        }
        return base_order | {
            column: rng.choice(values)
            for column, values in EDGE_CASE_VALUES.items()
            if rng.random() < 0.15
        }

    return [make_order() for _ in range(n_rows)]


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicated_rows = (
        rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    )
    return rng.sample(duplicated_rows, len(duplicated_rows))


def _random_silver_order(rng: random.Random, order: dict) -> dict:
    """Build a silver row that may violate any of the layer's rules, though only customer and product can be null."""
    order_date = date(2024, 2, 29) + timedelta(
        rng.choice([0, rng.randint(-90, 200), rng.randint(-90, 200), -400])
    )
    overrides = {
        column: value
        for column, value in order.items()
        if not column.endswith("_date")
        and (value is not None or column in ("customer_id", "product_name"))
    }
    flags = {
        column: rng.random() < 0.1
        for column in ("is_refund", "is_valid_phone", "delivery_before_order")
    }
    loaded_at = datetime.combine(
        order_date + timedelta(rng.randrange(45)), time(23, 30), UTC
    )
    return silver_order(
        order_date=order_date,
        wait=rng.randint(-2, 12),
        processed_timestamp=loaded_at,
        **overrides,
        **flags,
    )


def _random_message(rng: random.Random, order: dict) -> dict:
    """Build a CDC message. Timestamps are coarse-grained so that ties and gaps exactly at a threshold are common."""
    minute = rng.choice([0, 1, 10, 11, 20]) * 24 * 60 + rng.choice(
        [0, 30, 60, 61, 150, 719, 720]
    )
    delay = timedelta(
        hours=rng.choice([0, 0, 0, -1, 1, 24, 500]), microseconds=rng.choice([0, 0, 1])
    )
    change_type = rng.choice(
        ["insert", "insert", "update", "update", "update", "delete"]
    )
    payload = (
        {"order_id": order["order_id"]}
        if change_type == "delete" and rng.random() < 0.7
        else order
    )
    return message(change_type=change_type, minute=minute, delay=delay, **payload)


def _random_landing_file(
    rng: random.Random, file_index: int, n_rows: int
) -> list[dict]:
    file_format, serialise = [("csv", _csv_line), ("json", json.dumps)][file_index % 2]
    lines = [",".join(BRONZE.names)]
    for order in _random_orders(rng, n_rows):
        bad_value = rng.choice(
            [
                "2",
                " 2",
                "+2",
                "two",
                2.5,
                2**31,
                10**40,
                True,
                [1, "a"],
                {"a": {"b": None}},
            ]
        )
        line = serialise(order)
        corrupted_lines = [
            line[: rng.randrange(len(line))],
            line + rng.choice([",", " ", ",1", "]", "{}"]),
            serialise(
                order
                | {
                    rng.choice(
                        ["quantity", "amount", "city", "City", "note"]
                    ): bad_value
                }
            ),
            serialise(dict(list(order.items())[1:])),
            rng.choice(["", " ", "null", "[]", "{}", "#", "\\"]),
        ]
        lines += [
            rng.choice(corrupted_lines) if rng.random() < 0.4 else line
        ] * rng.choice([1, 1, 1, 2])
    return landing_file_rows(f"inbox/{file_index}.{file_format}", *lines)


def _csv_line(order: dict) -> str:
    buffer = io.StringIO()
    csv.writer(buffer).writerow(order.values())
    return buffer.getvalue().replace("\r", "").replace("\n", "")
