"""Compare CSV and JSON landing file ingestion with Python's standard parsers. The malformed lines are synthetic."""

import csv
import json
import re
from collections import Counter, defaultdict

import pytest

from orderloom.bronze import (
    bronze_ingest_csv,
    bronze_ingest_json,
    json_schema_drift,
    landing_file_report,
)
from orderloom.bronze.landing import LandedOrders, file_yields
from orderloom.schemas import BRONZE
from orderloom.sources.csv_lines import HEADER
from orderloom.sources.inputs import landing_folder
from tests.comparing import assert_same_rows, values
from tests.odd_rows import INT_MAX, INT_MIN
from tests.rows import landing_file_rows, landing_df, read_rows, write_tables

INTEGER_COLUMNS = ("quantity", "amount")
JSON_TYPES = {
    str: "string",
    int: "integer",
    float: "decimal",
    bool: "boolean",
    dict: "object",
    list: "array",
}
VALID_CSV = "A,ann,2025-01-15,Kettle,1,100,Delivered,Easton,Card,ann@shop.example,+999000000001,"

EDGE_CASE_CSV = [
    '"A","",,"Pan, 14"" wide",+2,"-3", a ,\\,#,"""",a"b,',
    'A,,,,,,,,,,,"left open',
    'A,,,,,,,,,,,"ends in a doubled quote""',
    'A,,,"""\0",,,,,,,,',
    "#A,,,,007,2147483647,,,,,,",
    "A,,,,1,2147483648,,,,,,",
    "A,,,,١,1,,,,,,",
    "A,,,,1 ,1,,,,,,",
    ",,,,,,,,,,,",
    ",,,,,,,,,,,,",
    HEADER.upper(),
]
EDGE_CASE_JSON = [
    '{"quantity": "two", "quantity": 2, "city": "a", "city": null}',
    '{"quantity": 2, "quantity": "2"}',
    '{"qu\\u0061ntity": -0, "City": "a", "city": "\\"\\\\\\u00e9", "status": ""}',
    '{"note": {"quantity": "2"}, "phone": 999000000001, "": 1}',
    '{"amount": "\\u0032"}',
    '{"amount": "\\u002d2"}',
    '{"amount": 2, "note": "2", "city": "\\u0033"}',
    '{"amount": {"a": 1, "a": 2}}',
    '{"amount": {"a": 1, "a": 2}, "amount": "2"}',
    '{"amount": ""}',
    '{"amount": 2.0}',
    '{"amount": 1e2}',
    '{"amount": 01}',
    '{"city": NaN}',
    '{"city": "a"},{"city": "b"}',
    '{"city": "a",}',
    '{"city": "\t, "amount": 1}',
    '{}], "list": [{}, {"city": "a"}',
    '{"city": "a\tb"}',
    "{'city': 'a'}",
    '[{"city": "a"}]',
    " {} ",
]


@pytest.fixture(params=["shop", "odd_shop", "empty_shop", "tricky"])
def source_dir(request, tmp_path) -> str:
    if request.param != "tricky":
        return request.getfixturevalue(request.param)
    return write_tables(
        tmp_path,
        landing_lines=landing_file_rows("a.csv", *EDGE_CASE_CSV)
        + landing_file_rows("b.json", *EDGE_CASE_JSON),
    )


def order_lines(source_dir: str, file_format: str) -> list[dict]:
    skipped = ("", HEADER) if file_format == "csv" else ("",)
    lines = read_rows(source_dir, "landing_lines")
    return [
        line
        for line in lines
        if line["file_format"] == file_format and line["line_text"] not in skipped
    ]


def csv_order(text: str) -> dict | None:
    # Append a sentinel field to detect unclosed quotes, which merge it into the preceding field.
    *fields, sentinel = next(csv.reader([text + ",end"]))
    if sentinel != "end" or len(fields) != len(BRONZE):
        return None
    order = {name: field or None for name, field in zip(BRONZE.names, fields)}
    return order | {
        name: int(order[name])
        for name in INTEGER_COLUMNS
        if re.fullmatch("[+-]?[0-9]+", order[name] or "")
    }


def json_object(text: str) -> dict | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def expected_ingested_row(line: dict, order: dict | None) -> tuple:
    def is_nullable_int32(value) -> bool:
        return value is None or (type(value) is int and INT_MIN <= value <= INT_MAX)

    def get_column_value(name: str):
        value = order.get(name)
        is_passthrough = name in INTEGER_COLUMNS or isinstance(value, str | None)
        return value if is_passthrough else json.dumps(value, separators=(",", ":"))

    is_malformed = order is None or not all(
        is_nullable_int32(order.get(name)) for name in INTEGER_COLUMNS
    )
    return (
        line["line_id"],
        line["file_name"],
        is_malformed,
        *[None if is_malformed else get_column_value(n) for n in BRONZE.names],
    )


def test_csv_ingest(spark, source_dir):
    expected = [
        expected_ingested_row(line, csv_order(line["line_text"]))
        for line in order_lines(source_dir, "csv")
    ]
    assert_same_rows(bronze_ingest_csv(spark, source_dir).collect(), expected)


def test_json_ingest(spark, source_dir):
    expected = [
        expected_ingested_row(line, json_object(line["line_text"]))
        for line in order_lines(source_dir, "json")
    ]
    assert_same_rows(bronze_ingest_json(spark, source_dir).collect(), expected)


def test_numbers_in_string_columns_preserve_precision(spark, tmp_path):
    huge_integer = "7" * 1100
    lines = [
        '{"order_id": 12345678901234567890.25, "phone": 919876543210.0, "city": 1e400, "amount": 5}',
        '{"order_id": "1.50, \\" 2.5]", "phone": -1.50E+2 , "city": [1.10, {"a": 0.0, "b": "3.0"}]}',
        f'{{"order_id": "A", "phone": {huge_integer}, "amount": -7}}',
        f'{{"phone": {huge_integer}, "amount": "7"}}',
        '{"phone": 1.5.2}',
        '{1.5: "a"}',
    ]
    source_dir = write_tables(
        tmp_path, landing_lines=landing_file_rows("a.json", *lines)
    )
    assert values(
        bronze_ingest_json(spark, source_dir),
        "is_malformed",
        "order_id",
        "phone",
        "city",
        "amount",
    ) == [
        (False, '1.50, " 2.5]', "-1.50E+2", '[1.10,{"a":0.0,"b":"3.0"}]', None),
        (False, "12345678901234567890.25", "919876543210.0", "1e400", 5),
        (False, "A", huge_integer, None, -7),
        *[(True, None, None, None, None)] * 3,
    ]
    phone_drift_df = json_schema_drift(spark, source_dir).where("field_name = 'phone'")
    assert values(phone_drift_df, "value_type", "line_count") == [
        ("decimal", 2),
        ("integer", 2),
    ]


def test_schema_drift(spark, source_dir):
    files = defaultdict(list)
    for line in order_lines(source_dir, "json"):
        for name, value in (json_object(line["line_text"]) or {}).items():
            files[name, JSON_TYPES.get(type(value), "null")].append(line["file_name"])
    expected = [
        (*key, len(names), len(set(names)), min(names), key[0] in BRONZE.names)
        for key, names in files.items()
    ]
    assert_same_rows(json_schema_drift(spark, source_dir).collect(), expected)


def test_file_report_accounts_for_every_line(spark, source_dir):
    parsers = {"csv": csv_order, "json": json_object}
    rows = [
        expected_ingested_row(line, parsers[fmt](line["line_text"]))
        for fmt in parsers
        for line in order_lines(source_dir, fmt)
    ]
    report = landing_file_report(spark, source_dir).collect()
    assert Counter({file.file_name: file.order_lines for file in report}) == Counter(
        row[1] for row in rows
    )
    assert Counter(
        {file.file_name: file.malformed_lines for file in report}
    ) == Counter(r[1] for r in rows if r[2])
    for file in report:
        assert (
            file.malformed_lines
            + file.rejected_lines
            + file.repeated_lines
            + file.usable_orders
            == file.order_lines
        )


def test_file_report_distinguishes_malformed_rejected_and_duplicate_lines():
    invalid_email_line = VALID_CSV.replace("@", "")
    lines = landing_file_rows(
        "a.csv",
        HEADER,
        VALID_CSV,
        VALID_CSV,
        invalid_email_line,
        invalid_email_line,
        "junk",
    ) + landing_file_rows("b.csv", VALID_CSV)
    assert values(file_yields(landing_df(*lines))) == [
        ("a.csv", 5, 1, 2, 1, 1, 0.2),
        ("b.csv", 1, 0, 0, 0, 1, 1.0),
    ]


def test_ingest_skips_already_loaded_files(warehouse):
    first_batch = landing_file_rows(
        "a.csv", VALID_CSV, VALID_CSV, "junk"
    ) + landing_file_rows("b.csv", "only junk")
    landed_orders = LandedOrders(warehouse, "csv")
    landed_orders.ingest(landing_df(*first_batch))
    landed_orders.ingest(
        landing_df(*first_batch, *landing_file_rows("c.csv", VALID_CSV))
    )
    assert values(landed_orders.orders.read(), "file_name") == [
        "a.csv",
        "a.csv",
        "c.csv",
    ]
    assert values(landed_orders.quarantine.read(), "line_text") == ["junk", "only junk"]


def test_ingests_files_from_landing_folder(spark, warehouse, tmp_path):
    date_dir = tmp_path / "inbox" / "2025-01-15"
    date_dir.mkdir(parents=True)
    (date_dir / "a.csv").write_text(f"{HEADER}\r\n{VALID_CSV}\r\n")
    (date_dir / "b.json").write_text('{"order_id": "B"}\n')
    (date_dir / "notes.txt").write_text("no orders\n")
    lines = landing_folder(spark, str(date_dir.parent))
    assert values(
        LandedOrders(warehouse, "csv").ingest(lines), "order_id", "amount"
    ) == [("A", 100)]
    assert values(
        LandedOrders(warehouse, "json").ingest(lines), "order_id", "amount"
    ) == [("B", None)]
