"""Builders for small test inputs. Rows are valid unless a test overrides their fields; all values are synthetic."""

from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.sources.inputs import SCHEMAS
from orderloom.sources.literals import literal_dataframe

NOON = datetime(2025, 1, 15, 12, tzinfo=UTC)

_id_counter = count(1)


def raw_order(order_id="new", **overrides) -> dict:
    return {
        "order_id": f"N{next(_id_counter):06d}" if order_id == "new" else order_id,
        "customer_id": "ann",
        "order_date": "2025-01-15",
        "product_name": "Kettle",
        "quantity": 1,
        "amount": 100,
        "status": "Delivered",
        "city": "Easton",
        "payment_method": "Card",
        "email": "ann@shop.example",
        "phone": "+999000000001",
        "delivery_date": "2025-01-18",
    } | overrides


def silver_order(
    order_id="new", order_date: str | date = "2024-01-15", wait: int = 3, **overrides
) -> dict:
    """Build a silver order delivered `wait` days after its order date."""
    ordered_on = (
        date.fromisoformat(order_date) if isinstance(order_date, str) else order_date
    )
    silver_fields = {
        "order_date": ordered_on,
        "delivery_date": ordered_on + timedelta(wait),
        "is_refund": False,
        "is_valid_phone": True,
        "delivery_before_order": wait < 0,
        "processed_timestamp": NOON,
        "data_source": "archive",
    }
    return raw_order(order_id) | silver_fields | overrides


def message(
    order_id="new",
    change_type="insert",
    minute: float = 0,
    delay: timedelta = timedelta(),
    **overrides,
) -> dict:
    """Build a CDC message with an event time `minute` minutes after `NOON`. Message IDs increase with each call."""
    changed_at = NOON + timedelta(minutes=minute)
    envelope = {
        "message_id": next(_id_counter),
        "changed_at": changed_at,
        "received_at": changed_at + delay,
    }
    order = {"order_id": order_id} if change_type == "delete" else raw_order(order_id)
    return envelope | {"change_type": change_type} | order | overrides


def landing_file_rows(file_name: str, *lines: str) -> list[dict]:
    file_metadata = {
        "file_name": file_name,
        "file_format": file_name.rpartition(".")[2],
    }
    return [
        file_metadata | {"line_id": next(_id_counter), "line_text": line}
        for line in lines
    ]


def bronze_df(*rows: dict) -> DataFrame:
    return _to_dataframe(rows, schemas.BRONZE)


def silver_df(*rows: dict) -> DataFrame:
    return _to_dataframe(rows, schemas.SILVER)


def feed_df(*rows: dict) -> DataFrame:
    return _to_dataframe(rows, schemas.FEED)


def landing_df(*rows: dict) -> DataFrame:
    return _to_dataframe(rows, schemas.LANDING)


def make_df(schema: str, rows) -> DataFrame:
    return literal_dataframe(SparkSession.active(), rows, schema)


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables and return their directory. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        write_file(output_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(output_dir)


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow(rows, schema), path)


def read_rows(source_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(source_dir, f"{table}.parquet")).to_pylist()


def read_sales(source_dir: str) -> list[dict]:
    orders = read_rows(source_dir, "order_history")
    return [
        order
        for order in orders
        if order["status"] == "Delivered" and not order["is_refund"]
    ]


def _to_dataframe(rows, schema: StructType) -> DataFrame:
    return SparkSession.active().createDataFrame(_to_arrow(rows, schema), schema)


def _to_arrow(rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))
