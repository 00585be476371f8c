"""Schema definitions for the order tables, and input schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_FLAG = BooleanType()
_DATE = DateType()
_INSTANT = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Raw orders as exported by the shop. Dates are free text, amounts are whole units, and all columns are nullable.
BRONZE = _build_schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_date=_TEXT,
    product_name=_TEXT,
    quantity=_INT,
    amount=_INT,
    status=_TEXT,
    city=_TEXT,
    payment_method=_TEXT,
    email=_TEXT,
    phone=_TEXT,
    delivery_date=_TEXT,
)

# Cleansed orders with their quality flags and audit columns.
SILVER = _build_schema(
    order_id=_TEXT,
    customer_id=_TEXT,
    order_date=_DATE,
    product_name=_TEXT,
    quantity=_INT,
    amount=_INT,
    status=_TEXT,
    city=_TEXT,
    payment_method=_TEXT,
    is_refund=_FLAG,
    is_valid_phone=_FLAG,
    email=_TEXT,
    phone=_TEXT,
    delivery_date=_DATE,
    delivery_before_order=_FLAG,
    processed_timestamp=_INSTANT,
    data_source=_TEXT,
)

# A change feed message: envelope fields followed by the full after-image of the order.
FEED = StructType(
    [
        *_build_schema(
            message_id=_LONG,
            change_type=_TEXT,
            changed_at=_INSTANT,
            received_at=_INSTANT,
        ),
        *BRONZE,
    ]
)

# One line of a marketplace order file in the landing folder.
LANDING = _build_schema(
    line_id=_LONG, file_name=_TEXT, file_format=_TEXT, line_text=_TEXT
)

# A signup form as entered by the customer, and a customer's data erasure request.
SIGNUP = _build_schema(
    signup_id=_LONG,
    customer_id=_TEXT,
    signed_up_at=_INSTANT,
    full_name=_TEXT,
    email=_TEXT,
    phone=_TEXT,
)
ERASURE_REQUEST = _build_schema(
    request_id=_LONG, customer_id=_TEXT, requested_at=_INSTANT
)

# Composite key of an order. The id alone is not unique because it is occasionally reused.
ORDER_KEY = ("order_id", "customer_id", "order_date")

# Silver columns, split into load metadata and order attributes.
AUDIT_COLUMNS = ("processed_timestamp", "data_source")
ORDER_COLUMNS = tuple(name for name in SILVER.names if name not in AUDIT_COLUMNS)


class SchemaMismatchError(ValueError):
    """Raised when an input's columns or types do not match the declared schema."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in schema order, or raise `SchemaMismatchError`.

    Columns are never cast: an upstream type change requires manual review.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return df.select(schema.names)
