"""Validation and cleansing rules for transforming bronze orders into silver.

Every rule reads only raw columns, so the rules can run in any order, and the batch job,
the merge, the streaming jobs and the audits all share the same expressions.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    initcap,
    least,
    lit,
    trim,
)

from orderloom import schemas
from orderloom.functions.contacts import is_email, is_phone, normalise_email
from orderloom.functions.dates import read_delivery_date, read_order_date
from orderloom.functions.numbers import INT_MAX, abs_amount
from orderloom.functions.orders import UNKNOWN

# Value of the data_source column for cleansed rows.
DATA_SOURCE = "ecommerce_orders"


def get_validation_checks() -> dict[str, Column]:
    """Return the checks a raw order must pass to enter silver, keyed by column. Checks never evaluate to null."""
    return {
        "order_id": col("order_id").isNotNull(),
        "order_date": read_order_date(col("order_date")).isNotNull(),
        "email": is_email(col("email")),
        "phone": is_phone(col("phone")),
    }


def is_valid_order() -> Column:
    """Return whether a raw order passes all validation checks."""
    return reduce(operator.and_, get_validation_checks().values())


def _normalise_label(text: Column) -> Column:
    return coalesce(initcap(text), lit(UNKNOWN))


def cleansed_columns() -> dict[str, Column]:
    """Return the fifteen silver order columns, in schema order, as expressions over the raw columns."""
    order_date = read_order_date(col("order_date"))
    delivery_date = coalesce(read_delivery_date(col("delivery_date")), order_date)
    cleansed = {
        "order_date": order_date,
        "quantity": greatest("quantity", lit(1)),
        # The export encodes refunds as negative amounts; silver stores the absolute value and a flag.
        "amount": least(abs_amount(col("amount")), lit(INT_MAX)).cast("int"),
        "is_refund": (col("amount") < 0).eqNullSafe(True),
        # Status is not trimmed, so ' delivered ' does not count as a sale. The reconciliation reports the impact.
        "status": _normalise_label(col("status")),
        "city": _normalise_label(trim("city")),
        "payment_method": _normalise_label(trim("payment_method")),
        "email": normalise_email(col("email")),
        # Always true, because validation rejects orders with an invalid phone number.
        "is_valid_phone": lit(True),
        "delivery_date": delivery_date,
        "delivery_before_order": delivery_date < order_date,
    }
    return {
        name: cleansed.get(name, col(name)).alias(name)
        for name in schemas.ORDER_COLUMNS
    }


def audit_columns() -> dict[str, Column]:
    """Return the load timestamp and data source columns. All rows in a write share the same timestamp."""
    return {"processed_timestamp": current_timestamp(), "data_source": lit(DATA_SOURCE)}
