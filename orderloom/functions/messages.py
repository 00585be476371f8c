"""Column expressions for change feed messages."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, lower, trim, when

# Messages are applied in this order, regardless of arrival order.
MESSAGE_SORT_COLUMNS = ("changed_at", "message_id")

DELETED = "deleted"


def is_insert() -> Column:
    return col("change_type") == "insert"


def is_delete() -> Column:
    return col("change_type") == "delete"


def order_state() -> Column:
    """Return the order's state after a message: 'deleted', or the trimmed, lowercased status ('unknown' if null)."""
    return when(is_delete(), DELETED).otherwise(
        coalesce(lower(trim("status")), lit("unknown"))
    )


def booked_amount() -> Column:
    """Return the booked value of a new order: its amount if positive, otherwise 0."""
    return greatest("amount", lit(0))
