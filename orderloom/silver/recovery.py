"""Recovery of orders that cleansing rejects for a single invalid contact field."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, inline, lit, struct, when

from orderloom.functions.cleansing import get_validation_checks
from orderloom.functions.contacts import extract_digits, normalise_email
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.operators.joins import lookup_join
from orderloom.schemas import ORDER_KEY
from orderloom.sources import inputs

_LOOKUP_KEY = ("customer_id", "recovered_column", "clue")


def recoverable_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders with an invalid email or phone, repaired from the customer's other orders and ready to resend."""
    return recover_contacts(inputs.raw_orders(spark, source_dir))


def recover_contacts(raw: DataFrame) -> DataFrame:
    """Return one repaired raw row per recoverable order, with its `recovered_column`. All pass silver validation.

    An invalid phone is replaced if the same customer used exactly one valid phone with the order's
    email, and vice versa. Matching on customer id alone is unsafe: on a shared guest account it
    would assign one person's number to another.
    """
    checks = get_validation_checks()
    customer_orders = raw.dropna(subset="customer_id")
    valid_contacts = (
        customer_orders.select("customer_id", "email", "phone")
        .distinct()
        .where(checks["email"] & checks["phone"])
    )
    lookup_entries = valid_contacts.select(
        "customer_id",
        inline(array(_contact_lookup_entry("email"), _contact_lookup_entry("phone"))),
    )
    candidates = lookup_entries.groupBy(*_LOOKUP_KEY).agg(
        F.min("answer").alias("answer"), F.max("answer").alias("last")
    )
    unambiguous_lookup = candidates.where(col("answer") == col("last"))

    invalid_orders = deduplicate_by_key(
        customer_orders.where(
            checks["order_id"]
            & (checks["email"] != checks["phone"])
            & checks["order_date"]
        ),
        ORDER_KEY,
    )
    entry = when(checks["phone"], _contact_lookup_entry("email")).otherwise(
        _contact_lookup_entry("phone")
    )
    matched = lookup_join(
        invalid_orders.withColumns({name: entry[name] for name in _LOOKUP_KEY[1:]}),
        unambiguous_lookup,
        _LOOKUP_KEY,
    )
    repaired_columns = {
        name: when(col("recovered_column") == name, col("answer")).otherwise(col(name))
        for name in ("email", "phone")
    }
    return matched.withColumns(repaired_columns).select(
        *raw.columns, "recovered_column"
    )


def _contact_lookup_entry(column: str) -> Column:
    """Build a lookup struct with the given contact as the value (`answer`) and the other as the join key (`clue`)."""
    contacts = {
        "email": normalise_email(col("email")),
        "phone": concat(lit("+"), extract_digits(col("phone"))),
    }
    lookup_value = contacts.pop(column)
    (join_key,) = contacts.values()
    return struct(
        lit(column).alias("recovered_column"),
        join_key.alias("clue"),
        lookup_value.alias("answer"),
    )
