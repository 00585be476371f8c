"""Group customer accounts that share an email or phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, when

from orderloom.functions.contacts import (
    extract_digits,
    is_email,
    is_phone,
    normalise_email,
)
from orderloom.functions.numbers import sum_if
from orderloom.functions.orders import is_sale
from orderloom.operators.graphs import connected_components, edges_by_shared_token
from orderloom.operators.joins import is_hot_key, lookup_join
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet


def customer_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group households and duplicate accounts that are transitively linked by shared contact details."""
    return build_identity_groups(inputs.order_history(spark, source_dir))


def build_identity_groups(orders: DataFrame) -> DataFrame:
    """Return each customer with their group's ID (its minimum customer ID), size and total sales.

    Any valid email or phone links accounts, regardless of how many accounts share it.
    """
    contacts = aggregate_contact_usage(orders)
    email, phone = col("email"), col("phone")
    # Emails contain '@' and phones contain only digits, so the two token types cannot collide.
    tokens = explode(array(when(is_email(email), email), when(is_phone(phone), phone)))
    node_tokens = contacts.select(
        col("customer_id").alias("node"), tokens.alias("token")
    ).dropna()
    members = materialise_to_parquet(
        with_group_id(
            contacts.groupBy("customer_id").agg(F.sum("sales").alias("sales")),
            node_tokens,
        )
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("sales").alias("group_value")
    )
    return lookup_join(
        members.drop("sales"), groups, ["group_id"], hot=is_hot_key(members, "group_id")
    )


def aggregate_contact_usage(orders: DataFrame) -> DataFrame:
    """Aggregate `orders`, `sales` and `last_order_date` by customer, `email` and `phone`.

    Emails and phones are normalised after aggregation, so the same contact may appear in several rows.
    """
    by_raw_contact = orders.dropna(subset="customer_id").groupBy(
        "customer_id", "email", "phone"
    )
    usage = by_raw_contact.agg(
        count("*").alias("orders"),
        sum_if(is_sale(), "amount").alias("sales"),
        F.max("order_date").alias("last_order_date"),
    )
    return materialise_to_parquet(
        usage.withColumns(
            {
                "email": normalise_email(col("email")),
                "phone": extract_digits(col("phone")),
            }
        )
    )


def with_group_id(customers: DataFrame, node_tokens: DataFrame) -> DataFrame:
    """Add `group_id`, the minimum customer ID connected through shared tokens. Expects one row per customer."""
    components = connected_components(
        edges_by_shared_token(node_tokens)
    ).withColumnRenamed("node", "customer_id")
    joined = lookup_join(customers, components, ["customer_id"], "left")
    return joined.withColumn("group_id", coalesce("root", "customer_id")).drop("root")
