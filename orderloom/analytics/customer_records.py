"""Customer contact history and profiles, including preferences, refunds and cancellations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    lead,
    row_number,
    struct,
    when,
)

from orderloom.functions.orders import CANCELLED, UNKNOWN
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.sources import inputs
from orderloom.sources.warehouse import GOLD, Warehouse

FAVOURITE_COLUMNS = {
    "top_product": "product_name",
    "top_city": "city",
    "top_payment_method": "payment_method",
}


def customer_contact_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer contact details as an SCD Type 2 table for point-in-time lookups."""
    table = Warehouse(spark, output_dir).table(GOLD, "customer_contacts")
    table.replace(
        build_contact_history(inputs.validated_order_history(spark, source_dir))
    )
    return table.read()


def customer_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each customer's contact details, preferences, refunds and cancellations, for customer support."""
    return build_customer_profiles(inputs.order_history(spark, source_dir))


def build_contact_history(orders: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, adding a version when contact details differ from the previous order date's.

    Orders are first deduplicated to one row per customer and day, keeping the highest order id.
    """
    contacts = orders.dropna(subset="customer_id").select(
        "customer_id", "order_date", "order_id", "email", "phone"
    )
    daily_contacts = deduplicate_by_key(contacts, ["customer_id", "order_date"], F.max)
    window = Window.partitionBy("customer_id").orderBy("order_date")
    contact = struct("email", "phone")
    changes = daily_contacts.withColumn(
        "is_new", ~contact.eqNullSafe(lag(contact).over(window))
    ).where("is_new")
    valid_to = lead("order_date").over(window)
    return changes.select(
        "customer_id",
        row_number().over(window).alias("version"),
        "email",
        "phone",
        col("order_date").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def build_customer_profiles(orders: DataFrame) -> DataFrame:
    """Return each customer's order counts, latest contact details and favourites (see `compute_favourites`)."""
    customer_orders = orders.dropna(subset="customer_id")
    latest = F.max(struct("order_date", "order_id", "email", "phone"))
    customers = customer_orders.groupBy("customer_id").agg(
        count("*").alias("order_count"),
        count_if("is_refund").alias("refund_count"),
        count_if(col("status") == CANCELLED).alias("cancelled_count"),
        latest["order_date"].alias("last_order_date"),
        latest["email"].alias("latest_email"),
        latest["phone"].alias("latest_phone"),
    )
    return customers.join(compute_favourites(customer_orders), "customer_id", "left")


def compute_favourites(orders: DataFrame) -> DataFrame:
    """Return each customer's most frequent known product, city and payment method. Ties go to the smallest value.

    Values are unpivoted and counted as rows, because `mode` would hold all of a customer's values in one task's memory.
    """
    unpivoted = orders.unpivot(
        "customer_id", list(FAVOURITE_COLUMNS.values()), "column", "value"
    )
    counts = (
        unpivoted.where(~col("value").isin("", UNKNOWN))
        .groupBy("customer_id", "column", "value")
        .count()
    )
    sort_key = struct(-col("count"), "value")
    modes = {
        name: F.min(when(col("column") == column, sort_key))
        for name, column in FAVOURITE_COLUMNS.items()
    }
    return counts.groupBy("customer_id").agg(
        *[mode["value"].alias(name) for name, mode in modes.items()]
    )
