"""Product reports: revenue rankings, cancellation and return rates, and unit price outliers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    trim,
    try_divide,
    when,
)

from orderloom.functions.dates import format_month_number, month_number
from orderloom.functions.orders import CANCELLED, DELIVERED, RETURNED, sales
from orderloom.operators.histograms import lower_medians
from orderloom.operators.joins import lookup_join
from orderloom.operators.ordered import OrderedGroups
from orderloom.sources import inputs
from orderloom.sources.scratch import checkpoint, materialise_to_parquet

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"
TOP_N = 3
OUTLIER_FACTOR = 10


def product_revenue_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank products for ABC inventory analysis: class A covers the first 80% of revenue, B the next 15%."""
    return rank_products_by_revenue(inputs.order_history(spark, source_dir))


def top_products_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the top three products by revenue for each city and month."""
    return get_best_sellers(inputs.order_history(spark, source_dir))


def product_status_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report order status counts, cancellation rate and return rate per product."""
    return compute_status_distribution(inputs.order_history(spark, source_dir))


def unit_price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders priced over 10x above or below the product median, e.g. due to a misplaced decimal point."""
    return detect_price_outliers(inputs.order_history(spark, source_dir))


def rank_products_by_revenue(orders: DataFrame) -> DataFrame:
    """Rank products with sales by revenue, excluding null names. Ties share a rank and ABC class."""
    revenue = col("total_revenue")
    sales_df = sales(orders).dropna(subset="product_name")
    products = checkpoint(
        sales_df.groupBy("product_name").agg(F.sum("amount").alias("total_revenue"))
    )
    tie_groups = products.groupBy(revenue).agg(
        count("*").alias("tied"), F.sum(revenue).alias("tied_revenue")
    )
    ordered = OrderedGroups.of(tie_groups, [], [revenue.desc()])
    cumulative = ordered.running_sums(
        products_so_far="tied", revenue_so_far="tied_revenue"
    ).rows()
    grand_total = products.agg(F.sum(revenue)).scalar()
    # Cast to decimal, since total revenue multiplied by 100 may overflow a 64-bit integer.
    preceding, overall = (
        x.cast("decimal(20)")
        for x in (col("revenue_so_far") - col("tied_revenue"), grand_total)
    )
    classes = [
        when(preceding * 100 < overall * threshold, name)
        for name, threshold in ABC_CLASS_THRESHOLDS.items()
    ]
    return lookup_join(products, cumulative, ["total_revenue"]).select(
        "product_name",
        revenue,
        (col("products_so_far") - col("tied") + 1).cast("int").alias("revenue_rank"),
        try_divide(revenue, grand_total).alias("revenue_share"),
        coalesce(*classes, lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def get_best_sellers(orders: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Return the `top_n` non-null products per city and month by revenue, then name, with their revenue share."""
    sales_df = (
        sales(orders)
        .dropna(subset="product_name")
        .withColumn("month", month_number("order_date"))
    )
    products = sales_df.groupBy("city", "month", "product_name").agg(
        F.sum("amount").alias("revenue"), F.sum("quantity").alias("units")
    )
    # Spark pushes the row_number limit down to each task before the shuffle. Computing the total in
    # the same window would disable that optimisation, so it is aggregated separately.
    rank = row_number().over(
        Window.partitionBy("city", "month").orderBy(desc("revenue"), "product_name")
    )
    top_products = products.withColumn("place", rank).where(col("place") <= top_n)
    totals = sales_df.groupBy("city", "month").agg(
        F.sum("amount").alias("month_revenue")
    )
    return top_products.join(totals, ["city", "month"]).select(
        "city",
        format_month_number("month").alias("year_month"),
        "place",
        "product_name",
        "revenue",
        "units",
        try_divide("revenue", "month_revenue").alias("revenue_share"),
    )


def compute_status_distribution(orders: DataFrame) -> DataFrame:
    """Compute status counts and rates per product over all orders. Statuses are trimmed before matching."""
    delivered, cancelled, returned = (
        count_if(trim("status") == name) for name in (DELIVERED, CANCELLED, RETURNED)
    )
    total_orders = count("*")
    return orders.groupBy("product_name").agg(
        delivered.alias("delivered"),
        cancelled.alias("cancelled"),
        returned.alias("returned"),
        (total_orders - delivered - cancelled - returned).alias("other_status"),
        total_orders.alias("total_orders"),
        (cancelled / total_orders).alias("cancel_rate"),
        try_divide(returned, delivered + returned).alias("return_rate"),
    )


def detect_price_outliers(orders: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return orders whose unit price is more than `factor` times above or below their product's exact median.

    Prices are sorted and compared as integer fractions to avoid floating-point error: 1010/3 > 10 * (101/3) in doubles.
    """
    valid_orders = orders.where(
        col("product_name").isNotNull() & (col("amount") > 0) & (col("quantity") > 0)
    )
    prices = valid_orders.select("order_id", "product_name", "quantity", "amount")
    # Two steps of long division give 62 fractional bits, enough to distinguish any two ratios of 32-bit integers.
    shifted_sql = "shiftleft(bigint(amount), 31)"
    quotient_sql = f"{shifted_sql} div quantity, shiftleft({shifted_sql} % quantity, 31) div quantity"
    price_key = expr(f"struct({quotient_sql}, amount, quantity)")
    # Materialise the medians so Spark knows their size and can broadcast them if small, without shuffling the orders.
    medians = materialise_to_parquet(
        lower_medians(prices.withColumn("price", price_key), ["product_name"], "price")
    )
    actual = (col("amount").cast("long") * col("median.quantity")).cast("decimal(19)")
    expected = (col("median.amount").cast("long") * col("quantity")).cast("decimal(19)")
    flagged = lookup_join(prices, medians, ["product_name"]).select(
        *prices.columns,
        try_divide("amount", "quantity").alias("unit_price"),
        try_divide("median.amount", "median.quantity").alias("median_unit_price"),
        when(actual > expected * factor, "high")
        .when(actual * factor < expected, "low")
        .alias("direction"),
    )
    return flagged.dropna(subset="direction")
