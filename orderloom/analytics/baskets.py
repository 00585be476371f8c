"""Market basket analysis. A basket is the set of all products a customer has ever purchased."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    try_divide,
    when,
)

from orderloom.functions.orders import filter_purchases
from orderloom.operators.cooccurrence import pair_counts
from orderloom.operators.joins import lookup_join
from orderloom.session import shuffle_partitions
from orderloom.sources import inputs
from orderloom.sources.literals import literal_dataframe
from orderloom.sources.scratch import checkpoint, materialise_to_parquet

MIN_PAIR_BUYERS = 3
MIN_SET_BUYERS = 10
MIN_SET_PERCENT = 1


def product_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report co-purchased product pairs with confidence and lift, for product recommendations."""
    return count_product_pairs(inputs.order_history(spark, source_dir))


def frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report candidate bundles: frequent itemsets purchased by at least 1% of customers."""
    return mine_frequent_itemsets(inputs.order_history(spark, source_dir))


def count_product_pairs(
    orders: DataFrame, min_buyers: int = MIN_PAIR_BUYERS
) -> DataFrame:
    """Return exact co-occurrence counts for product pairs purchased by at least `min_buyers` customers.

    A qualifying pair must appear in at least one basket outside the `min_buyers - 1` largest. The largest
    baskets (typically a guest account spanning the whole catalogue) are therefore never exploded into
    pairs. They are only checked for the candidate pairs generated from the other baskets.
    """
    purchases = _get_distinct_purchases(orders)
    largest = (
        purchases.groupBy("customer_id")
        .count()
        .orderBy(desc("count"), "customer_id")
        .take(min_buyers - 1)
    )
    in_largest = col("customer_id").isin([basket.customer_id for basket in largest])
    product_stats = purchases.groupBy("product_name").agg(
        count("*").alias("buyers"),
        collect_list(when(in_largest, col("customer_id"))).alias("widest"),
    )
    frequent = product_stats.where(col("buyers") >= min_buyers).orderBy("product_name")
    products = materialise_to_parquet(
        frequent.withColumn("item", monotonically_increasing_id())
    )

    items = lookup_join(purchases.where(~in_largest), products, ["product_name"])
    pairs = pair_counts(items.select(col("customer_id").alias("basket"), "item"))
    for side in "ab":
        lookup = products.select(
            col("item").alias(f"item_{side}"),
            struct(*product_stats.columns).alias(side),
        )
        pairs = lookup_join(pairs, lookup, [f"item_{side}"])
    n_both = col("baskets") + array_size(array_intersect("a.widest", "b.widest"))
    n_customers = purchases.agg(count_distinct("customer_id")).scalar()
    return pairs.where(n_both >= min_buyers).select(
        col("a.product_name").alias("product_a"),
        col("b.product_name").alias("product_b"),
        col("a.buyers").alias("customers_a"),
        col("b.buyers").alias("customers_b"),
        n_both.alias("customers_both"),
        (n_both / col("a.buyers")).alias("confidence"),
        (
            n_customers.cast("double")
            * n_both
            / (col("a.buyers").cast("double") * col("b.buyers"))
        ).alias("lift"),
    )


def mine_frequent_itemsets(
    orders: DataFrame,
    min_buyers: int = MIN_SET_BUYERS,
    min_percent: float = MIN_SET_PERCENT,
) -> DataFrame:
    """Mine itemsets found in at least `min_buyers` baskets and `min_percent` percent of all baskets.

    Uses parallel FP-growth on baskets restricted to frequent products. The number of frequent products
    is at most 100 / `min_percent` times the mean basket size, which bounds even the largest basket.
    """
    purchases = _get_distinct_purchases(orders)
    n_customers = purchases.agg(count_distinct("customer_id")).first()[0]
    min_freq = max(min_buyers, math.ceil(n_customers * min_percent / 100))
    if min_freq > n_customers:
        itemsets = literal_dataframe(
            orders.sparkSession, [], "items array<string>, freq long"
        )
    else:
        frequent = (
            purchases.groupBy("product_name")
            .agg((count("*") >= min_freq).alias("frequent"))
            .where("frequent")
        )
        items = collect_list(when(col("frequent"), col("product_name"))).alias("items")
        baskets = (
            lookup_join(purchases, frequent, ["product_name"], "left")
            .groupBy("customer_id")
            .agg(items)
        )
        # Subtract 0.5 so that floating-point error cannot raise the minimum support count by one.
        fp = FPGrowth(
            minSupport=(min_freq - 0.5) / n_customers,
            numPartitions=shuffle_partitions(orders.sparkSession),
        )
        itemsets = fp.fit(checkpoint(baskets.select("items"))).freqItemsets
    return itemsets.select(
        sort_array("items").alias("products"),
        array_size("items").alias("set_size"),
        col("freq").alias("customer_count"),
        try_divide("freq", lit(n_customers)).alias("support"),
    )


def _get_distinct_purchases(orders: DataFrame) -> DataFrame:
    return materialise_to_parquet(
        filter_purchases(orders).select("customer_id", "product_name").distinct()
    )
