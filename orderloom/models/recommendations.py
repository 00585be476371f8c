"""Product recommendations based on the purchases of customers in the same segment.

Customers and products are co-clustered into segments (the `taste` column), each seeded with a best
seller. Assignment then alternates: customers go to the segment they bought most from, and products
to the segment with the strongest preference for them. Unlike pairwise comparison of products or
customers, each iteration is linear in the number of purchases.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    log,
    max_by,
    posexplode,
    row_number,
    sequence,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.functions.orders import filter_purchases
from orderloom.models.cutoff import Cutoff
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.operators.joins import lookup_join
from orderloom.sources import inputs
from orderloom.sources.literals import literal_dataframe
from orderloom.sources.scratch import materialise_to_parquet

NUM_RECOMMENDATIONS = 5
NUM_SEGMENTS = 64
# Fallback segment for customers with no purchases in any other segment.
NO_SEGMENT = 0
# Weight of the shop-wide smoothing prior, in purchases. It lets a segment rank products it never bought.
PRIOR_PURCHASES = 200
# Affinities are summed as integer multiples of this unit so that row order cannot affect ties.
AFFINITY_UNIT = 0.001


def product_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recommend five unpurchased products to each customer based on their segment's purchases."""
    orders = inputs.order_history(spark, source_dir)
    return recommend(orders, Cutoff.before_end(orders))


def recommend(
    orders: DataFrame,
    cutoff: Cutoff,
    offers: int = NUM_RECOMMENDATIONS,
    refinements: int = 1,
    n_tastes: int = NUM_SEGMENTS,
) -> DataFrame:
    """Return each customer's top unpurchased products. `score` is the product's share of the segment's purchases."""
    purchases = materialise_to_parquet(
        filter_purchases(orders)
        .where(cutoff.is_known())
        .groupBy("customer_id", "product_name")
        .count()
    )
    shop_share = col("count") / purchases.agg(count("*")).scalar()
    products = materialise_to_parquet(
        purchases.groupBy("product_name")
        .count()
        .select("product_name", shop_share.alias("shop_share"))
    )
    product_segments = _seed_segments(products, n_tastes)
    for _ in range(refinements):
        shares = _segment_purchase_shares(
            _with_customer_segment(purchases, product_segments, n_tastes),
            products,
            n_tastes,
        )
        product_segments = materialise_to_parquet(_assign_product_segments(shares))
    segmented_purchases = materialise_to_parquet(
        _with_customer_segment(purchases, product_segments, n_tastes)
    )
    return _top_unpurchased_products(
        segmented_purchases,
        _segment_purchase_shares(segmented_purchases, products, n_tastes),
        offers,
    )


def _seed_segments(products: DataFrame, n_tastes: int) -> DataFrame:
    """Seed one segment with each of the top `n_tastes` best sellers."""
    best_sellers = products.orderBy(desc("shop_share"), "product_name").take(n_tastes)
    seeds = [
        (product.product_name, segment, 1.0)
        for segment, product in enumerate(best_sellers, start=NO_SEGMENT + 1)
    ]
    return literal_dataframe(
        products.sparkSession, seeds, "product_name string, taste int, pull double"
    )


def _with_customer_segment(
    purchases: DataFrame, product_segments: DataFrame, n_tastes: int
) -> DataFrame:
    """Add `taste`, the segment with the highest total affinity over the customer's purchases."""
    by_customer_segment = lookup_join(
        purchases, product_segments, ["product_name"]
    ).groupBy("customer_id", "taste")
    affinities = by_customer_segment.agg(
        F.sum(ceil(col("count") * col("pull") / AFFINITY_UNIT)).alias("pull")
    )
    # Break ties by the highest segment ID, which has the less popular seed product.
    best_segment = max_by("taste", col("pull") * (n_tastes + 1) + col("taste"))
    customer_segments = affinities.groupBy("customer_id").agg(
        best_segment.alias("taste")
    )
    return lookup_join(
        purchases.drop("count"), customer_segments, ["customer_id"], "left"
    ).fillna({"taste": NO_SEGMENT})


def _segment_purchase_shares(
    segmented_purchases: DataFrame, products: DataFrame, n_tastes: int
) -> DataFrame:
    """Compute each product's smoothed purchase `share` per segment. A window partition has one row per product."""
    buyer_counts = segmented_purchases.groupBy("taste", "product_name").count()
    grid = products.withColumn(
        "taste", explode(sequence(lit(NO_SEGMENT), lit(n_tastes)))
    )
    segment_total = coalesce_zero(F.sum("count").over(Window.partitionBy("taste")))
    share = (coalesce_zero("count") + col("shop_share") * PRIOR_PURCHASES) / (
        segment_total + PRIOR_PURCHASES
    )
    return grid.join(buyer_counts, ["taste", "product_name"], "left").withColumn(
        "share", share
    )


def _assign_product_segments(shares: DataFrame) -> DataFrame:
    """Assign each product a segment (`taste`) and an affinity (`pull`), the log lift over its shop-wide share."""
    affinity = log(col("share") / col("shop_share"))
    candidates = shares.where(
        (col("taste") != NO_SEGMENT) & (col("count") > 0) & (affinity > 0)
    )
    weighted = candidates.select(
        "product_name",
        (col("share") * affinity).alias("weight"),
        "taste",
        affinity.alias("pull"),
    )
    return deduplicate_by_key(weighted, ["product_name"], F.max).drop("weight")


def _top_unpurchased_products(
    segmented_purchases: DataFrame, shares: DataFrame, offers: int
) -> DataFrame:
    """Return the `offers` highest-ranked products in each customer's segment that they have not bought.

    For a customer who bought n products, these are among the segment's top n + `offers`, so the result
    is exact without scoring the full catalogue per customer. A customer's array holds at most one
    integer per product, regardless of their order count.
    """
    rank = row_number().over(
        Window.partitionBy("taste").orderBy(desc("share"), "product_name")
    )
    rankings = materialise_to_parquet(
        shares.select("taste", "product_name", "share", rank.alias("rank"))
    )
    unpurchased_ranks = array_except(
        sequence(lit(1), count("*").cast("int") + offers), collect_list("rank")
    )
    by_customer = lookup_join(
        segmented_purchases, rankings, ["taste", "product_name"]
    ).groupBy("customer_id", "taste")
    top_ranks = by_customer.agg(F.slice(unpurchased_ranks, 1, offers).alias("ranks"))
    recommendations = top_ranks.select(
        "customer_id", "taste", posexplode("ranks").alias("index", "rank")
    )
    return lookup_join(recommendations, rankings, ["taste", "rank"]).select(
        "customer_id",
        (col("index") + 1).alias("place"),
        "product_name",
        col("share").alias("score"),
    )
