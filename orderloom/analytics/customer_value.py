"""Customer value metrics: RFM scores, revenue concentration and repurchase intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count,
    datediff,
    desc,
    lag,
    lit,
    median,
    min_by,
    try_divide,
    when,
)

from orderloom.functions.orders import filter_customer_sales, latest_order_date
from orderloom.operators.ordered import OrderedGroups
from orderloom.sources import inputs
from orderloom.sources.scratch import checkpoint

MAX_RFM_SCORE = 5
OVERDUE_FACTOR = 2


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score customers by recency, frequency and monetary (RFM) quintile, for campaign targeting."""
    return compute_rfm_scores(inputs.order_history(spark, source_dir))


def customer_revenue_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank customers with their cumulative revenue share, to measure dependence on top customers."""
    return compute_revenue_concentration(inputs.order_history(spark, source_dir))


def repurchase_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report repeat customers' purchase intervals and flag overdue customers, for reminders."""
    return compute_purchase_intervals(inputs.order_history(spark, source_dir))


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute RFM metrics per customer with a sale. Recency is in days, as of the table's latest order date."""
    with_age = filter_customer_sales(orders).withColumn(
        "age", datediff(latest_order_date(orders), "order_date")
    )
    return with_age.groupBy("customer_id").agg(
        F.min("age").alias("recency_days"),
        count("*").alias("frequency"),
        F.sum("amount").alias("monetary"),
    )


def compute_rfm_scores(orders: DataFrame) -> DataFrame:
    """Score each metric as 1 plus the number of full quintiles ranked strictly lower, so ties share a score.

    Cumulative counts over each metric's distinct values give the minimum value for each score.
    Customers are then compared against these twelve cutoffs, which avoids sorting them.
    """
    rfm = checkpoint(compute_rfm_metrics(orders))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    histogram = (
        rfm.withColumns(metrics)
        .unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    cumulative = (
        OrderedGroups.of(histogram, ["score"], ["merit"])
        .running_sums(at_most="count")
        .rows()
    )
    ranked = cumulative.withColumn("everyone", rfm.agg(count("*")).scalar())
    n_below = F.col("at_most") - F.col("count")
    tiers = [
        when(n_below * MAX_RFM_SCORE >= F.col("everyone") * n, F.col("merit"))
        for n in range(1, MAX_RFM_SCORE)
    ]
    cutoffs = dict(
        ranked.groupBy("score").agg(array_compact(array(*map(F.min, tiers)))).collect()
    )
    points = {
        name: [(col >= cutoff).cast("int") for cutoff in cutoffs.get(name, [])]
        for name, col in metrics.items()
    }
    return rfm.withColumns(
        {name: sum(increments, lit(1)) for name, increments in points.items()}
    )


def compute_revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank customers by descending lifetime value, then by id, and add cumulative value and share."""
    customers = (
        filter_customer_sales(orders)
        .groupBy("customer_id")
        .agg(F.sum("amount").alias("lifetime_value"))
    )
    ordered = OrderedGroups.of(customers, [], [desc("lifetime_value"), "customer_id"])
    grand_total = ordered.rows().agg(F.sum("lifetime_value")).scalar()
    ranked = ordered.running_sums(
        value_rank=lit(1), cumulative_value="lifetime_value"
    ).rows()
    return ranked.withColumn(
        "cumulative_share", try_divide("cumulative_value", grand_total)
    )


def compute_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Summarise gaps between purchase dates. A customer is overdue if inactive for over twice their median gap.

    Sales are first deduplicated to one row per customer and day, which bounds each window partition.
    """
    purchase_dates = (
        filter_customer_sales(orders).select("customer_id", "order_date").distinct()
    )
    prev_date = lag("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    gaps = purchase_dates.withColumn("gap", datediff("order_date", prev_date)).dropna(
        subset="gap"
    )
    gap_stats = gaps.groupBy("customer_id").agg(
        (count("*") + 1).alias("purchase_days"),
        min_by("gap", "order_date").alias("first_gap_days"),
        F.max("gap").alias("max_gap_days"),
        median("gap").alias("median_gap_days"),
        F.max("order_date").alias("last_day"),
    )
    recency_days = datediff(latest_order_date(orders), "last_day")
    return gap_stats.withColumn(
        "is_overdue", recency_days > F.col("median_gap_days") * OVERDUE_FACTOR
    ).drop("last_day")
