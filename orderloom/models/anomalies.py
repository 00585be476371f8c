"""Detect anomalous orders for manual review.

Each signal assigns an order a grade, where 0 is normal. A grade's score is -log10 of its tail
probability: 2 if one order in a hundred reaches it, 3 for one in a thousand. Signals within an aspect
overlap, so each aspect takes its maximum score. Aspect scores are summed, so several mild anomalies can
outrank a single strong one. This follows Li et al., "ECOD: Unsupervised Outlier Detection Using Empirical
Cumulative Distribution Functions" (2022), and needs no labels.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    isnull,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    percentile,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from orderloom.functions.contacts import (
    PHONE_DIGITS,
    extract_digits,
    is_email,
    normalise_email,
)
from orderloom.functions.numbers import coalesce_zero
from orderloom.functions.orders import UNKNOWN
from orderloom.models.prices import PriceModel
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.joins import is_hot_key, lookup_join
from orderloom.sources import inputs
from orderloom.sources.scratch import materialise_to_parquet

SIGNALS_BY_ASPECT = {
    "amount": ("odd_price", "bulk_quantity"),
    "refund": ("refund",),
    "contact": ("invalid_contact", "stray_contact", "shared_phone"),
    "pattern": ("order_burst", "stray_city"),
}
SIGNALS = [signal for signals in SIGNALS_BY_ASPECT.values() for signal in signals]
# Signals that compare an order with its customer's history, or with other accounts using the same phone.
BEHAVIOUR_SIGNALS = (
    "stray_contact",
    "stray_city",
    "order_burst",
    "refund",
    "shared_phone",
)
REPORT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date",
    "product_name",
    "quantity",
    "amount",
    "is_refund",
)

# Approximate upper bound on the fraction of orders flagged for review.
REVIEW_SHARE = 0.01
# Prior weight, in orders, for smoothing a customer's refund rate towards the global rate.
PRIOR_ORDERS = 10


def suspicious_order_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return every order with an anomaly score and its main reason, for the fraud review queue."""
    return compute_anomaly_scores(inputs.order_history(spark, source_dir))


def compute_anomaly_scores(
    orders: DataFrame, review_share: float = REVIEW_SHARE
) -> DataFrame:
    """Return one row per order with its aspect scores, total score, top signal and `needs_review` flag."""
    graded = materialise_to_parquet(grade_signals(orders))
    # Grade combinations have low cardinality, so compute all statistics from their counts.
    combination_counts = materialise_to_parquet(graded.groupBy(SIGNALS).count())
    signal_scores = _signal_scores(combination_counts)
    aspect_scores = {
        f"{aspect}_score": greatest(lit(0.0), *signals)
        for aspect, signals in SIGNALS_BY_ASPECT.items()
    }
    total_score = sum(aspect_scores.values())
    max_score = greatest(*SIGNALS)
    threshold = (
        combination_counts.withColumns(signal_scores)
        .agg(percentile(total_score, 1 - review_share, col("count")))
        .scalar()
    )
    return graded.withColumns(signal_scores).select(
        *REPORT_COLUMNS,
        *[score.alias(name) for name, score in aspect_scores.items()],
        total_score.alias("suspicion_score"),
        when(
            max_score > 0,
            coalesce(*[when(col(name) == max_score, name) for name in SIGNALS]),
        ).alias("main_reason"),
        (total_score > threshold).alias("needs_review"),
    )


def grade_signals(orders: DataFrame) -> DataFrame:
    """Return the orders with a grade per signal. Most grades are the floored log2 of a ratio to a baseline.

    Comparisons run on narrow rows keyed by a row ID. Only grades above 0 are joined back, in a single join.
    """
    indexed = _with_behaviour_features(orders).withColumn(
        "row", monotonically_increasing_id()
    )
    invalid_count = (~is_email(col("email"))).cast("int") + isnull("shared_phone").cast(
        "int"
    )
    features = materialise_to_parquet(
        indexed.select(
            "row",
            *REPORT_COLUMNS,
            *BEHAVIOUR_SIGNALS,
            invalid_count.alias("invalid_contact"),
        )
    )
    behaviours = features.unpivot(
        ["row", "customer_id"], list(BEHAVIOUR_SIGNALS), "signal", "value"
    ).dropna(subset="value")
    join_keys = ["customer_id", "signal", "value"]
    price_model, behaviour_grades, is_hot = run_concurrently(
        orders.sparkSession,
        lambda: PriceModel.fit(features),
        lambda: materialise_to_parquet(
            _grade_unusual_behaviour(
                materialise_to_parquet(behaviours.groupBy(join_keys).count())
            )
        ),
        lambda: is_hot_key(behaviours, *join_keys),
    )
    price_grade = (
        F.abs(log2(F.abs(col("amount") / col("usual_amount"))))
        .cast("int")
        .alias("grade")
    )
    graded_prices = price_model.with_usual_amount(features).select(
        "row", lit("odd_price").alias("signal"), price_grade
    )
    anomalies = (
        lookup_join(behaviours, behaviour_grades, join_keys, hot=is_hot)
        .select(graded_prices.columns)
        .union(graded_prices.where("grade > 0"))
    )
    pivot_exprs = [
        F.max(when(col("signal") == name, col("grade"))).alias(name)
        for name in (*BEHAVIOUR_SIGNALS, "odd_price")
    ]
    row_level_grades = {
        "bulk_quantity": _floor_log2(col("quantity") / 2),
        "refund": when(col("is_refund"), coalesce_zero("refund") + 1),
    }
    joined = features.drop(*BEHAVIOUR_SIGNALS).join(
        anomalies.groupBy("row").agg(*pivot_exprs), "row", "left"
    )
    return (
        joined.withColumns(row_level_grades)
        .select(*REPORT_COLUMNS, *SIGNALS)
        .fillna(0, SIGNALS)
    )


def _with_behaviour_features(orders: DataFrame) -> DataFrame:
    """Add a numerically encoded feature column for each of the `BEHAVIOUR_SIGNALS`."""
    digits = col("digits")
    feature_cols = {
        "stray_contact": xxhash64(normalise_email(col("email")), digits),
        "stray_city": when(col("city") != UNKNOWN, xxhash64("city")),
        "order_burst": unix_date("order_date").cast("long"),
        "refund": col("is_refund").cast("long"),
        "shared_phone": when(length(digits) == PHONE_DIGITS, digits.try_cast("long")),
    }
    return orders.withColumn("digits", extract_digits(col("phone"))).withColumns(
        feature_cols
    )


def _grade_unusual_behaviour(value_counts: DataFrame) -> DataFrame:
    """Return the `grade` of each outlier, given a `count` per `customer_id`, `signal` and `value`.

    Outliers are phones shared by several accounts, refunds to customers with at least twice the global
    refund rate, days with unusually many orders for the customer, and contacts or cities they rarely use.
    The baseline is the account's own mean, so a guest account's constantly changing contacts are not flagged.
    """
    signal, count = col("signal"), col("count")
    # Phones are compared across customers; all other signals are compared within a customer.
    peer_key = when(signal == "shared_phone", col("value").cast("string")).otherwise(
        col("customer_id")
    )
    peers = value_counts.withColumn("peers", peer_key).dropna(subset="peers")
    totals = peers.groupBy("signal", "peers").agg(
        F.sum("count").alias("all"), F.count("customer_id").alias("kinds")
    )
    global_refund_rate = (
        peers.where(signal == "refund")
        .agg(F.sum(count * col("value")) / F.sum("count"))
        .scalar()
    )
    customer_refund_rate = (count + global_refund_rate * PRIOR_ORDERS) / (
        col("all") + PRIOR_ORDERS
    )
    ratio_to_mean = count / (col("all") / col("kinds"))
    ratio = (
        when(signal == "shared_phone", col("kinds"))
        .when(
            signal == "refund",
            try_divide(customer_refund_rate, global_refund_rate) * col("value"),
        )
        .when(signal == "order_burst", ratio_to_mean)
        .otherwise(1 / ratio_to_mean)
    )
    with_totals = lookup_join(
        peers, totals, ["signal", "peers"], hot=is_hot_key(peers, "signal", "peers")
    )
    return with_totals.select(
        "customer_id", "signal", "value", _floor_log2(ratio).alias("grade")
    ).where("grade > 0")


def _floor_log2(ratio: Column) -> Column:
    """Return floor(log2(ratio)), or 0 if the ratio is null or below 1."""
    return log2(greatest(ratio, lit(1))).cast("int")


def _signal_scores(combination_counts: DataFrame) -> dict[str, Column]:
    """Build a grade-to-score lookup expression for each signal.

    Grades are the log2 of 64-bit values, so at most 64 rows per signal are collected to the driver.
    """
    unpivoted = combination_counts.unpivot("count", SIGNALS, "signal", "grade")
    counts = unpivoted.groupBy("signal", "grade").agg(F.sum("count")).collect()
    scores = {}
    for name in SIGNALS:
        grade_counts = {
            grade: count for signal, grade, count in counts if signal == name
        } or {0: 1}
        tail_counts = [
            sum(count for grade, count in grade_counts.items() if grade >= min_grade)
            for min_grade in range(max(grade_counts) + 1)
        ]
        scores[name] = log10(
            get(lit([tail_counts[0] / count for count in tail_counts]), name)
        )
    return scores
