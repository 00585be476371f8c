"""Customer churn and future value models.

Both models are trained on customer features as of one horizon before the cutoff, with labels from
purchases between then and the cutoff. Predictions use features as of the cutoff.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    log2,
    when,
)

from orderloom.functions.numbers import sum_if
from orderloom.functions.orders import filter_customer_sales
from orderloom.models.cutoff import HORIZON_DAYS, Cutoff
from orderloom.models.regression import chance_of, fit_linear_score
from orderloom.operators.histograms import cumulative_histogram, percentile
from orderloom.sources import inputs

# Decay time constant: a sale's weight in the purchase rate falls to 1 / e after this many days.
MEMORY_DAYS = 180
# Prior on the purchase rate: a customer with no history is assumed to buy once in this many days.
PRIOR_GAP_DAYS = 60
# Prior weight, in orders, for smoothing a customer's mean order value towards the global mean.
PRIOR_ORDERS = 3
# Amounts are capped at this percentile before averaging, since data entry errors are unlikely to recur.
AMOUNT_CAP_PERCENTILE = 99.9
# Cap on the predicted uplift over a customer's own purchase rate, on the natural log scale.
MAX_LOG_RISE = 2.0
MONTH_DAYS = 30


def customer_churn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each customer's probability of no purchase in 90 days, alongside actuals, to target retention offers."""
    orders = inputs.order_history(spark, source_dir)
    return churn_scores(orders, Cutoff.before_end(orders))


def customer_value_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast each customer's spend over the next 90 days for budgeting, alongside actuals."""
    orders = inputs.order_history(spark, source_dir)
    return value_forecast(orders, Cutoff.before_end(orders))


def churn_scores(orders: DataFrame, cutoff: Cutoff) -> DataFrame:
    """Return the `churned` label and logistic regression probability for each customer with a sale by the cutoff."""
    sales = filter_customer_sales(orders)
    churned = col("later_orders") == 0
    log_odds = fit_linear_score(
        _customer_stats_at_cutoff(sales, cutoff.earlier(HORIZON_DAYS)),
        _feature_columns(),
        churned,
        "binomial",
    )
    probability = chance_of(log_odds).alias("churn_probability")
    return _customer_stats_at_cutoff(sales, cutoff).select(
        "customer_id", churned.alias("churned"), probability
    )


def value_forecast(
    orders: DataFrame,
    cutoff: Cutoff,
    ceiling_percentile: float = AMOUNT_CAP_PERCENTILE,
    max_log_rise: float = MAX_LOG_RISE,
) -> DataFrame:
    """Return the past, actual and predicted value of each customer with a sale by the cutoff.

    A Poisson regression predicts the order count, with the customer's own purchase rate as the offset.
    The predicted value is that count times the customer's smoothed mean order value.
    """
    sales = filter_customer_sales(orders)
    baseline_orders = col("daily_rate") * HORIZON_DAYS
    training_df = _customer_stats_at_cutoff(sales, cutoff.earlier(HORIZON_DAYS))
    log_uplift = fit_linear_score(
        training_df,
        _feature_columns(),
        col("later_orders"),
        "poisson",
        log(baseline_orders),
    )
    expected_orders = baseline_orders * exp(least(log_uplift, lit(max_log_rise)))

    is_known = cutoff.is_known()
    cap = _amount_cap(sales.where(is_known), ceiling_percentile)
    capped_sales = sales.withColumn(
        "plausible", greatest(least("amount", lit(cap)), lit(0))
    )
    global_mean = capped_sales.where(is_known).agg(avg("plausible")).scalar()
    customers = _customer_stats_at_cutoff(
        capped_sales,
        cutoff,
        sum_if(is_known, "amount").alias("past_value"),
        sum_if(~is_known, "amount").alias("actual_value"),
        sum_if(is_known, "plausible").alias("plausible_value"),
    )
    mean_order_value = (col("plausible_value") + global_mean * PRIOR_ORDERS) / (
        col("orders") + PRIOR_ORDERS
    )
    predicted_value = (expected_orders * mean_order_value).alias("predicted_value")
    return customers.select(
        "customer_id", "past_value", "actual_value", predicted_value
    )


def _amount_cap(sales: DataFrame, cap_percentile: float) -> int:
    """Return the amount at `cap_percentile`, rounded up to a power of two."""
    log_amounts = sales.select(ceil(log2(greatest("amount", lit(1)))).alias("bits"))
    (exponent,) = (
        cumulative_histogram(log_amounts, [], "bits")
        .agg(percentile("bits", cap_percentile))
        .first()
    )
    return 2 ** (exponent or 0)


def _customer_stats_at_cutoff(
    sales: DataFrame, cutoff: Cutoff, *extra_aggs: Column
) -> DataFrame:
    """Compute each customer's statistics as of the cutoff, plus their `later_orders` within the horizon."""
    is_known = cutoff.is_known()
    age = when(is_known, cutoff.age())
    decayed_orders = F.sum(exp(-age / MEMORY_DAYS))
    decayed_days = MEMORY_DAYS * (1 - exp(-(F.max(age) + 1) / MEMORY_DAYS))
    sales_through_horizon = sales.where(cutoff.earlier(-HORIZON_DAYS).is_known())
    customers = sales_through_horizon.groupBy("customer_id").agg(
        count_if(is_known).alias("orders"),
        count_if(~is_known).alias("later_orders"),
        F.min(age).alias("silent_days"),
        F.max(age).alias("tenure_days"),
        ((decayed_orders + 1) / (decayed_days + PRIOR_GAP_DAYS)).alias("daily_rate"),
        *extra_aggs,
    )
    return customers.where(col("orders") > 0)


def _feature_columns() -> list[Column]:
    """Return the model features. All have a narrow range, so high-volume guest accounts cannot skew the fit."""
    missed_orders = col("silent_days") * col("daily_rate")
    no_purchase_probability = exp(-col("daily_rate") * HORIZON_DAYS)
    log_months = [
        log1p(col(days_col) / MONTH_DAYS) for days_col in ("silent_days", "tenure_days")
    ]
    return [
        *log_months,
        log1p(missed_orders),
        no_purchase_probability,
        1 / col("orders"),
    ]
