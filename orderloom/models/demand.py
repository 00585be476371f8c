"""Forecast daily order volume per city."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    dayofmonth,
    floor,
    greatest,
    inline,
    lit,
    month,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.models.cutoff import Cutoff
from orderloom.operators.calendars import fill_gaps
from orderloom.sources import inputs
from orderloom.sources.scratch import checkpoint

FORECAST_DAYS = 28
LEVEL_HALF_LIFE_WEEKS = 3
SEASONALITY_HALF_LIFE_WEEKS = 26
# A day counts as a promotion if its order count exceeds the same weekday's median over the
# surrounding weeks both by this factor and by this many Poisson standard deviations.
PROMOTION_FACTOR = 1.5
PROMOTION_DEVIATIONS = 4
SURROUNDING_WEEKS = 3


def city_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast 28 days of daily orders per city for courier planning, alongside actuals."""
    orders = inputs.order_history(spark, source_dir)
    return order_forecast(orders, Cutoff.before_end(orders, FORECAST_DAYS))


def order_forecast(
    orders: DataFrame, cutoff: Cutoff, days: int = FORECAST_DAYS
) -> DataFrame:
    """Return actual and forecast daily order counts after the cutoff for each city seen in training.

    The forecast is the city's recent level times the day's `daily_demand_index`. The index is fitted
    across all cities, because most have too few orders to estimate their own seasonality.
    """
    daily_counts = checkpoint(
        orders.groupBy("city", unix_date("order_date").alias("day")).count()
    )
    is_known = col("day") <= cutoff.day
    demand_index = daily_demand_index(
        daily_counts.where(is_known).groupBy("day").agg(F.sum("count").alias("count")),
        cutoff,
        days,
    )

    recency_weight = _decay_weight(cutoff, LEVEL_HALF_LIFE_WEEKS)
    weighted_index_sum = F.sum(recency_weight * col("busyness")).over(
        Window.partitionBy()
    )
    future_days = demand_index.select(
        "day", try_divide("busyness", weighted_index_sum).alias("share")
    ).where(~is_known)
    # An array with one entry per forecast day, attached to every city as a scalar subquery.
    shares = future_days.agg(collect_list(struct("day", "share"))).scalar()
    cities = (
        daily_counts.where(is_known)
        .groupBy("city")
        .agg(F.sum(recency_weight * col("count")).alias("recent_orders"))
    )
    forecasts = cities.withColumn("shares", shares).select(
        "city", "recent_orders", inline("shares")
    )
    return forecasts.join(
        daily_counts.where(~is_known), ["city", "day"], "left"
    ).select(
        "city",
        date_from_unix_date("day").alias("forecast_date"),
        coalesce_zero("count").alias("actual_orders"),
        coalesce_zero(col("recent_orders") * col("share")).alias("forecast_orders"),
    )


def daily_demand_index(
    daily_totals: DataFrame, cutoff: Cutoff, horizon_days: int
) -> DataFrame:
    """Compute a relative demand index for past and future days from the historical `count` per `day`.

    The index is the promotion-adjusted weekday mean times the day's promotion lift. Future days use the
    mean lift of the same date in previous years. The windows process only one row per calendar day.
    """
    date = date_from_unix_date("day")
    count = when(col("day") <= cutoff.day, col("count"))
    weekday_window = Window.partitionBy(weekday(date))
    rolling_window = weekday_window.orderBy("day").rowsBetween(
        -SURROUNDING_WEEKS, SURROUNDING_WEEKS
    )
    calendar = fill_gaps(daily_totals, [], "day", until=lit(cutoff.day + horizon_days))
    with_baseline = calendar.withColumn(
        "usual", percentile_approx(count, 0.5).over(rolling_window)
    )

    baseline = greatest("usual", lit(1))
    is_promotion = count > greatest(
        baseline * PROMOTION_FACTOR, baseline + sqrt(baseline) * PROMOTION_DEVIATIONS
    )
    with_lift = with_baseline.withColumn(
        "lift", when(is_promotion, count / baseline).when(~is_promotion, 1.0)
    )

    weight = _decay_weight(cutoff, SEASONALITY_HALF_LIFE_WEEKS)
    weighted_sum = F.sum(weight * count / col("lift"))
    total_weight = F.sum(weight)
    # With less than a week of history some weekdays have no mean, so fall back to the overall mean.
    means = [
        try_divide(weighted_sum.over(window), total_weight.over(window))
        for window in (weekday_window, Window.partitionBy())
    ]
    yearly_lift = avg("lift").over(Window.partitionBy(month(date), dayofmonth(date)))
    return with_lift.select(
        "day",
        (coalesce(*means) * coalesce("lift", yearly_lift, lit(1.0))).alias("busyness"),
    )


def _decay_weight(cutoff: Cutoff, half_life_weeks: int) -> Column:
    """Return a day's exponential decay weight, constant within each week and null after the cutoff."""
    age_weeks = floor((cutoff.day - col("day")) / 7)
    return when(age_weeks >= 0, F.pow(0.5, age_weeks / half_life_weeks))
