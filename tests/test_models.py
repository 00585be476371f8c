"""Model tests: holdout accuracy, data leakage, and robustness to edge-case input."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from orderloom import models
from orderloom.models.amounts import estimate_amounts
from orderloom.models.anomalies import compute_anomaly_scores
from orderloom.models.cutoff import Cutoff
from orderloom.models.demand import order_forecast
from orderloom.models.lifetime import churn_scores, value_forecast
from orderloom.models.outcomes import cancellation_risk, delivery_forecast
from orderloom.models.recommendations import recommend
from orderloom.sources import inputs
from tests.comparing import values
from tests.rows import silver_df, silver_order, write_tables

PREDICTION_COLUMNS = {
    models.customer_clusters: "cluster_id",
    models.customer_churn_scores: "churn_probability",
    models.customer_value_forecast: "predicted_value",
    models.order_cancellation_risk: "cancel_probability",
    models.delivery_days_prediction: "predicted_days",
    models.missing_amount_estimates: "estimated_amount",
    models.product_recommendations: "score",
    models.city_order_forecast: "forecast_orders",
    models.suspicious_order_scores: "suspicion_score",
}


def load(source_dir: str) -> pd.DataFrame:
    """Load the order history with `age` (days before the latest order), `wait` (days to delivery) and a `sale` flag."""
    orders = pd.read_parquet(f"{source_dir}/order_history.parquet")
    order_dates = pd.to_datetime(orders.order_date)
    return orders.assign(
        age=(order_dates.max() - order_dates).dt.days,
        wait=(pd.to_datetime(orders.delivery_date) - order_dates).dt.days,
        sale=(orders.status == "Delivered")
        & ~orders.is_refund
        & orders.customer_id.notna(),
    )


def run(job, spark, source_dir: str) -> pd.DataFrame:
    return job(spark, source_dir).toArrow().to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Return the area under the ROC curve."""
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_clusters_halve_variance_and_are_ordered_by_spend(spark, shop):
    customers = run(models.customer_clusters, spark, shop)
    features = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std()
    clusters = features.groupby(customers.cluster_id)
    assert ((features - clusters.transform("mean")) ** 2).to_numpy().sum() <= (
        features**2
    ).to_numpy().sum() / 2
    assert clusters.monetary.mean().sort_values().index.tolist() == [0, 1, 2, 3]


def test_churn_scores_are_predictive_and_calibrated(spark, shop):
    scores = run(models.customer_churn_scores, spark, shop)
    retained_ids = set(load(shop).query("sale and age < 90").customer_id)
    assert (scores.churned != scores.customer_id.isin(retained_ids)).all()
    assert roc_auc(scores.churned, scores.churn_probability) >= 0.75
    assert scores.churn_probability.mean() == pytest.approx(
        scores.churned.mean(), abs=0.05
    )


def test_value_forecast_ranks_customers_and_approximates_total(spark, shop):
    forecast = run(models.customer_value_forecast, spark, shop)
    sales = load(shop).query("sale and customer_id in @forecast.customer_id")
    assert forecast.past_value.sum() == sales.query("age >= 90").amount.sum()
    assert forecast.actual_value.sum() == sales.query("age < 90").amount.sum()
    assert forecast.predicted_value.rank().corr(forecast.actual_value.rank()) >= 0.35
    assert 0.5 <= forecast.predicted_value.sum() / forecast.actual_value.sum() <= 2


def test_cancelled_orders_score_higher(spark, shop):
    scores = run(models.order_cancellation_risk, spark, shop)
    assert roc_auc(scores.was_cancelled, scores.cancel_probability) >= 0.63
    assert scores.cancel_probability.mean() == pytest.approx(
        scores.was_cancelled.mean(), abs=0.03
    )


def test_delivery_prediction_beats_median_baseline(spark, shop):
    predictions = run(models.delivery_days_prediction, spark, shop)
    median = (
        load(shop)
        .query("status == 'Delivered' and wait > 0 and age >= 90")
        .wait.median()
    )
    actual = predictions.actual_days
    assert (actual - predictions.predicted_days).abs().mean() <= 0.8 * (
        actual - median
    ).abs().mean()


def test_most_amount_estimates_are_within_tolerance(spark, shop):
    holdout = run(models.missing_amount_estimates, spark, shop).query("not is_missing")
    assert ((holdout.estimated_amount / holdout.amount - 1).abs() <= 0.15).mean() >= 0.8


def test_recommendations_beat_popularity_baseline(spark, large_shop):
    recs = run(models.product_recommendations, spark, large_shop)
    sales = load(large_shop).query("sale").dropna(subset="product_name")
    train, holdout = (
        set(zip(x.customer_id, x.product_name))
        for x in (sales[sales.age >= 90], sales[sales.age < 90])
    )
    best_sellers = (
        pd.Series([product for _, product in train]).value_counts().index.tolist()
    )
    baseline = {
        (c, p)
        for c in set(recs.customer_id)
        for p in [p for p in best_sellers if (c, p) not in train][:5]
    }
    predicted = set(zip(recs.customer_id, recs.product_name))
    assert len(predicted) == len(recs) == len(baseline) and not predicted & train
    assert len(predicted & holdout) > 1.5 * len(baseline & holdout)
    assert (
        recs.sort_values("place").groupby("customer_id").score.diff().dropna() <= 0
    ).all()


def test_order_forecast_beats_recent_mean_baseline(spark, large_shop):
    forecast = run(models.city_order_forecast, spark, large_shop)
    daily = forecast.groupby("forecast_date")[
        ["actual_orders", "forecast_orders"]
    ].sum()
    recent_mean = load(large_shop).age.between(28, 55).sum() / 28
    errors = [
        (daily.actual_orders - predicted).abs().mean()
        for predicted in (daily.forecast_orders, recent_mean)
    ]
    assert errors[0] <= 0.7 * errors[1]


def test_order_forecast_captures_weekly_seasonality_and_annual_promotion():
    def orders_on(day: date) -> int:
        return (20 if day.weekday() == 5 else 10) * (
            3 if (day.month, day.day) == (3, 14) else 1
        )

    days = [date(2023, 1, 1) + timedelta(n) for n in range(450)]
    orders = silver_df(
        *[silver_order(order_date=day) for day in days for _ in range(orders_on(day))]
    )
    forecast = values(
        order_forecast(orders, Cutoff.before_end(orders, 28)),
        "forecast_date",
        "forecast_orders",
    )
    assert forecast == [(day, pytest.approx(orders_on(day))) for day in days[-28:]]


def test_injected_anomalies_are_flagged_for_review_with_reason(spark, shop):
    defaults = {"customer_id": "regular", "product_name": "Planted Kettle"}
    normal = [
        silver_order(order_date=date(2024, 1, 1) + timedelta(n), **defaults)
        for n in range(100)
    ]
    anomalies = {
        "odd_price": {"amount": 1_000_000},
        "bulk_quantity": {"quantity": 500, "amount": 50_000},
        "stray_contact": {"email": "thief@elsewhere.example", "is_refund": True},
        "stray_city": {"city": "Faraway", "is_refund": True},
    }
    injected = [
        silver_order(name, f"2024-06-1{n}", **defaults, **x)
        for n, (name, x) in enumerate(anomalies.items())
    ]
    scores = compute_anomaly_scores(
        inputs.order_history(spark, shop).unionByName(silver_df(*normal, *injected))
    ).toPandas()
    flagged = scores.query("needs_review and customer_id == 'regular'")
    assert dict(zip(flagged.order_id, flagged.main_reason)) == {
        name: name for name in anomalies
    }
    assert 0.005 < scores.needs_review.mean() <= 0.011


@pytest.mark.parametrize(
    ("model", "hidden", "columns"),
    [
        (
            churn_scores,
            {"is_refund": "NOT is_refund"},
            ["customer_id", "churn_probability"],
        ),
        (
            value_forecast,
            {"is_refund": "NOT is_refund", "amount": "7"},
            ["customer_id", "predicted_value"],
        ),
        (
            recommend,
            {"product_name": "'Later'"},
            ["customer_id", "place", "product_name", "score"],
        ),
        (
            order_forecast,
            {"city": "'Weston'"},
            ["city", "forecast_date", "forecast_orders"],
        ),
        (
            estimate_amounts,
            {"amount": "int(sign(amount))"},
            ["order_id", "estimated_amount"],
        ),
        (
            cancellation_risk,
            {"status": "replace(status, 'Cancelled', 'Returned')"},
            ["order_id", "cancel_probability"],
        ),
        (
            delivery_forecast,
            {"delivery_date": "least(delivery_date, order_date + 1)"},
            ["order_id", "predicted_days"],
        ),
    ],
)
def test_post_cutoff_data_does_not_leak_into_predictions(
    spark, odd_shop, model, hidden, columns
):
    orders = inputs.order_history(spark, odd_shop)
    cutoff = Cutoff.before_end(orders)
    changes = {
        name: when(cutoff.is_known(), col(name)).otherwise(F.expr(expr))
        for name, expr in hidden.items()
    }
    expected = [
        (*key, pytest.approx(prediction))
        for *key, prediction in values(model(orders, cutoff), *columns)
    ]
    assert (
        expected
        and values(model(orders.withColumns(changes), cutoff), *columns) == expected
    )


@pytest.fixture(scope="module")
def young_shop(tmp_path_factory) -> str:
    """Write a dataset with identical customers and no orders old enough for training."""
    orders = [silver_order(customer_id=name, amount=0) for name in "ab"]
    return write_tables(tmp_path_factory.mktemp("young"), order_history=orders)


@pytest.fixture(scope="module")
def sparse_shop(tmp_path_factory) -> str:
    """Write a dataset in which every order has the same outcome."""
    orders = [silver_order(order_date=day) for day in ("2020-01-01", "2024-01-01")]
    return write_tables(tmp_path_factory.mktemp("sparse"), order_history=orders)


def expected_row_counts(orders: pd.DataFrame) -> dict[str, int]:
    train_sales = orders[orders.sale & (orders.age >= 90)]
    holdout = orders[orders.age < 90]
    basket_sizes = (
        train_sales.dropna(subset="product_name")
        .groupby("customer_id")
        .product_name.nunique()
    )
    return {
        "cluster_id": orders[orders.sale].customer_id.nunique(),
        "churn_probability": train_sales.customer_id.nunique(),
        "predicted_value": train_sales.customer_id.nunique(),
        "cancel_probability": holdout.status.isin(
            ["Delivered", "Returned", "Cancelled"]
        ).sum(),
        "predicted_days": ((holdout.status == "Delivered") & (holdout.wait > 0)).sum(),
        "estimated_amount": (orders.amount == 0).sum() + (holdout.amount > 0).sum(),
        "score": (train_sales.product_name.nunique() - basket_sizes)
        .clip(upper=5)
        .sum(),
        "forecast_orders": orders[orders.age >= 28].city.nunique() * 28,
        "suspicion_score": len(orders),
    }


@pytest.mark.parametrize(
    "tables", ["odd_shop", "young_shop", "sparse_shop", "empty_shop"]
)
@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_every_row_gets_a_finite_prediction(spark, request, job, tables):
    source_dir = request.getfixturevalue(tables)
    predictions = run(job, spark, source_dir)[PREDICTION_COLUMNS[job]]
    assert len(predictions) == expected_row_counts(load(source_dir))[predictions.name]
    assert predictions.between(
        0, 1 if "probability" in predictions.name else 1e30
    ).all()
