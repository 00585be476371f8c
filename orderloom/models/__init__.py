"""Models trained on the silver orders table.

Each predictive job holds out the most recent days, trains on the rest, and returns predictions
alongside actuals. In production, call its transform with a `Cutoff` at the latest order date.
"""

from orderloom.models.amounts import missing_amount_estimates
from orderloom.models.anomalies import suspicious_order_scores
from orderloom.models.clusters import customer_clusters
from orderloom.models.demand import city_order_forecast
from orderloom.models.lifetime import customer_churn_scores, customer_value_forecast
from orderloom.models.outcomes import delivery_days_prediction, order_cancellation_risk
from orderloom.models.recommendations import product_recommendations

__all__ = [
    "city_order_forecast",
    "customer_churn_scores",
    "customer_clusters",
    "customer_value_forecast",
    "delivery_days_prediction",
    "missing_amount_estimates",
    "order_cancellation_risk",
    "product_recommendations",
    "suspicious_order_scores",
]
