"""Gold layer: the ten data marts, fully refreshed or incrementally updated after a merge."""

from orderloom.gold.incremental import customer_clv_incremental, daily_sales_incremental
from orderloom.gold.refresh import (
    city_performance,
    cohort_analysis,
    customer_clv,
    daily_sales,
    delivery_performance,
    gold_refresh,
    monthly_trend,
    payment_analysis,
    product_performance,
    quality_dashboard,
    status_summary,
)
from orderloom.gold.star import gold_star_schema

__all__ = [
    "city_performance",
    "cohort_analysis",
    "customer_clv",
    "customer_clv_incremental",
    "daily_sales",
    "daily_sales_incremental",
    "delivery_performance",
    "gold_refresh",
    "gold_star_schema",
    "monthly_trend",
    "payment_analysis",
    "product_performance",
    "quality_dashboard",
    "status_summary",
]
