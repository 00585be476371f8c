"""Analytics reports built on the silver orders, supplementing the ten gold marts."""

from orderloom.analytics.baskets import frequent_product_sets, product_affinity
from orderloom.analytics.cohorts import (
    cohort_retention,
    customer_growth_accounting,
    customer_segment_migration,
)
from orderloom.analytics.customer_records import (
    customer_contact_history,
    customer_profile,
)
from orderloom.analytics.customer_value import (
    customer_revenue_concentration,
    customer_rfm,
    repurchase_intervals,
)
from orderloom.analytics.estimates import (
    approx_customer_reach,
    approx_order_value_quantiles,
)
from orderloom.analytics.finance import monthly_revenue_bridge, revenue_restatements
from orderloom.analytics.fulfilment import (
    city_order_spikes,
    delivery_time_percentiles,
    open_order_aging,
)
from orderloom.analytics.products import (
    product_revenue_ranking,
    product_status_mix,
    top_products_by_city_month,
    unit_price_outliers,
)
from orderloom.analytics.revenue import (
    city_monthly_growth,
    payment_refund_rates,
    rolling_daily_sales,
    sales_cube,
)

__all__ = [
    "approx_customer_reach",
    "approx_order_value_quantiles",
    "city_monthly_growth",
    "city_order_spikes",
    "cohort_retention",
    "customer_contact_history",
    "customer_growth_accounting",
    "customer_profile",
    "customer_revenue_concentration",
    "customer_rfm",
    "customer_segment_migration",
    "delivery_time_percentiles",
    "frequent_product_sets",
    "monthly_revenue_bridge",
    "open_order_aging",
    "payment_refund_rates",
    "product_affinity",
    "product_revenue_ranking",
    "product_status_mix",
    "repurchase_intervals",
    "revenue_restatements",
    "rolling_daily_sales",
    "sales_cube",
    "top_products_by_city_month",
    "unit_price_outliers",
]
