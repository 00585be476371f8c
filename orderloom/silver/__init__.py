"""Silver layer: cleansed orders, quarantined rows, and data quality audits of both."""

from orderloom.silver.audits import (
    distinct_payment_methods,
    nonpositive_quantity,
    repeated_order_ids,
    revenue_reconciliation,
    silver_row_funnel,
)
from orderloom.silver.date_audits import ambiguous_order_dates, parse_order_dates
from orderloom.silver.drift import silver_load_drift
from orderloom.silver.masking import silver_masked_export
from orderloom.silver.orders import silver_orders
from orderloom.silver.quarantine import silver_quarantine
from orderloom.silver.recovery import recoverable_orders
from orderloom.silver.repairs import silver_repair_summary
from orderloom.silver.validation import silver_validation

__all__ = [
    "ambiguous_order_dates",
    "distinct_payment_methods",
    "nonpositive_quantity",
    "parse_order_dates",
    "recoverable_orders",
    "repeated_order_ids",
    "revenue_reconciliation",
    "silver_load_drift",
    "silver_masked_export",
    "silver_orders",
    "silver_quarantine",
    "silver_repair_summary",
    "silver_row_funnel",
    "silver_validation",
]
