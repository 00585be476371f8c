"""Change data capture: merge the change feed and new exports into silver, and derive order history from the feed."""

from orderloom.changes.append import silver_append_new_orders
from orderloom.changes.lateness import feed_lateness
from orderloom.changes.lifecycle import (
    daily_order_backlog,
    open_order_outcome_odds,
    order_status_history,
)
from orderloom.changes.merge import silver_change_log, silver_upsert

__all__ = [
    "daily_order_backlog",
    "feed_lateness",
    "open_order_outcome_odds",
    "order_status_history",
    "silver_append_new_orders",
    "silver_change_log",
    "silver_upsert",
]
