"""Streaming jobs that keep tables up to date from the change feed.

Messages can arrive duplicated, out of order and weeks late. Late data must not be dropped, so no
watermark could ever evict Spark's state. State that grows with the number of orders is therefore
kept in partitioned tables, and each micro-batch is merged into them idempotently.
"""

from orderloom.streaming.bookings import stream_hourly_bookings
from orderloom.streaming.deadlines import stream_overdue_orders
from orderloom.streaming.ingest import stream_bronze_ingest
from orderloom.streaming.orders import stream_daily_sales, stream_silver_orders
from orderloom.streaming.quality import stream_quality_monitor
from orderloom.streaming.sessions import stream_customer_sessions

__all__ = [
    "stream_bronze_ingest",
    "stream_customer_sessions",
    "stream_daily_sales",
    "stream_hourly_bookings",
    "stream_overdue_orders",
    "stream_quality_monitor",
    "stream_silver_orders",
]
