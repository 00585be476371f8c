"""Streams produce the same tables regardless of micro-batch boundaries or restarts."""

import logging
from datetime import date, timedelta
from itertools import count

import pytest

from orderloom import schemas
from orderloom.sources.inputs import order_feed_stream
from orderloom.sources.tables import Table
from orderloom.streaming.bookings import HourlyBookings
from orderloom.streaming.deadlines import OrderDeadlines
from orderloom.streaming.ingest import MessageArchive
from orderloom.streaming.orders import CurrentOrders, LiveDailySales
from orderloom.streaming.quality import QualityMonitor
from orderloom.streaming.sessions import CustomerSessions
from tests.comparing import values
from tests.rows import feed_df, message, write_file

STREAMS = {
    "stream_bronze_ingest": MessageArchive,
    "stream_silver_orders": CurrentOrders,
    "stream_daily_sales": LiveDailySales,
    "stream_hourly_bookings": HourlyBookings,
    "stream_quality_monitor": QualityMonitor,
    "stream_customer_sessions": CustomerSessions,
    "stream_overdue_orders": OrderDeadlines,
}
WEEK, TEN_DAYS = 7 * 24 * 60, 10 * 24 * 60


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends a batch of messages to the feed, runs a stream and returns its result."""
    file_numbers = count()

    def process_batch(stream, *messages):
        write_file(
            tmp_path / "order_feed.parquet" / f"{next(file_numbers)}.parquet",
            messages,
            schemas.FEED,
        )
        return stream.catch_up(order_feed_stream(spark, str(tmp_path)))

    return process_batch


def test_stale_message_does_not_restore_or_overwrite_order(warehouse, deliver):
    orders = CurrentOrders(warehouse)
    deliver(
        orders,
        message("A", "delete", minute=5),
        message("B", "update", minute=5, amount=7),
    )
    assert values(
        deliver(orders, message("A", minute=4), message("B", minute=4)),
        "order_id",
        "amount",
    ) == [("B", 7)]
    assert values(deliver(orders, message("A", minute=6)), "order_id") == ["A", "B"]


@pytest.mark.parametrize("kind", [CurrentOrders, LiveDailySales, OrderDeadlines])
def test_single_message_batch_reads_only_affected_week_partition(
    warehouse, deliver, monkeypatch, kind
):
    stream = kind(warehouse)
    scanned_files = []
    original_read = Table.read
    days = [str(date(2025, 1, 15) + timedelta(weeks=week)) for week in range(20)]
    deliver(
        stream,
        *[
            message(day, minute=week * WEEK, order_date=day)
            for week, day in enumerate(days)
        ],
    )

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        scanned_files.extend(file for file in df.inputFiles() if "_week=" in file)
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    monkeypatch.setattr(stream, "read", lambda: None)
    deliver(stream, message(days[0], "update", minute=1, amount=7))
    assert len(set(scanned_files)) == (2 if kind is LiveDailySales else 1)


def test_daily_sales_drops_day_with_no_remaining_sales(warehouse, deliver):
    sales = LiveDailySales(warehouse)
    deliver(sales, message("A"), message("B", order_date="2025-01-14", amount=7))
    assert values(
        deliver(sales, message("A", "update", minute=1, status="Returned")),
        "total_revenue",
    ) == [7]


def test_late_order_merges_two_sessions(warehouse):
    sessions = CustomerSessions(warehouse)
    sessions.apply(
        sessions.prepare(
            feed_df(message(minute=0), message(minute=60), message(minute=90.5))
        ),
        0,
    )
    assert values(sessions.read(), "order_count") == [1, 1, 1]
    sessions.apply(sessions.prepare(feed_df(message(minute=30, amount=-5))), 1)
    assert values(sessions.read(), "order_count", "total_amount") == [
        (1, 100),
        (3, 200),
    ]


def test_order_after_midnight_extends_session_and_reads_one_day_partition(
    warehouse, monkeypatch
):
    sessions = CustomerSessions(warehouse)
    scanned_files = set()
    original_read = Table.read
    start = message()["changed_at"]
    midnights = [day * 24 * 60 - 60 * start.hour - start.minute for day in range(1, 21)]
    sessions.apply(
        sessions.prepare(
            feed_df(*[message(minute=midnight - 10) for midnight in midnights])
        ),
        0,
    )

    def spy_read(table, partitions=None):
        df = original_read(table, partitions)
        scanned_files.update(file for file in df.inputFiles() if "last_day=" in file)
        return df

    monkeypatch.setattr(Table, "read", spy_read)
    sessions.apply(sessions.prepare(feed_df(message(minute=midnights[-1] + 20))), 1)
    assert len(scanned_files) == 1
    assert values(sessions.read(), "order_count") == [1] * 19 + [2]


def test_extends_sessions_stored_with_different_partitioning(warehouse):
    sessions = CustomerSessions(warehouse)
    sessions.apply(
        sessions.prepare(feed_df(message(minute=0), message(minute=WEEK))), 0
    )
    warehouse.table("gold", sessions.name).replace(
        sessions.read(), **sessions.table.notes()
    )
    sessions.apply(sessions.prepare(feed_df(message(minute=5))), 1)
    assert values(sessions.read(), "order_count") == [1, 2]


def test_waiting_order_becomes_overdue_then_closes_on_late_message(warehouse, deliver):
    deadlines = OrderDeadlines(warehouse)
    steps = [
        (
            [message("A", status="Pending"), message(None, "update", minute=TEN_DAYS)],
            "waiting",
        ),
        ([message("A", "update", minute=TEN_DAYS + 1)], "overdue"),
        ([message("A", "update", minute=TEN_DAYS, status=" CANCELLED ")], "closed"),
    ]
    for messages, expected_outcome in steps:
        assert values(deliver(deadlines, *messages), "outcome") == [expected_outcome]


def test_late_insert_matches_first_closing_event_after_placement(warehouse, deliver):
    deadlines = OrderDeadlines(warehouse)
    deliver(
        deadlines,
        *[
            message("A", "delete", minute=minute)
            for minute in (-5, TEN_DAYS, TEN_DAYS + 5)
        ],
    )
    closed_df = deliver(deadlines, message("A", status="Pending")).selectExpr(
        "closed_at - placed_at AS wait"
    )
    assert values(closed_df, "wait") == [timedelta(days=10)]


def test_bookings_past_lateness_threshold_are_deduplicated_into_late_table(warehouse):
    bookings = HourlyBookings(warehouse)
    late_message = message("late", delay=timedelta(hours=24, microseconds=1))
    bookings.apply(
        feed_df(
            message("in time", delay=timedelta(hours=24)), late_message, late_message
        ),
        0,
    )
    assert values(bookings.read(), "booked_orders", "booked_amount", "late_orders") == [
        (1, 100, 1)
    ]
    assert values(bookings.late.read(), "order_id") == ["late"]


@pytest.mark.parametrize(("good_orders", "is_alert"), [(3, False), (2, True)])
def test_monitor_alerts_when_defect_rate_exceeds_25_percent(
    warehouse, caplog, good_orders, is_alert
):
    monitor = QualityMonitor(warehouse)
    with caplog.at_level(logging.WARNING):
        monitor.apply(
            monitor.prepare(
                feed_df(message(phone="cut"), *[message() for _ in range(good_orders)])
            ),
            0,
        )
    assert values(monitor.read(), "is_alert") == [is_alert] * 6
    assert ("defective in 6 periods" in caplog.text) == is_alert
