"""Order status history, backlog and outcome probabilities derived from the change feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    explode,
    isnull,
    lead,
    lit,
    sequence,
    stack,
    unix_date,
)

from orderloom.functions.dates import to_utc_date
from orderloom.functions.messages import DELETED, MESSAGE_SORT_COLUMNS, order_state
from orderloom.functions.numbers import abs_amount
from orderloom.operators.duplicates import deduplicate_by_key
from orderloom.operators.markov import absorption_probabilities
from orderloom.operators.ordered import OrderedGroups
from orderloom.sources import inputs
from orderloom.sources.warehouse import SILVER, Warehouse

TERMINAL_STATES = ("delivered", "cancelled", DELETED)


def order_status_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the status history of each order as an SCD Type 2 table."""
    table = Warehouse(spark, output_dir).table(SILVER, "order_status_history")
    table.replace(build_status_periods(inputs.order_feed(spark, source_dir)))
    return table.read()


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the feed into end-of-day snapshots of orders by state, to track the backlog over time."""
    return compute_daily_backlog(inputs.order_feed(spark, source_dir))


def open_order_outcome_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate outcome probabilities for each state from historical transitions, to value open orders."""
    return compute_outcome_probabilities(inputs.order_feed(spark, source_dir))


def build_status_periods(feed: DataFrame) -> DataFrame:
    """Return one row per continuous period in a state, valid until the next starts. Zero-length periods are kept."""
    periods = (
        _get_state_transitions(feed)
        .row_number("version")
        .lead("valid_to", "changed_at")
        .rows()
    )
    return periods.select(
        "order_id",
        col("version").cast("int"),
        "state",
        col("changed_at").alias("valid_from"),
        "valid_to",
        isnull("valid_to").alias("is_current"),
    )


def compute_outcome_probabilities(feed: DataFrame) -> DataFrame:
    """Model observed transitions as a Markov chain and return the absorption probabilities for `TERMINAL_STATES`."""
    changes = (
        _get_state_transitions(feed).rows().where(col("previous_state").isNotNull())
    )
    transitions = changes.select(
        col("previous_state").alias("state"), col("state").alias("next_state")
    )
    return absorption_probabilities(
        transitions.groupBy("state", "next_state").count(), TERMINAL_STATES
    )


def _get_state_transitions(feed: DataFrame) -> OrderedGroups:
    """Return the messages whose `state` differs from the order's `previous_state`."""
    messages = feed.dropna(subset="order_id").select(
        "order_id", *MESSAGE_SORT_COLUMNS, order_state().alias("state")
    )
    ordered = OrderedGroups.of(
        messages.distinct(), ["order_id"], MESSAGE_SORT_COLUMNS
    ).lag("previous_state", "state")
    return ordered.where(~col("state").eqNullSafe(col("previous_state")))


def compute_daily_backlog(feed: DataFrame) -> DataFrame:
    """Return the order count and total absolute amount per UTC day and state, excluding deleted orders.

    To avoid expanding every order to one row per day, each order emits a positive delta on the day it
    enters a state and a negative delta on the day it leaves. The backlog is the running sum of these deltas.
    """
    messages = feed.dropna(subset="order_id").select(
        "order_id",
        unix_date(to_utc_date("changed_at")).alias("day"),
        *MESSAGE_SORT_COLUMNS,
        order_state().alias("state"),
        abs_amount(col("amount")).alias("amount"),
    )
    # Each order, and later each state, has at most one row per day, which bounds the partition size of both windows.
    daily_latest = deduplicate_by_key(messages, ["order_id", "day"], F.max)
    periods = daily_latest.withColumn(
        "left_on", lead("day").over(Window.partitionBy("order_id").orderBy("day"))
    )
    entry_exit_events = stack(lit(2), "day", lit(1), "left_on", lit(-1)).alias(
        "day", "sign"
    )
    daily_deltas = (
        periods.where(col("state") != DELETED)
        .select("state", "amount", entry_exit_events)
        .dropna(subset="day")
        .groupBy("state", "day")
        .agg(
            F.sum("sign").alias("orders"),
            F.sum(col("sign") * col("amount")).alias("amount"),
        )
    )
    state_window = Window.partitionBy("state").orderBy("day")
    running_totals = daily_deltas.select(
        "state",
        "day",
        F.sum("orders").over(state_window).alias("order_count"),
        F.sum("amount").over(state_window).alias("total_amount"),
        coalesce(
            lead("day").over(state_window) - 1, messages.agg(F.max("day")).scalar()
        ).alias("until"),
    )
    snapshots = running_totals.where(col("order_count") > 0).withColumn(
        "day", explode(sequence("day", "until"))
    )
    return snapshots.select(
        date_from_unix_date("day").alias("snapshot_date"),
        "state",
        "order_count",
        "total_amount",
    )
