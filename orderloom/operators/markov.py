"""Absorption probabilities of a Markov chain estimated from observed transitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, try_divide

from orderloom.functions.numbers import sum_if
from orderloom.operators.joins import semi_join, lookup_join
from orderloom.sources.scratch import materialise_to_parquet

TOLERANCE = 1e-12

# States whose in-degree times out-degree exceeds the budget are deferred. The budget grows each iteration.
INITIAL_BUDGET = 10_000
BUDGET_GROWTH_FACTOR = 4


def absorption_probabilities(
    transitions: DataFrame, absorbing_states: Sequence[str]
) -> DataFrame:
    """Return each source state's `move_count` and its probability `p_<state>` of ending in each absorbing state.

    `transitions` has one row per (`state`, `next_state`) with its `count`. A walk stops at an absorbing
    state or at one with no outgoing transitions, so a state's probabilities may sum to less than 1.

    Each iteration self-joins the transitions, doubling the path length, and removes self-loops. Iteration
    stops once negligible probability remains on paths that could still reach an absorbing state.
    """
    counts = materialise_to_parquet(
        transitions.where(~col("state").isin(*absorbing_states)).select(
            "state", "next_state", "count"
        )
    )
    steps = _normalise_transitions(
        counts.select(
            "state", "next_state", col("count").cast("double").alias("chance")
        ),
        absorbing_states,
    )
    allowance = float(INITIAL_BUDGET)
    while _has_not_converged(steps):
        steps = _normalise_transitions(_lengthened(steps, allowance), absorbing_states)
        allowance *= BUDGET_GROWTH_FACTOR
    probabilities = [
        sum_if(col("next_state") == state, "chance").alias(f"p_{state}")
        for state in absorbing_states
    ]
    combined = counts.unionByName(steps, allowMissingColumns=True)
    return combined.groupBy("state").agg(
        F.sum("count").alias("move_count"), *probabilities
    )


def _normalise_transitions(
    steps: DataFrame, absorbing_states: Sequence[str]
) -> DataFrame:
    """Drop self-loops, merge duplicate transitions and normalise each state's probabilities to sum to 1.

    `can_end` flags states that can reach an absorbing state in one step.
    """
    outgoing = steps.where(col("state") != col("next_state"))
    merged = outgoing.groupBy("state", "next_state").agg(
        F.sum("chance").alias("chance")
    )
    reaches_absorbing = bool_or(col("next_state").isin(*absorbing_states)).alias(
        "can_end"
    )
    totals = merged.groupBy("state").agg(
        F.sum("chance").alias("total"), count("*").alias("ways_out"), reaches_absorbing
    )
    return materialise_to_parquet(
        lookup_join(merged, totals, ["state"]).withColumn(
            "chance", try_divide("chance", "total")
        )
    )


def _has_not_converged(steps: DataFrame) -> bool:
    """Check whether any state reaches an absorbing state only indirectly, or has over `TOLERANCE` left to absorb."""
    absorbable = semi_join(
        steps,
        steps.where("can_end").select(col("state").alias("next_state")).distinct(),
    )
    residuals = absorbable.groupBy("state", "can_end").agg(
        F.sum("chance").alias("chance")
    )
    return not residuals.where(~col("can_end") | (col("chance") > TOLERANCE)).isEmpty()


def _lengthened(steps: DataFrame, allowance: float) -> DataFrame:
    """Extend each transition with every outgoing transition of its destination state.

    Expanding a hub linked to thousands of rare states would cause quadratic join fan-out, so states
    whose in-degree times out-degree exceeds `allowance` are deferred while their neighbours are expanded.
    """
    in_degrees = steps.groupBy(col("next_state").alias("state")).agg(
        count("*").alias("ways_in")
    )
    within_budget = lookup_join(steps, in_degrees, ["state"]).where(
        col("ways_in") <= allowance / col("ways_out")
    )
    next_steps = within_budget.select("state", "next_state", "chance").toDF(
        "next_state", "beyond", "share"
    )
    return steps.join(next_steps, "next_state", "left").select(
        "state",
        coalesce("beyond", "next_state").alias("next_state"),
        (col("chance") * coalesce("share", lit(1.0))).alias("chance"),
    )
