"""Compare approximate and probabilistic reports with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from orderloom import crosscheck
from orderloom.analytics import approx_customer_reach, approx_order_value_quantiles
from orderloom.changes import open_order_outcome_odds
from tests.brute_force import random_walk_outcomes
from tests.comparing import run_sql
from tests.rows import read_sales


@pytest.fixture(params=["large_shop", "odd_shop", "empty_shop"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_customer_reach_estimate_is_within_five_percent(spark, source_dir):
    customer_ids = defaultdict(list)
    for sale in read_sales(source_dir):
        if sale["customer_id"] is not None:
            for period in (
                f"{sale['order_date']:%Y-%m}",
                f"{sale['order_date']:%Y}",
                "all",
            ):
                customer_ids[sale["city"], period].append(sale["customer_id"])
    rows = approx_customer_reach(spark, source_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(ids)) for key, ids in customer_ids.items()
    )
    for city, period, _, estimate in rows:
        assert estimate == pytest.approx(
            len(set(customer_ids[city, period])), rel=0.05, abs=2
        )


def test_quantiles_are_within_rank_error_bound(spark, source_dir):
    amounts = defaultdict(list)
    for sale in read_sales(source_dir):
        for period in (f"{sale['order_date']:%Y-%m}", "all"):
            amounts[period].append(sale["amount"])
    rows = approx_order_value_quantiles(spark, source_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (key, len(x), min(x), max(x)) for key, x in amounts.items()
    )
    for period, count, _, _, *quantiles in rows:
        sorted_amounts = sorted(amounts[period])
        tolerance = count / 1000 + 1
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(sorted_amounts, quantile) + 1
            max_rank = bisect_right(sorted_amounts, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_outcome_probabilities_match_random_walk_reference(spark, source_dir):
    messages = run_sql(crosscheck.build_query("message_states"), source_dir).to_pylist()
    transitions = [
        (message["previous_state"], message["state"]) for message in messages
    ]
    transition_counts = Counter(
        (src, dst) for src, dst in transitions if src not in (None, dst)
    )
    expected = random_walk_outcomes(
        transition_counts, ["delivered", "cancelled", "deleted"]
    )
    actual = {
        state: metrics
        for state, *metrics in open_order_outcome_odds(spark, source_dir).collect()
    }
    assert actual == {
        state: pytest.approx(metrics, rel=1e-9) for state, metrics in expected.items()
    }
