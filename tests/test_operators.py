"""Compare operators with window functions and brute-force results, using low limits to force groups to split."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lag,
    lead,
    row_number,
    spark_partition_id,
    when,
)

from orderloom.operators import markov
from orderloom.operators.concurrent import run_concurrently
from orderloom.operators.cooccurrence import pair_counts
from orderloom.operators.duplicates import repeat_rows, filter_duplicate_candidates
from orderloom.operators.graphs import (
    connected_components,
    resolve_pointer_chains,
    edges_by_shared_token,
)
from orderloom.operators.joins import semi_join, is_hot_key, anti_join, lookup_join
from orderloom.operators.markov import absorption_probabilities
from orderloom.operators.ordered import OrderedGroups
from orderloom.session import temporary_setting
from tests.brute_force import component_roots, random_walk_outcomes
from tests.comparing import values
from tests.rows import make_df


@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "one group"])
def test_ordered_groups_match_window_functions_across_slices(keys):
    rng = random.Random(1)
    key_values = ["hot"] * 12 + [None] * 4 + list("abcdexyz")
    df = make_df(
        "key string, time int, x int",
        [(rng.choice(key_values), t, rng.randint(-9, 9)) for t in range(200)],
    )
    ordered = OrderedGroups.of(df, keys, [desc("time")], slices=9)
    # Filtering out this time range leaves some slices empty.
    predicate = ~col("time").between(40, 140) & (col("x") != 0)
    running_result = (
        ordered.lag("before", "x").running_sums(sum="x").running_max("max", "x")
    )
    filtered_result = (
        ordered.lag("before", "x")
        .where(predicate)
        .row_number("place")
        .lead("after", "x")
    )

    window = Window.partitionBy(*keys).orderBy(desc("time"))
    lagged = df.withColumn("before", lag("x").over(window))
    running_cols = {"sum": F.sum("x").over(window), "max": F.max("x").over(window)}
    position_cols = {
        "place": row_number().over(window),
        "after": lead("x").over(window),
    }
    assert values(running_result.rows()) == values(lagged.withColumns(running_cols))
    assert values(filtered_result.rows()) == values(
        lagged.where(predicate).withColumns(position_cols)
    )


def test_semi_and_anti_joins_are_null_safe():
    df = make_df("key string", [("a",), ("b",), (None,)])
    keys = make_df("key string", [("a",), ("a",), (None,)])
    assert values(semi_join(df, keys), "key") == [None, "a"]
    assert values(anti_join(df, keys), "key") == ["b"]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salting_distributes_hot_keys_without_changing_results(spark, how):
    key = when(col("id") % 3 == 0, col("id")).when(col("id") % 3 == 1, -1)
    df = spark.range(3000, numPartitions=6).select(key.alias("key"))
    lookup_df = make_df("key long, label string", [(None, "hot"), (3, "rare")]).hint(
        "merge"
    )
    salted = lookup_join(df, lookup_df, ["key"], how, is_hot_key(df, "key"))
    assert values(salted) == values(lookup_join(df, lookup_df, ["key"], how))
    with temporary_setting(spark, "spark.sql.adaptive.enabled", "false"):
        key_partitions = values(
            salted.select("key", spark_partition_id().alias("task"))
        )
    assert (
        len({partition_id for key, partition_id in key_partitions if key in (None, -1)})
        > 1
    )


def test_duplicate_candidates_are_rows_with_repeated_keys():
    df = make_df(
        "key string, x int", [("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 4)]
    )
    assert values(filter_duplicate_candidates(df, ["key"]), "x") == [1, 2, 4, 4]


def test_repeat_rows_distributes_large_count_across_partitions():
    repeated = repeat_rows(
        make_df("key string, times long", [("none", 0), ("even", 4), ("many", 101)]),
        "times",
        batch=4,
    )
    key_partitions = values(repeated.withColumn("task", spark_partition_id()))
    assert Counter(key for key, _ in key_partitions) == {"even": 4, "many": 101}
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "many"}) > 1
    )


def test_pairs_in_large_baskets_are_counted_once():
    rng = random.Random(2)
    baskets = [sorted(rng.sample(range(30), size)) for size in (1, 2, 4, 5, 9, 30)]
    items = make_df(
        "basket int, item int",
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
    )
    expected = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    assert values(pair_counts(items, items_per_part=4)) == sorted(
        (*pair, n) for pair, n in expected.items()
    )


@pytest.mark.parametrize("edges_per_chunk", [4, 1000])
def test_connected_components_of_chain_star_and_cycle(edges_per_chunk):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *[(99, leaf) for leaf in range(70, 90)],
        (61, 62),
        (62, 63),
        (63, 61),
        (65, 65),
    ]
    expected = component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df("node int, parent int", edges), edges_per_chunk
    )
    assert values(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_shared_token_produces_one_edge_per_node():
    tokens = make_df(
        "node int, token string",
        [(node, "filler") for node in range(50)] + [(60, "own"), (60, "own")],
    )
    assert values(edges_by_shared_token(tokens)) == [(node, 0) for node in range(50)]


def test_pointer_chains_resolve_to_root():
    pointers = make_df("node int, target int", [*pairwise(range(12)), (20, 5)])
    assert values(resolve_pointer_chains(pointers)) == [
        (node, 11, 11 - node) for node in range(11)
    ] + [(20, 11, 7)]


def test_absorption_probabilities_with_cycles_closed_classes_and_dead_ends():
    absorbing = ["won", "lost"]
    counts = Counter(
        {
            ("a", "b"): 1,
            ("a", "won"): 900,
            ("a", "nowhere"): 99,
            ("b", "a"): 1,
            ("b", "lost"): 50,
        }
    )
    counts.update(
        {("b", "trap"): 49, ("trap", "pit"): 1, ("pit", "trap"): 1, ("won", "a"): 5}
    )
    transitions = make_df(
        "state string, next_state string, count long",
        [(*edge, n) for edge, n in counts.items()],
    )
    actual = {
        state: stats
        for state, *stats in absorption_probabilities(transitions, absorbing).collect()
    }
    assert actual == {
        state: pytest.approx(stats)
        for state, stats in random_walk_outcomes(counts, absorbing).items()
    }
    assert actual["trap"] == [1, 0.0, 0.0]


SLOW_CONVERGING_CHAINS = {
    "two states": [("0", "1", 99), ("1", "0", 1), ("0", "won", 1)],
    "hub": [
        *(
            edge
            for n in range(1, 2501)
            for edge in (("0", str(n), 99), (str(n), "0", 1))
        ),
        ("0", "won", 2500),
    ],
    "ring": [*((str(n), str((n + 1) % 30), 99) for n in range(30)), ("0", "won", 1)],
}


@pytest.mark.parametrize("shape", SLOW_CONVERGING_CHAINS)
def test_cycle_with_low_exit_probability_converges_in_few_iterations(
    monkeypatch, shape
):
    iterations, original_step = [], markov._lengthened
    monkeypatch.setattr(
        markov,
        "_lengthened",
        lambda *args: iterations.append(1) or original_step(*args),
    )
    transitions = make_df(
        "state string, next_state string, count long", SLOW_CONVERGING_CHAINS[shape]
    )
    probabilities = values(absorption_probabilities(transitions, ["won"]), "p_won")
    assert probabilities == pytest.approx(
        [1.0] * len({edge[0] for edge in SLOW_CONVERGING_CHAINS[shape]}), abs=1e-9
    )
    # The ring needs about 82,000 transitions to converge, or 17 doublings of the path length.
    assert len(iterations) <= (17 if shape == "ring" else 3)


def test_concurrent_actions_all_finish_before_a_failure_is_raised(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: finished.append(spark.range(3).count())
        )
    assert finished == [3]
