import random

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.max_score import ShardIndex, quantise_embeddings, search_top_k
from orderloom.sources.literals import literal_dataframe
from tests.comparing import values

VECTORS = "id long, terms array<long>, weights array<long>"


def random_vectors(rng, count, n_terms, terms_per_vector, max_weight):
    term_lists = [
        rng.sample(range(n_terms), terms_per_vector or rng.randrange(8))
        for _ in range(count)
    ]
    return [
        (vec_id, terms, [rng.randint(-max_weight, max_weight) for _ in terms])
        for vec_id, terms in enumerate(term_lists)
    ]


def brute_force(query, candidates, k, skip_own_id):
    query_id = query[0]
    query_weights = dict(zip(*query[1:]))
    scored = [
        (
            -sum(
                query_weights.get(term, 0) * weight
                for term, weight in zip(terms, weights)
            ),
            vec_id,
        )
        for vec_id, terms, weights in candidates
        if not (skip_own_id and vec_id == query_id)
    ]
    return [
        (query_id, rank, vec_id, -neg_score)
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
    ]


def build_index(vectors):
    return ShardIndex(pa.table(list(zip(*vectors)), ["id", "terms", "weights"]))


@pytest.mark.parametrize(
    ("n_terms", "size", "spread"),
    [(16, 16, 100), (16, 16, 1), (40, None, 9), (500, None, 9)],
)
def test_shard_search_matches_brute_force(n_terms, size, spread):
    vectors = random_vectors(random.Random(n_terms), 300, n_terms, size, spread)
    index = build_index(vectors)
    for query in vectors[:60]:
        actual = index.search(
            np.array(query[1], int), np.array(query[2], int), 5, query[0]
        )
        assert actual.T.tolist() == [
            list(hit[2:]) for hit in brute_force(query, vectors, 5, True)
        ]


def test_non_essential_term_is_probed_for_few_rows_without_full_scan(monkeypatch):
    vectors = [
        (vec_id, [0, 1], [100 + vec_id, 1]) if vec_id < 10 else (vec_id, [1], [2])
        for vec_id in range(1000)
    ]
    index, probe_calls = build_index(vectors), []
    probe = index._probe
    monkeypatch.setattr(
        index,
        "_probe",
        lambda term, rows: probe_calls.append((term, len(rows))) or probe(term, rows),
    )
    assert index.search(np.array([0, 1]), np.array([1, 1]), 2, None).tolist() == [
        [9, 8],
        [110, 109],
    ]
    assert probe_calls == [(1, 3)]


@pytest.mark.parametrize(
    ("skip_own_id", "shard_postings"), [(True, 10**6), (False, 90)]
)
def test_merging_shards_and_blocks_returns_exact_top_k(
    spark, skip_own_id, shard_postings
):
    vectors = random_vectors(random.Random(1), 120, 12, None, 3)
    candidates = vectors + vectors[:9]
    queries = vectors[::4]
    null_rows = [(None, [1], [9]), (500, None, None)]
    input_dfs = [
        literal_dataframe(spark, rows + null_rows, VECTORS)
        for rows in (queries + queries[:2], candidates)
    ]
    assert values(
        search_top_k(*input_dfs, 5, skip_own_id, shard_postings, block_postings=100)
    ) == [
        hit
        for query in queries
        for hit in brute_force(query, candidates, 5, skip_own_id)
    ]


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    vectors_df = literal_dataframe(spark, [(1, [0], [2]), (2, [0], [-3])], VECTORS)
    empty_df = literal_dataframe(spark, [], VECTORS)
    assert values(
        search_top_k(vectors_df, vectors_df, 5, skip_own_id=True, shard_postings=1)
    ) == [(1, 1, 2, -6), (2, 1, 1, -6)]
    assert (
        search_top_k(vectors_df, empty_df, 5).isEmpty()
        and search_top_k(empty_df, vectors_df, 5).isEmpty()
    )


def test_quantisation_rounds_down_and_drops_invalid_embeddings(spark):
    invalid_vectors = [None, [0.5, None], [float("nan")], [float("-inf")], [3e38]]
    rows = [
        (0, [0.5, -0.001, 0.999], "x"),
        (1, [], "x"),
        (None, [0.5], "x"),
        *((2, vector, "x") for vector in invalid_vectors),
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, weights string"
    )
    assert values(quantise_embeddings(embeddings_df)) == [
        (0, [0, 1, 2], [128, -1, 255]),
        (1, [], []),
    ]
