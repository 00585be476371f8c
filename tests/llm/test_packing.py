import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from orderloom.llm.packing import (
    SEQUENCE_COSTS,
    pack_best_fit,
    fill_sequences,
    pack_sequences,
    encode_token_ids,
)
from orderloom.llm.queries import packed_sequences
from tests.comparing import values
from tests.llm.corpus import documents, edge_case_rows, random_text, spaced_words

COSTS = {8: 10.0, 16: 17.0, 32: 40.0}


def test_best_fit_opens_cheapest_bin_fills_tightest_and_shrinks_capacity():
    # 20 needs the largest bin. Each 9 goes where it leaves the least free space, and the 6 is cheapest in a bin of 8.
    bins, capacities, offsets = pack_best_fit([20, 13, 9, 9, 7, 6, 3, 3], COSTS)
    assert bins.tolist() == [0, 1, 0, 2, 2, 3, 0, 1]
    assert capacities.tolist() == [32, 16, 32, 16, 16, 8, 32, 16]
    assert offsets.tolist() == [0, 0, 20, 0, 9, 0, 29, 13]


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_matches_brute_force(seed):
    sizes = sorted(random.Random(seed).choices(range(1, 33), k=200), reverse=True)
    bins, capacities, offsets = pack_best_fit(sizes, COSTS)
    free_space = []
    for i, (size, bin_id) in enumerate(zip(sizes, bins)):
        if candidates := [space for space in free_space if space >= size]:
            assert free_space[bin_id] == min(candidates)
        else:
            unit_costs = {
                length: cost / min(length, sum(sizes[i:]))
                for length, cost in COSTS.items()
                if length >= size
            }
            free_space.append(min(unit_costs, key=unit_costs.get))
        free_space[bin_id] -= size
    for bin_id, capacity in zip(bins, capacities):
        assert capacity == min(
            length
            for length in COSTS
            if length >= max((offsets + sizes)[bins == bin_id])
        )


@pytest.mark.parametrize("pieces_per_group", [100_000, 300])
def test_packs_every_token_once_without_overlap(spark, pieces_per_group):
    rng = random.Random(3)
    rows = [
        (doc_id, random_text(rng, rng.choice([1, 5, 11, 32, 33, 64])))
        for doc_id in range(200)
    ] + edge_case_rows(rng)
    pieces = pack_sequences(
        documents(spark, rows), COSTS, pieces_per_group=pieces_per_group
    ).collect()
    token_counts = [(doc_id, len(spaced_words(text))) for doc_id, text in rows]
    assert Counter(tuple(piece)[:4] for piece in pieces) == Counter(
        (doc_id, start // 32, start, min(size - start, 32))
        for doc_id, size in token_counts
        for start in range(0, size or 1, 32)
    )
    end_offsets = defaultdict(int)
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens), key=lambda piece: piece.offset
    ):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.n_tokens
        assert end_offsets[piece.sequence_id] <= piece.sequence_length in COSTS
    assert {piece.sequence_id for piece in pieces if not piece.n_tokens} == {None}
    repacked_df = pack_sequences(
        documents(spark, rows[::-1], tasks=1), COSTS, pieces_per_group=pieces_per_group
    )
    assert Counter(repacked_df.collect()) == Counter(pieces)


def test_sequences_are_filled_with_the_tokens_of_their_pieces(spark):
    docs_df = documents(
        spark,
        [(1, "a b c d e"), (None, "x y"), (None, "x y"), (None, "p q r"), (2, None)],
    )
    sequences_df = fill_sequences(
        docs_df, pack_sequences(docs_df, {2: 3.0, 4: 4.0}), longest=4
    )
    assert values(sequences_df) == [
        (0, 4, ["a", "b", "c", "d"], [1], [0]),
        (1, 4, ["p", "q", "r", "e"], [None, 1], [0, 3]),
        (2, 4, ["x", "y", "x", "y"], [None, None], [0, 2]),
    ]


def test_sample_corpus_padding_is_under_one_percent(spark, large_shop):
    pieces = packed_sequences(spark, large_shop).where("n_tokens > 0").collect()
    lengths = {piece.sequence_id: piece.sequence_length for piece in pieces}
    assert set(lengths.values()) <= set(SEQUENCE_COSTS)
    assert sum(piece.n_tokens for piece in pieces) > 0.99 * sum(lengths.values())


@pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs a folder of tokenizer files"
)
def test_supports_token_counts_from_tokenizer(spark):
    token_ids = encode_token_ids(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    pieces_df = pack_sequences(
        documents(spark, [(1, "Hello, world!"), (2, None)]), COSTS, token_ids
    )
    assert values(pieces_df, "doc_id", "n_tokens") == [(1, 4), (2, 0)]
