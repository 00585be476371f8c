import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import pytest
from pyspark.sql.functions import count_distinct

from orderloom.llm.jaccard_join import JaccardJoin
from orderloom.llm.tiles import TILE_ROWS
from tests.comparing import assert_same_rows, values
from tests.llm.corpus import documents, edge_case_rows, random_text, spaced_words


def shingles(text, length):
    words = spaced_words(text)
    return frozenset(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    )


def similar_pairs(shingle_sets, percent):
    for left, right in combinations(shingle_sets, 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            yield left, right, overlap / (len(left) + len(right) - overlap)


def least(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


def mutate_text(rng, text, vocabulary_size):
    words = text.split()
    position = rng.randrange(len(words))
    words[position : position + rng.randrange(3)] = random_text(
        rng, 1, vocabulary_size
    ).split()
    return " ".join(words)


@pytest.mark.parametrize(
    ("length", "percent", "vocabulary", "tile_rows"),
    [(5, 80, 5000, TILE_ROWS), (1, 60, 12, 5)],
)
def test_matches_all_pairs_comparison(
    spark, no_broadcasts, length, percent, vocabulary, tile_rows
):
    rng = random.Random(percent)
    texts = [
        random_text(rng, rng.choice([1, 4, 9, 45, 70, 120, 150, 200]), vocabulary)
        for _ in range(25)
    ]
    for _ in range(200):
        texts.append(
            rng.choice(texts)
            if rng.random() < 0.1
            else mutate_text(rng, rng.choice(texts), vocabulary)
        )
    rows = [
        *zip(rng.sample(range(1000), 170), rng.sample(texts, 170)),
        *edge_case_rows(rng),
        (None, texts[-1]),
    ]
    shingle_sets = [shingles(text, length) for _, text in rows]
    expected_pairs = list(similar_pairs(set(shingle_sets), percent))
    components = {shingle_set: {shingle_set} for shingle_set in shingle_sets}
    for left, right, _ in expected_pairs:
        components.update(
            dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
        )

    def min_doc_id(target_sets):
        return least(
            doc_id
            for (doc_id, _), shingle_set in zip(rows, shingle_sets)
            if shingle_set in target_sets
        )

    join = replace(
        JaccardJoin.of(documents(spark, rows), length, percent, chunk_bytes=100_000),
        tile_rows=tile_rows,
    )
    assert Counter(
        values(join.components(), "doc_id", "n_shingles", "component_id")
    ) == Counter(
        (doc_id, len(s), min_doc_id(components[s]) if s else doc_id)
        for (doc_id, _), s in zip(rows, shingle_sets)
    )
    assert Counter(values(join.classes(), "doc_id", "class_id")) == Counter(
        (doc_id, min_doc_id({s}) if s else doc_id)
        for (doc_id, _), s in zip(rows, shingle_sets)
    )
    id_pairs = [
        sorted([min_doc_id({left}), min_doc_id({right})], key=lambda x: (x is None, x))
        for left, right, _ in expected_pairs
    ]
    assert_same_rows(
        values(join.pairs()),
        [
            (*ids, similarity)
            for ids, (_, _, similarity) in zip(id_pairs, expected_pairs)
        ],
    )
    class_sizes = Counter(shingles(text, length) for _, text in set(rows))
    match_counts = class_sizes.copy()
    for left, right, _ in expected_pairs:
        match_counts.update({left: class_sizes[right], right: class_sizes[left]})
    assert Counter(values(join.link_counts(), "doc_id", "n_links")) == Counter(
        (doc_id, match_counts[s] - 1 if s else 0)
        for (doc_id, _), s in zip(rows, shingle_sets)
    )
    assert (
        len(expected_pairs) > 50
        and join.sets.select(count_distinct("matches")).first()[0] > 1
    )


def test_threshold_is_inclusive_and_deduplication_is_transitive(spark):
    def make_text(start, end):
        return " ".join(f"w{i}" for i in range(start, end))

    # Pairs (1, 2) and (2, 3) share 8 of 10 shingles and match. Document 4 shares only 7 of 9 with document 1.
    rows = [
        (1, make_text(0, 13)),
        (2, make_text(1, 14)),
        (3, make_text(2, 15).upper()),
        (4, make_text(0, 11)),
        (4, make_text(0, 11)),
    ]
    rows += [(5, "two words"), (6, "Two\twords "), (7, ""), (7, ""), (8, None)]
    assert values(JaccardJoin.of(documents(spark, rows)).deduplicated(), "doc_id") == [
        1,
        4,
        5,
        7,
        7,
        8,
    ]


@pytest.fixture
def prefix_matches(monkeypatch):
    """Record the output row count of each join between different groups."""
    counts = []
    matches_between = JaccardJoin._matches_between

    def spy_matches_between(join, grouped_df):
        matches_df = matches_between(join, grouped_df)
        counts.append(matches_df.count())
        return matches_df

    monkeypatch.setattr(JaccardJoin, "_matches_between", spy_matches_between)
    return counts


def test_near_duplicates_of_one_text_skip_pairwise_comparison(spark, prefix_matches):
    rng = random.Random(4)
    original = random_text(rng, 100)
    rows = [(doc_id, mutate_text(rng, original, 10**9)) for doc_id in range(3000)] + [
        (3000, original)
    ]
    assert set(
        values(JaccardJoin.of(documents(spark, rows)).components(), "component_id")
    ) == {0}
    assert prefix_matches == [0]


def test_texts_just_below_threshold_produce_few_candidate_pairs(spark, prefix_matches):
    # Each text replaces a different six of the 100 words, so every pair has Jaccard similarity 88/112.
    rows = [
        (
            doc_id,
            " ".join(f"{'own' if n // 6 == doc_id else 'w'}{n}" for n in range(100)),
        )
        for doc_id in range(16)
    ]
    join = JaccardJoin.of(documents(spark, rows), shingle_words=1)
    assert values(join.components(), "component_id") == list(range(16))
    assert prefix_matches[0] < 16 * 15 // 2
