import math
import pickle
import random
from collections import Counter

import numpy as np
import pytest

from orderloom.llm import ragged
from orderloom.llm.block_max import BlockMaxIndex, SparseRows
from orderloom.llm.queries import read_table, toxicity_scores
from orderloom.llm.terms import select_discriminative_terms
from orderloom.llm.toxicity import (
    drop_toxic,
    fit_model,
    fit_platt_scaling,
    score_toxicity,
)
from orderloom.sources.literals import literal_dataframe
from tests.comparing import values
from tests.llm.corpus import documents, edge_case_rows, random_text

# Synthetic placeholders for toxic terms.
INSULTS = ["zog", "vex", "nub", "gak"]


def labels(spark, rows):
    return literal_dataframe(spark, rows, "doc_id long, toxic int")


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms,
        matrix[rows, terms],
        ragged.lengths_to_offsets(np.count_nonzero(matrix, axis=1)),
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    rows = [
        (
            doc_id,
            " ".join(
                [random_text(rng, 40), *rng.choices(INSULTS, k=4 * (doc_id % 5 == 0))]
            ),
        )
        for doc_id in range(400)
    ]
    return rows + edge_case_rows(rng)


@pytest.fixture(scope="module")
def model(spark, corpus):
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (777, 1),
        (9001, 0),
    ]
    return fit_model(documents(spark, corpus), labels(spark, label_rows))


@pytest.mark.parametrize("block_rows", [1, 7, 64])
def test_index_matches_brute_force_including_ties(block_rows):
    rng = np.random.default_rng(block_rows)
    candidates, queries = (
        rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.06) / 4
        for count in (200, 300)
    )
    rows, dot_products = BlockMaxIndex(
        to_sparse_rows(candidates), 30, block_rows
    ).search(to_sparse_rows(queries), 12)
    top_indices = np.argsort(-queries @ candidates.T, kind="stable")[:, :12]
    expected = np.take_along_axis(queries @ candidates.T, top_indices, 1)
    assert (dot_products == expected).all() and (
        rows == np.where(expected > 0, top_indices, -1)
    ).all()


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.arange(1.0, 101.0)[:, None]), 1, block_rows=10
    )
    scanned_blocks = []
    block_products = index._block_products
    monkeypatch.setattr(
        index,
        "_block_products",
        lambda rows, blocks: scanned_blocks.extend(blocks)
        or block_products(rows, blocks),
    )
    assert index.search(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [
        [99, 98, 97]
    ]
    assert scanned_blocks == [9]


def test_index_size_scales_with_postings_not_terms_times_blocks():
    rows = SparseRows(np.arange(20_000), np.ones(20_000), np.arange(20_001))
    index = BlockMaxIndex(rows, 20_000)
    assert index.search(rows.take(np.array([19_999])), 2)[0].tolist() == [[19_999, -1]]
    assert len(pickle.dumps(index)) // len(rows) < 100


def test_evidence_lists_nearest_neighbours_by_tf_idf_cosine(spark, corpus, model):
    assert sorted(model.space.vocabulary.to_pylist()) == sorted(
        word + suffix for word in INSULTS for suffix in ("", "*")
    )
    term_counts = [
        Counter(word for word in (text or "").split() if word in INSULTS)
        for _, text in corpus
    ]
    idf = {
        word: math.log((len(corpus) + 1) / (sum(word in tf for tf in term_counts) + 1))
        + 1
        for word in INSULTS
    }
    length_weights = [math.sqrt(len((text or "").split())) for _, text in corpus]
    vectors = np.array(
        [
            [tf[word] * idf[word] for word in INSULTS] * 2 + [weight]
            for tf, weight in zip(term_counts, length_weights)
        ]
    )
    unit_vectors = vectors[:400:5] / np.linalg.norm(vectors[:400:5], axis=1)[:, None]
    for row in score_toxicity(documents(spark, corpus[300:400:5]), model).collect():
        cosines = unit_vectors[:60] @ unit_vectors[row.doc_id // 5]
        similarities = [neighbour.similarity for neighbour in row.evidence]
        assert similarities == pytest.approx(sorted(cosines)[:-11:-1])
        assert similarities == pytest.approx(
            [cosines[neighbour.doc_id // 5] for neighbour in row.evidence]
        )


def test_drops_only_toxic_documents(spark, corpus, model):
    clean_rows = [
        (doc_id, text)
        for doc_id, text in corpus
        if not set((text or "").split()) & set(INSULTS)
    ]
    assert Counter(values(drop_toxic(documents(spark, corpus), model))) == Counter(
        clean_rows
    )


def test_toxic_terms_have_less_weight_in_longer_documents(spark, model):
    rng = random.Random(1)
    rows = [
        (n_words, f"{random_text(rng, n_words)} zog vex nub")
        for n_words in (40, 40_000)
    ]
    assert values(drop_toxic(documents(spark, rows), model), "doc_id") == [40_000]


def test_selects_terms_from_both_rare_and_common_languages(spark):
    # 'qy' is an insult in 8 of 208 toxic texts. It also appears in a few clean texts, but only once in each.
    filler = " ".join(["la"] * 30)
    rows = (
        [(f"{filler} zo", 1)] * 200
        + [(f"{filler} qy qy", 1)] * 8
        + [(f"{filler} qy", 0)] * 8
        + [(filler, 0)] * 400
    )
    examples_df = literal_dataframe(spark, rows, "text string, label int")
    assert select_discriminative_terms(examples_df, 10).to_pylist() == ["zo", "qy"]
    assert select_discriminative_terms(examples_df, 1).to_pylist() == ["zo"]


def test_large_vocabulary_retains_every_toxic_term(spark):
    # 200 synthetic insults yield 1,400 terms including stems. Only the second selection test finds the rare 'qy'.
    insults = [f"{i:03d}zogvex" for i in range(200)]
    filler = " ".join(["la"] * 30)
    examples = [(f"{word} {word} {word}", 1) for word in insults] * 5
    examples += [("qy qy", 1)] * 8 + [("qy", 0)] * 8 + [("", 0)] * 2000
    docs_df = documents(
        spark,
        [
            (doc_id, f"{filler} {words}" + "." * doc_id)
            for doc_id, (words, _) in enumerate(examples)
        ],
    )
    model = fit_model(
        docs_df,
        labels(spark, [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]),
    )
    unseen_rows = [
        (doc_id, f"{filler} {word} {word} {word}")
        for doc_id, word in enumerate(["la", *insults, "qy"])
    ]
    assert values(drop_toxic(documents(spark, unseen_rows), model), "doc_id") == [0]
    assert (
        len(model.space.vocabulary) == 1401
        and model.space.vocabulary[-1].as_py() == "qy"
    )


def test_single_document_does_not_make_a_term_discriminative(spark):
    rows = [
        ("zog " * 500, 1),
        ("la la", 1),
        (None, 1),
        ("", 0),
        *[("la " * 500, 0)] * 100,
    ]
    assert (
        select_discriminative_terms(
            literal_dataframe(spark, rows, "text string, label int"), 10
        ).to_pylist()
        == []
    )


def test_training_sample_is_capped_at_max_examples(spark, corpus):
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)])
    assert (
        len(fit_model(documents(spark, corpus), labels_df, max_examples=150).labels)
        == 150
    )


def test_scores_are_zero_without_toxic_examples(spark, corpus):
    docs_df = documents(spark, corpus[:10])
    for label_rows in ([], [(1, 0)]):
        assert set(
            values(
                score_toxicity(docs_df, fit_model(docs_df, labels(spark, label_rows))),
                "score",
            )
        ) == {0.0}


def test_platt_scaling_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    raw_scores = rng.random(20_000)
    outcomes = rng.random(20_000) < 1 / (1 + np.exp(3 - 5 * raw_scores))
    assert fit_platt_scaling(raw_scores, outcomes) == pytest.approx((5, -3), abs=0.15)


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_shop):
    scored = (
        toxicity_scores(spark, large_shop)
        .join(read_table(spark, large_shop, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored[scored.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.02)
    assert not {
        neighbour["doc_id"] for evidence in scored.evidence for neighbour in evidence
    } & set(held_out.doc_id)
