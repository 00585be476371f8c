"""Toxicity scoring with a k-nearest-neighbour classifier over labelled examples.

Neighbours are found by exact TF-IDF cosine similarity in a block-max index of the examples. Each vote
is weighted by squared similarity, and Platt scaling converts the share of toxic votes into a
probability. Scoring is map-only and needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, xxhash64

from orderloom.llm import ragged
from orderloom.llm.block_max import BlockMaxIndex, SparseRows
from orderloom.llm.documents import (
    nest_extra_columns,
    broadcast,
    materialise,
    unnest_extra_columns,
)
from orderloom.llm.terms import TermSpace, select_discriminative_terms
from orderloom.llm.texts import iter_batch_slices

# Limits the size of the model, which is fitted on the driver and broadcast.
MAX_EXAMPLES = 20_000

NUM_NEIGHBOURS = 10
THRESHOLD = 0.5

# Smoothing prior, equivalent to one non-toxic neighbour at similarity 0.5. Limits the influence of distant neighbours.
_PRIOR_VOTE = 0.25

_PREDICTION_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN toxicity classifier. Row i of `index` is the training example `doc_ids[i]` with label `labels[i]`."""

    space: TermSpace
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = -np.inf

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Predict each text's toxicity `score`, with its nearest neighbours as `evidence`."""
        neighbour_idx, similarities = self.index.search(
            self.space.vectors(texts), self.neighbours
        )
        is_match = neighbour_idx >= 0
        fields = [
            self.doc_ids[neighbour_idx[is_match]],
            self.labels[neighbour_idx[is_match]],
            similarities[is_match],
        ]
        evidence = pa.StructArray.from_arrays(fields, ["doc_id", "toxic", "similarity"])
        scores = _sigmoid(
            self.slope * self._toxic_share(neighbour_idx, similarities) + self.intercept
        )
        columns = [
            scores,
            ragged.to_arrow(evidence, ragged.lengths_to_offsets(is_match.sum(axis=1))),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "evidence"])

    def calibrated(self, examples: SparseRows) -> "ToxicityModel":
        """Return a copy with Platt scaling fitted to the leave-one-out votes of the indexed examples."""
        neighbour_idx, similarities = self.index.search(examples, self.neighbours + 1)
        is_excluded = neighbour_idx == np.arange(len(neighbour_idx))[:, None]
        is_excluded[:, -1] |= ~is_excluded.any(axis=1)
        slope, intercept = fit_platt_scaling(
            self._toxic_share(neighbour_idx, similarities * ~is_excluded), self.labels
        )
        return replace(self, slope=slope, intercept=intercept)

    def _toxic_share(
        self, neighbour_idx: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        weights = similarities**2
        labels = np.append(self.labels, 0)
        return (weights * labels[neighbour_idx]).sum(axis=1) / (
            weights.sum(axis=1) + _PRIOR_VOTE
        )


def fit_model(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = NUM_NEIGHBOURS,
    max_examples: int = MAX_EXAMPLES,
    max_terms: int | None = None,
) -> ToxicityModel:
    """Fit a model on a hash-based sample of up to `max_examples` from `labels` (`doc_id`, `toxic`).

    Document frequencies are computed over all of `docs`. Null labels and labels of unknown documents
    are ignored. Duplicate texts are merged into one example, which is toxic if any copy is labelled toxic.
    All discriminative terms are used unless `max_terms` is set. With no toxic examples, every text scores 0.
    """
    texts = nest_extra_columns(docs).select(
        "doc_id", make_valid_utf8("text").alias("text")
    )
    examples = materialise(_sample_examples(texts, labels, max_examples))
    term_space = TermSpace.of(texts, select_discriminative_terms(examples, max_terms))
    table = _vectorise_examples(examples, term_space, max_examples)
    (terms, offsets), (weights, _) = ragged.from_arrow(
        table["terms"]
    ), ragged.from_arrow(table["weights"])
    vectors = SparseRows(terms, weights, offsets)
    is_toxic = table["label"].to_numpy()
    # Non-toxic examples with no discriminative terms tie in similarity to any text, so only the first k can ever vote.
    empty_negatives = np.flatnonzero((np.diff(offsets) == 0) & (is_toxic == 0))[
        :n_neighbours
    ]
    index = BlockMaxIndex(
        term_space.with_rest_alone(vectors, empty_negatives), term_space.n_terms
    )
    model = ToxicityModel(
        term_space, index, table["doc_id"].to_numpy(), is_toxic, n_neighbours
    )
    return model.calibrated(vectors) if model.labels.any() else model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, a toxicity probability that depends only on the text, and the neighbours as `evidence`.

    A text with no discriminative terms, including null or empty text, has no neighbours and gets the
    calibrated baseline score. Similarity ties are broken deterministically, based on the example texts.
    """
    get_model = broadcast(docs.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = get_model()
        return pa.concat_arrays(
            [local_model.verdicts(texts[part]) for part in iter_batch_slices(texts)]
        )

    scored = nest_extra_columns(docs).withColumn(
        "verdict", arrow_udf(predict, _PREDICTION_SCHEMA)(make_valid_utf8("text"))
    )
    return unnest_extra_columns(
        scored, docs, score="verdict.score", evidence="verdict.evidence"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return unnest_extra_columns(
        score_toxicity(nest_extra_columns(docs), model).where(col("score") < threshold),
        docs,
    )


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to smoothed labels by Newton's method (Platt, 1999) and return its slope and intercept."""
    n_positive = labels.sum()
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (len(labels) - n_positive + 2)
    )
    features = np.column_stack([scores, np.ones(len(scores))])
    coefs = np.zeros(2)
    ridge = 1e-3 * np.eye(2)
    for _ in range(50):
        probs = _sigmoid(features @ coefs)
        hessian = features.T @ (features * (probs * (1 - probs))[:, None]) + ridge
        coefs -= np.clip(
            np.linalg.solve(hessian, features.T @ (probs - targets) + ridge @ coefs),
            -2,
            2,
        )
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    typed_labels = labels.select(
        col("doc_id").cast("long"),
        col("toxic").cast("boolean").cast("int").alias("label"),
    )
    doc_labels = (
        typed_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    labelled = texts.join(
        F.broadcast(doc_labels.orderBy(xxhash64("doc_id")).limit(max_examples)),
        "doc_id",
    )
    return labelled.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("label").alias("label")
    )


def _vectorise_examples(
    examples: DataFrame, term_space: TermSpace, max_examples: int
) -> pa.Table:
    """Collect the examples with vectors in place of text, sorted by terms so similar ones share an index block."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_batch_slices(full_batch["text"])
        ):
            vectors = term_space.vectors(batch["text"])
            terms = ragged.to_arrow(vectors.terms, vectors.offsets)
            weights = ragged.to_arrow(vectors.weights, vectors.offsets)
            yield batch.drop_columns("text").append_column(
                "terms", terms
            ).append_column("weights", weights)

    hashed = examples.select(
        "doc_id", "label", xxhash64("text").alias("text_hash"), "text"
    )
    schema = "doc_id long, label int, text_hash long, terms array<long>, weights array<double>"
    # A doc_id may map to several texts, so apply the limit again.
    limited = (
        hashed.mapInArrow(vectorise, schema).orderBy("text_hash").limit(max_examples)
    )
    return limited.orderBy("terms", "text_hash").toArrow()
