"""Feature selection and TF-IDF vectorisation for text classification.

A text's terms are its lowercased words and their prefixes, which act as language-independent stems.
Insults make up a small part of even a toxic text, so with the full vocabulary its nearest neighbours
would merely share its topic. As is standard for k-NN text categorisation (Yang and Pedersen, 1997),
the vocabulary is therefore selected by testing each term's association with the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log

from orderloom.llm import ragged
from orderloom.llm.block_max import SparseRows
from orderloom.llm.documents import materialise
from orderloom.llm.texts import NOT_ALPHANUMERIC, SLICE_BYTES, Words, iter_batch_slices

STEM_LETTERS = range(3, 9)

# A term is discriminative if its per-word rate in positive examples is at least MIN_RATE_RATIO times
# its rate in negative examples, and a G-test finds the difference significant at about p = 0.0001.
MIN_G_STATISTIC = 15.1
MIN_RATE_RATIO = 5

# Sentinel term for the total word count. Words are never empty, so it cannot collide with a real term.
_ANY_WORD = ""

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class TermSpace:
    """A vocabulary with each term's corpus-wide inverse document frequency (IDF)."""

    vocabulary: pa.StringArray
    idf: np.ndarray

    @classmethod
    def of(cls, corpus: DataFrame, vocabulary: pa.StringArray) -> "TermSpace":
        """Fit IDF weights on the whole corpus. Each task emits one partial count per term."""

        def count_doc_frequencies(batches: Batches) -> Batches:
            # The extra last element holds the total document count.
            totals = np.zeros(len(vocabulary) + 1, np.int64)
            for texts in (
                batch["text"][part]
                for batch in batches
                for part in iter_batch_slices(batch["text"])
            ):
                totals += np.bincount(
                    count_terms(_words(texts), vocabulary).terms, minlength=len(totals)
                )
                totals[-1] += len(texts)
            yield pa.record_batch({"term": np.arange(len(totals)), "docs": totals})

        counts = (
            corpus.select("text")
            .mapInArrow(count_doc_frequencies, "term long, docs long")
            .groupBy("term")
            .sum("docs")
            .toArrow()
        )
        doc_frequencies = np.zeros(len(vocabulary) + 1)
        doc_frequencies[counts[0].to_numpy()] = counts[1].to_numpy()
        return cls(
            vocabulary,
            np.log((doc_frequencies[-1] + 1) / (doc_frequencies[:-1] + 1)) + 1,
        )

    @property
    def n_terms(self) -> int:
        """The vocabulary size plus one trailing residual term, which represents the rest of a text."""
        return len(self.vocabulary) + 1

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalised TF-IDF vectors. A text with no vocabulary terms gets an empty row.

        Cosine similarity cannot distinguish one incidental occurrence from many, so a residual term represents
        the rest of the text, weighted as if all its words were distinct. A longer text then needs more
        discriminative terms to reach the same similarity.
        """
        words = _words(texts)
        counts = count_terms(words, self.vocabulary)
        nonempty_rows = np.flatnonzero(np.diff(counts.offsets))
        tfidf = replace(counts, weights=counts.weights * self.idf[counts.terms])
        rows = self._with_rest(
            tfidf, nonempty_rows, np.sqrt(words.counts[nonempty_rows])
        )
        text_idx = ragged.parent_indices(rows.offsets)
        return replace(
            rows,
            weights=rows.weights
            / np.sqrt(np.bincount(text_idx, rows.weights**2))[text_idx],
        )

    def with_rest_alone(
        self, vectors: SparseRows, empty_rows: np.ndarray
    ) -> SparseRows:
        """Fill `empty_rows` with the residual term's unit vector so that a search can return them."""
        return self._with_rest(vectors, empty_rows, np.ones(len(empty_rows)))

    def _with_rest(
        self, vectors: SparseRows, row_idx: np.ndarray, weights: np.ndarray
    ) -> SparseRows:
        ends = vectors.offsets[row_idx + 1]
        lengths = np.diff(vectors.offsets)
        lengths[row_idx] += 1
        term_ids = np.insert(vectors.terms, ends, self.n_terms - 1)
        return SparseRows(
            term_ids,
            np.insert(vectors.weights, ends, weights),
            ragged.lengths_to_offsets(lengths),
        )


def count_terms(words: Words, vocabulary: pa.StringArray) -> SparseRows:
    """Count the occurrences of each vocabulary term in each text."""
    width = len(vocabulary) + 1
    flat_idx = []
    for forms in _expand_word_forms(words):
        term_ids = np.asarray(pc.index_in(forms, vocabulary).fill_null(-1))[words.codes]
        match_idx = np.flatnonzero(term_ids >= 0)
        flat_idx.append(
            (np.searchsorted(words.offsets, match_idx, "right") - 1) * width
            + term_ids[match_idx]
        )
    flat_idx, counts = np.unique(np.concatenate(flat_idx), return_counts=True)
    return SparseRows(
        flat_idx % width,
        counts,
        np.searchsorted(flat_idx, np.arange(len(words.offsets)) * width),
    )


def select_discriminative_terms(
    examples: DataFrame, max_terms: int | None = None
) -> pa.StringArray:
    """Return the terms in `text` associated with `label` 1, optionally limited to the first `max_terms`.

    Examples in a common language mask the insults of a rare one, so a second pass repeats the test without
    the positive examples that contain a first-pass term. Each pass lists its most significant terms first.
    """
    usage = materialise(_compute_term_usage(examples))
    first_pass_terms = _select_overrepresented_terms(usage)
    remaining_usage = _compute_term_usage(
        examples.where(col("label") == 1), explained_by=first_pass_terms
    )
    usage = materialise(
        remaining_usage.drop("zeros").join(usage.select("term", "zeros"), "term")
    )
    return pa.concat_arrays([first_pass_terms, _select_overrepresented_terms(usage)])[
        :max_terms
    ]


def _compute_term_usage(
    examples: DataFrame, explained_by: pa.StringArray | None = None
) -> DataFrame:
    """Sum the frequency of each `term` over positive (`ones`) and negative (`zeros`) examples.

    Only terms found in at least two positive examples are returned. Words are bursty, so n occurrences in
    one text count as 1 + ln n (sublinear TF). Texts containing a term in `explained_by` are excluded.
    """

    def compute_partial_counts(batches: Batches) -> Batches:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_batch_slices(full_batch["text"], 4 * SLICE_BYTES)
        ):
            if explained_by is not None:
                batch = batch.filter(
                    np.diff(count_terms(_words(batch["text"]), explained_by).offsets)
                    == 0
                )
            words = _words(batch["text"])
            labels = np.asarray(batch["label"])
            yield _aggregate_by_label(
                pa.array([_ANY_WORD]), np.zeros_like(labels), labels, words.counts
            )
            for forms in map(pc.dictionary_encode, _expand_word_forms(words)):
                width = len(forms.dictionary) + 1
                word_term_ids = np.asarray(forms.indices.fill_null(-1))[words.codes]
                flat_idx, counts = np.unique(
                    (ragged.parent_indices(words.offsets) * width + word_term_ids)[
                        word_term_ids >= 0
                    ],
                    return_counts=True,
                )
                text_idx, term_ids = np.divmod(flat_idx, width)
                # These float32 values sum exactly in float64, so the totals do not depend on summation order.
                yield _aggregate_by_label(
                    forms.dictionary,
                    term_ids,
                    labels[text_idx],
                    (1 + np.log(counts)).astype(np.float32),
                )

    partial_counts = examples.select("text", "label").mapInArrow(
        compute_partial_counts, "term string, ones double, zeros double, holders long"
    )
    totals = partial_counts.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("ones", "zeros", "holders")]
    )
    return totals.where(col("holders") > 1).drop("holders")


def _aggregate_by_label(
    terms: pa.StringArray, term_ids: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    neg_counts, pos_counts = (
        np.bincount(labels * len(terms) + term_ids, weights, 2 * len(terms))
        .astype(float)
        .reshape(2, len(terms))
    )
    pos_doc_counts = np.bincount(term_ids[labels == 1], minlength=len(terms))
    return pa.record_batch(
        {
            "term": terms,
            "ones": pos_counts,
            "zeros": neg_counts,
            "holders": pos_doc_counts,
        }
    )


def _select_overrepresented_terms(usage: DataFrame) -> pa.StringArray:
    pos_total, neg_total = usage.where(col("term") == _ANY_WORD).select(
        "ones", "zeros"
    ).first() or (0, 0)
    if not (pos_total and neg_total):
        return pa.array([], pa.string())
    pos_count = col("ones")
    neg_count = col("zeros")
    gain = (
        _entropy(lit(pos_total), lit(neg_total))
        - _entropy(pos_count, neg_count)
        - _entropy(pos_total - pos_count, neg_total - neg_count)
    )
    selected = usage.where(
        (2 * gain >= MIN_G_STATISTIC)
        & (pos_count * neg_total >= MIN_RATE_RATIO * neg_count * pos_total)
    )
    return selected.orderBy(gain.desc(), "term").toArrow()["term"].combine_chunks()


def _words(texts: pa.Array) -> Words:
    return Words.of(texts, NOT_ALPHANUMERIC)


def _expand_word_forms(words: Words) -> list[pa.StringArray]:
    """Return each distinct word in full and as prefix stems such as `idio*`, with null where it is too short."""
    lowercased = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(lowercased, 0, size), "*", ""
        )
        for size in STEM_LETTERS
    ]
    lengths = pc.utf8_length(lowercased)
    return [
        lowercased,
        *(
            pc.if_else(pc.greater_equal(lengths, size), stem, None)
            for size, stem in zip(STEM_LETTERS, stems)
        ),
    ]


def _entropy(pos_count: Column, neg_count: Column) -> Column:
    """Return the binary label entropy multiplied by the total count, in nats."""

    def xlogx(count: Column) -> Column:
        return count * log(greatest(count, lit(1)))

    return xlogx(pos_count + neg_count) - xlogx(pos_count) - xlogx(neg_count)
