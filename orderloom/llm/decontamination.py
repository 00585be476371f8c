"""Detect and remove benchmark contamination in training documents.

Text is split into words on ASCII punctuation and whitespace, with A-Z lowercased. A window is an n-gram
of `window_words` words from a benchmark item; a shorter item forms a single window, and an item with no
words has none. The windows are broadcast as a hash set, so documents are scanned without a shuffle.
Every hash match is verified word by word to rule out collisions.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_sort,
    array_union,
    arrow_udf,
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from orderloom.llm import ragged
from orderloom.llm.documents import (
    nest_extra_columns,
    broadcast,
    compute_num_groups,
    materialise,
    unnest_extra_columns,
)
from orderloom.llm.texts import NOT_ALPHANUMERIC, Words, iter_batch_slices, hash_windows

WINDOW_WORDS = 10

# Maximum benchmark text size per broadcast. The hash set uses about ten times as much memory.
BROADCAST_BYTES = 8 << 20

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class WindowSet:
    """Distinct benchmark windows of a single length, sorted by hash.

    Window i covers `length` benchmark words starting at `starts[i]` and occurs in the items
    `items[item_offsets[i]:item_offsets[i + 1]]`. `occupied` is a prefilter indexed by the leading hash bits.
    """

    length: int
    hashes: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    item_offsets: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, words: Words, starts: np.ndarray, length: int) -> "WindowSet":
        hashes = hash_windows(words.hashes(), length)[starts]
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        run_starts = np.flatnonzero(
            ragged.is_run_start(
                *(words.codes[starts + offset] for offset in range(length))
            )
        )
        items = np.searchsorted(words.offsets, starts, "right") - 1
        prefix_bits = len(run_starts).bit_length() + 4
        occupied = np.zeros(1 << prefix_bits, bool)
        occupied[hashes >> (64 - prefix_bits)] = True
        return cls(
            length,
            hashes[run_starts],
            starts[run_starts],
            items,
            np.append(run_starts, len(items)),
            occupied,
        )

    def candidates(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window index of each hash match, as parallel arrays."""
        hashes = hash_windows(word_hashes, self.length)
        slots = (hashes >> (65 - len(self.occupied).bit_length())).view(np.int64)
        positions = np.flatnonzero(self.occupied[slots])
        lower, upper = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        return np.repeat(positions, upper - lower), ragged.concat_ranges(lower, upper)


class BenchmarkIndex:
    """Index of benchmark windows, built from an Arrow table with `item_id` and `text` columns."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(items["text"], NOT_ALPHANUMERIC)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = words.vocabulary
        self.codes = words.codes
        self.window_sets = [
            WindowSet.of(words, words.window_starts(window_words), window_words)
        ]
        for length in np.intersect1d(words.counts, np.arange(1, window_words)).tolist():
            self.window_sets.append(
                WindowSet.of(words, words.offsets[:-1][words.counts == length], length)
            )

    def scan(self, texts: pa.Array, prior_spans: pa.ListArray) -> pa.StructArray:
        """Return each text's word count, matched item ids, and matched spans merged with `prior_spans`."""
        words = Words.of(texts, NOT_ALPHANUMERIC)
        word_hashes = words.hashes()
        flat_prior = pc.list_flatten(prior_spans)
        prior_text_idx = np.repeat(
            np.arange(len(texts)), pc.list_value_length(prior_spans)
        )
        spans = [
            np.array(
                [prior_text_idx, flat_prior.field("start"), flat_prior.field("end")]
            )
        ]
        item_matches = []
        for windows in self.window_sets:
            text_idx, start, window_idx = self._verified_hits(
                words, word_hashes, windows
            )
            spans.append([text_idx, start, start + windows.length])
            text_idx, window_idx = np.unique([text_idx, window_idx], axis=1)
            lower = windows.item_offsets[window_idx]
            upper = windows.item_offsets[window_idx + 1]
            item_matches.append(
                [
                    np.repeat(text_idx, upper - lower),
                    windows.items[ragged.concat_ranges(lower, upper)],
                ]
            )
        text_idx, item_idx = np.unique(np.hstack(item_matches), axis=1)
        item_ids = ragged.to_arrow(
            self.item_ids.take(item_idx),
            np.searchsorted(text_idx, np.arange(len(texts) + 1)),
        )
        columns = [words.counts, item_ids, _merge_spans(words, *np.hstack(spans))]
        return pa.StructArray.from_arrays(columns, ["n_words", "item_ids", "spans"])

    def _verified_hits(
        self, words: Words, word_hashes: np.ndarray, windows: WindowSet
    ) -> np.ndarray:
        """Return verified matches as a 3 x N array of text index, word offset in that text and window index."""
        positions, window_idx = windows.candidates(word_hashes)
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        is_match = positions + windows.length <= words.offsets[text_idx + 1]
        for offset in range(windows.length):
            actual = words.vocabulary.take(words.codes[positions + offset])
            expected = self.vocabulary.take(
                self.codes[windows.starts[window_idx] + offset]
            )
            is_match &= np.asarray(pc.equal(actual, expected))
        return np.array([text_idx, positions - words.offsets[text_idx], window_idx])[
            :, is_match
        ]


def _merge_spans(
    words: Words, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    # Leave a gap after each text so all spans can be merged in one pass without crossing text boundaries.
    text_bases = words.offsets + np.arange(len(words.offsets))
    starts, ends = ragged.merge_ranges(
        text_bases[text_idx] + starts, text_bases[text_idx] + ends
    )
    offsets = np.searchsorted(starts, text_bases)
    bases = text_bases[ragged.parent_indices(offsets)]
    return ragged.to_arrow(
        pa.StructArray.from_arrays([starts - bases, ends - bases], ["start", "end"]),
        offsets,
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with `benchmark`, which has `item_id` and `text` columns.

    Adds `n_words`, the matched word `spans` (zero-based, end-exclusive), their total length `n_hit`,
    the matched `item_ids` as sorted strings, and `contaminated`. Null or empty texts are never flagged,
    and an empty benchmark flags nothing. Benchmark items are deduplicated. Items with a null id
    contribute spans but are omitted from `item_ids`. Duplicate documents get identical results.

    A benchmark larger than `broadcast_bytes` is split into shards of about that size, with one scan per shard.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).distinct()
    n_shards = compute_num_groups(
        items, octet_length(concat_ws(" ", "item_id", "text")), broadcast_bytes
    )
    df = nest_extra_columns(docs).withColumns(
        {"item_ids": array().cast("array<string>"), "spans": array().cast(_SPANS_TYPE)}
    )
    for shard_id in range(n_shards):
        shard = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        ).dropna(subset="text")
        df = _scan_documents(
            materialise(df) if shard_id else df,
            BenchmarkIndex(shard.toArrow(), window_words),
        )
    return unnest_extra_columns(
        df,
        docs,
        n_words="n_words",
        n_hit=aggregate(
            "spans",
            lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        item_ids=array_sort(array_compact("item_ids")),
        spans="spans",
        contaminated=size("spans") > 0,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    return unnest_extra_columns(
        find_contamination(nest_extra_columns(docs), benchmark, window_words).where(
            ~col("contaminated")
        ),
        docs,
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with each `find_contamination` span removed from the text, from its first word to its last."""
    annotated = find_contamination(nest_extra_columns(docs), benchmark, window_words)
    return unnest_extra_columns(
        annotated.withColumn("text", _remove_spans("text", "spans")), docs
    )


def _scan_documents(df: DataFrame, index: BenchmarkIndex) -> DataFrame:
    load_index = broadcast(df.sparkSession, index)

    def scan_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        local_index = load_index()
        return pa.concat_arrays(
            [
                local_index.scan(texts[chunk], spans[chunk])
                for chunk in iter_batch_slices(texts)
            ]
        )

    # Mark the UDF nondeterministic, or Spark would inline it into every filter on its result and scan twice.
    matches = arrow_udf(scan_batch, _MATCHES_SCHEMA).asNondeterministic()(
        "text", "spans"
    )
    result_columns = [
        "found.n_words",
        "found.spans",
        array_union("item_ids", "found.item_ids").alias("item_ids"),
    ]
    return df.withColumn("found", matches).select(
        "doc_id", "text", "others", *result_columns
    )


def _remove_spans(text_column: str, spans_column: str) -> Column:
    def iter_cleaned_texts(texts: pa.Array, spans: pa.Array) -> Iterator[bytes | None]:
        words = Words.of(texts, NOT_ALPHANUMERIC)
        for text, offset, text_spans in zip(
            texts.cast(pa.binary()).to_pylist(), words.offsets, spans.to_pylist()
        ):
            keep_starts = [
                0,
                *(words.ends[offset + span["end"] - 1] for span in text_spans),
            ]
            keep_ends = [
                *(words.starts[offset + span["start"]] for span in text_spans),
                None,
            ]
            yield text and b"".join(
                text[start:end] for start, end in zip(keep_starts, keep_ends)
            )

    def clean_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for chunk in iter_batch_slices(texts)
                for text in iter_cleaned_texts(texts[chunk], spans[chunk])
            ],
            pa.binary(),
        )

    return arrow_udf(clean_batch, "binary")(text_column, spans_column).cast("string")
