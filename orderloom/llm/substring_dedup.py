"""Exact substring deduplication: remove every long byte sequence that occurs more than once in a corpus.

A window is the `min_bytes` bytes starting at a given position. Suffixes are radix sorted to that depth,
and those left in groups of two or more are exactly the duplicate windows.

Shuffling every suffix would move many times the corpus size, so the first radix digit of a window is
its anchor (minimizer): the minimum hash of its short substrings. Equal windows have equal anchors, and
adjacent windows usually share one, so they are shuffled together as a single text segment. A window
whose anchor occurs only once is unique and is never shuffled. Hashes are only used for partitioning;
duplicates are confirmed by comparing bytes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from orderloom.functions.numbers import coalesce_zero
from orderloom.llm import ragged
from orderloom.llm.documents import (
    ROW_KEY_TYPE,
    nest_extra_columns,
    compute_num_groups,
    row_key,
    materialise,
    unnest_extra_columns,
)
from orderloom.llm.suffixes import sort_suffixes
from orderloom.llm.texts import HASH_MULTIPLIER, iter_batch_slices, get_text_bytes
from orderloom.operators.joins import lookup_join

MIN_BYTES = 200

# Average number of suffixes per sort. Each takes about 150 bytes of memory.
WINDOWS_PER_SORT = 500_000

# Maximum windows per segment. Text that repeats a short pattern never changes anchor, so it needs a cap.
_LONGEST_SEGMENT = 4096

# Computing anchors takes 20 passes over 8 bytes per position, which is fastest when the slice fits in CPU cache.
_ANCHOR_SLICE_BYTES = 64 << 10

Batches = Iterator[pa.RecordBatch]


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    windows_per_sort: int = WINDOWS_PER_SORT,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of `min_bytes` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones within a text. Matches never cross text
    boundaries. Adds `n_bytes`, the removed `spans` (zero-based, end-exclusive), `n_removed`, and the
    remaining bytes as `kept`. A span may split a multi-byte character, so `text` is left unchanged.
    Null text is treated as empty, and text shorter than a window is unaffected. Duplicate rows count
    as repeats, so every copy has all its bytes removed.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string must have at least one byte")
    keyed_docs = nest_extra_columns(docs).select("*", row_key())
    candidates = _find_candidate_segments(
        keyed_docs.select("row_key", "text"), min_bytes, windows_per_sort
    )
    n_buckets = compute_num_groups(candidates, col("n_windows"), windows_per_sort)
    candidate_docs = keyed_docs.select("row_key", "text").join(candidates, "row_key")
    unique_windows = _find_unique_windows(
        _deduplicate_segments(candidate_docs, min_bytes), min_bytes, n_buckets
    )
    unique_by_row = unique_windows.groupBy("row_key").agg(
        collect_list(struct("start", "end")).alias("cleared")
    )
    window_ranges = materialise(candidates.join(unique_by_row, "row_key", "left"))
    deduplicated = keyed_docs.join(window_ranges, "row_key", "left").withColumn(
        "cut", _remove_duplicate_spans(min_bytes)
    )
    n_bytes = coalesce_zero(octet_length("text")).cast("long")
    n_removed = n_bytes - octet_length("cut.kept")
    return unnest_extra_columns(
        deduplicated,
        docs,
        n_bytes=n_bytes,
        n_removed=n_removed,
        spans="cut.spans",
        kept="cut.kept",
    )


def find_segments(texts: pa.Array, min_bytes: int) -> dict[str, np.ndarray]:
    """Split each text into segments of consecutive windows that share an anchor.

    Returns each segment's `text` index, the `start` and `end` of its window positions, its `anchor`, and
    the anchor's occurrence count as `sightings`. If that count is 1, the segment's windows are all distinct.
    """
    data, offsets = get_text_bytes(texts)
    width = 1 << (max(min_bytes // 3, 1).bit_length() - 1)
    hashes = _hash_substrings(data, width)
    anchors = hashes
    span = 1
    full_span = min_bytes - width + 1
    while span < full_span:
        step = min(span, full_span - span)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        span = span + step

    window_ends = offsets[1:] - min_bytes + 1
    run_starts = np.flatnonzero(ragged.is_run_start(anchors))
    run_lengths = np.diff(run_starts, append=len(anchors))
    long_runs = np.flatnonzero(run_lengths > _LONGEST_SEGMENT)
    long_run_splits = [
        run_starts[run] + np.arange(0, run_lengths[run], _LONGEST_SEGMENT)
        for run in long_runs
    ]
    boundaries = np.sort(
        np.concatenate(
            [
                run_starts,
                offsets,
                np.maximum(window_ends, offsets[:-1]),
                *long_run_splits,
            ]
        )
    )
    boundaries = boundaries[ragged.is_run_start(boundaries)]
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[text_idx]
    text_idx = text_idx[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    anchor_entries = np.flatnonzero(hashes[full_span - 1 :] == anchors)
    return {
        "text": text_idx,
        "start": (starts - offsets[text_idx]).astype(np.int32),
        "end": (ends - offsets[text_idx]).astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "sightings": 1
        + np.searchsorted(anchor_entries, ends)
        - np.searchsorted(anchor_entries, starts, "right"),
    }


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of `width` bytes by repeated doubling. `width` must be a power of two."""
    current_width = min(width, 8)
    hashes = (
        np.ndarray(
            max(len(data) - current_width + 1, 0),
            f"<u{current_width}",
            data,
            strides=(1,),
        )
        * HASH_MULTIPLIER
    )
    hashes ^= hashes >> 29
    while current_width < width:
        combined = hashes[:-current_width] * (
            HASH_MULTIPLIER + np.uint64(2 * current_width)
        )
        combined += hashes[current_width:]
        hashes = combined
        current_width = 2 * current_width
    return hashes


def _find_candidate_segments(
    texts: DataFrame, min_bytes: int, windows_per_sort: int
) -> DataFrame:
    """Collect each row's `segments` with a repeated anchor. `crowded` flags hot anchors that exceed one sort."""

    def segment_batches(batches: Batches) -> Batches:
        for batch in batches:
            for part in iter_batch_slices(batch["text"], _ANCHOR_SLICE_BYTES):
                columns = find_segments(batch["text"][part], min_bytes)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"][part].take(columns.pop("text")),
                        **columns,
                    }
                )

    schema = f"row_key {ROW_KEY_TYPE}, start int, end int, anchor long, sightings long"
    segments = materialise(texts.mapInArrow(segment_batches, schema))
    n_windows = F.sum(col("end") - col("start"))
    anchor_stats = segments.groupBy("anchor").agg(
        F.sum("sightings").alias("sightings"),
        (n_windows > windows_per_sort).alias("crowded"),
    )
    repeated_anchors = materialise(
        anchor_stats.where(col("sightings") > 1).select("anchor", "crowded")
    )
    by_row = lookup_join(segments, repeated_anchors, ["anchor"]).groupBy("row_key")
    segment_set = collect_set(struct("start", "end", "anchor", "crowded"))
    return materialise(
        by_row.agg(segment_set.alias("segments"), n_windows.alias("n_windows"))
    )


def _deduplicate_segments(candidate_docs: DataFrame, min_bytes: int) -> DataFrame:
    """Deduplicate candidate segments by `bytes` and count their `copies`. The location is valid only if that is 1.

    Map-side aggregation reduces even a passage found in a third of all documents to a few rows before the
    shuffle. Remaining segments with a hot anchor are exploded into single windows, keyed by their own hash.
    """

    def extract_segments(batches: Batches) -> Batches:
        for batch in (
            full_batch[part]
            for full_batch in batches
            for part in iter_batch_slices(full_batch["text"])
        ):
            segments, row_idx = pc.list_flatten(
                batch["segments"]
            ), pc.list_parent_indices(batch["segments"])
            texts = batch["text"].cast(pa.binary()).to_pylist()
            locations = zip(
                *(
                    np.asarray(column).tolist()
                    for column in (
                        row_idx,
                        segments.field("start"),
                        segments.field("end"),
                    )
                )
            )
            segment_bytes = pa.array(
                [
                    texts[text_idx][start : end + min_bytes - 1]
                    for text_idx, start, end in locations
                ],
                pa.binary(),
            )
            fields = [
                *batch["row_key"].take(row_idx).flatten(),
                *segments.flatten(),
                segment_bytes,
            ]
            yield pa.record_batch(
                fields,
                ["doc_id", "text_hash", "start", "end", "anchor", "crowded", "bytes"],
            )

    def merge_duplicates(df: DataFrame, *extra_keys: str) -> DataFrame:
        location_aggs = [
            F.min(name).alias(name) for name in ("doc_id", "text_hash", "start")
        ]
        return df.groupBy("anchor", "bytes", *extra_keys).agg(
            F.sum("copies").alias("copies"), *location_aggs
        )

    schema = "doc_id long, text_hash long, start int, end int, anchor long, crowded boolean, bytes binary"
    segments = materialise(
        merge_duplicates(
            candidate_docs.mapInArrow(extract_segments, schema).withColumn(
                "copies", lit(1)
            ),
            "crowded",
        )
    )
    shifts = explode(sequence(lit(0), octet_length("bytes") - min_bytes))
    window = substring("bytes", col("shift") + 1, min_bytes)
    windows = (
        segments.where("crowded")
        .withColumn("shift", shifts)
        .withColumns(
            {
                "bytes": window,
                "anchor": xxhash64(window),
                "start": col("start") + col("shift"),
            }
        )
    )
    return (
        segments.where(~col("crowded"))
        .drop("crowded")
        .unionByName(merge_duplicates(windows))
    )


def _find_unique_windows(
    segments: DataFrame, min_bytes: int, n_buckets: int
) -> DataFrame:
    """Sort the segments' suffixes and return the position ranges of windows that occur exactly once."""

    def find_unique_runs(bucket: pa.Table) -> pa.Table:
        data, offsets = get_text_bytes(bucket["bytes"])
        starts = ragged.concat_ranges(offsets[:-1], offsets[1:] - min_bytes + 1)
        order, group_offsets = sort_suffixes(data, starts, min_bytes)
        unique_starts = np.sort(
            starts[order[group_offsets[:-1][np.diff(group_offsets) == 1]]]
        )
        segment_idx = np.searchsorted(offsets, unique_starts, "right") - 1
        is_single_copy = np.asarray(bucket["copies"])[segment_idx] == 1
        segment_idx, positions = (
            segment_idx[is_single_copy],
            (unique_starts + (np.asarray(bucket["start"]) - offsets[:-1])[segment_idx])[
                is_single_copy
            ],
        )
        run_starts = np.flatnonzero(
            ragged.is_run_start(segment_idx, positions - np.arange(len(positions)))
        )
        ends = positions[run_starts] + np.diff(run_starts, append=len(positions))
        runs = bucket.select(["doc_id", "text_hash"]).take(segment_idx[run_starts])
        return runs.append_column(
            "start", pa.array(positions[run_starts])
        ).append_column("end", pa.array(ends))

    buckets = segments.withColumn(
        "bucket", pmod(xxhash64("anchor"), lit(n_buckets))
    ).groupBy("bucket")
    runs = buckets.applyInArrow(
        find_unique_runs, "doc_id long, text_hash long, start long, end long"
    )
    return runs.select(struct("doc_id", "text_hash").alias("row_key"), "start", "end")


def _remove_duplicate_spans(min_bytes: int) -> Column:
    """Return a struct of the `spans` covered by non-unique candidate windows and the remaining bytes as `kept`."""

    def build_position_mask(runs: pa.ListArray, offsets: np.ndarray) -> np.ndarray:
        flat_runs = pc.list_flatten(runs)
        text_starts = offsets[pc.list_parent_indices(runs)]
        return ragged.ranges_to_mask(
            text_starts + flat_runs.field("start"),
            text_starts + flat_runs.field("end"),
            offsets[-1],
        )

    def remove_spans_from_slice(
        texts: pa.Array, candidate_runs: pa.ListArray, unique_runs: pa.ListArray
    ) -> pa.StructArray:
        data, offsets = get_text_bytes(texts)
        # Leave a gap after each text so spans cannot merge across text boundaries.
        padded_offsets = offsets + np.arange(len(offsets))
        run_starts, ends = ragged.find_true_runs(
            build_position_mask(candidate_runs, padded_offsets)
            & ~build_position_mask(unique_runs, padded_offsets)
        )
        starts, ends = ragged.merge_ranges(run_starts, ends + min_bytes - 1)
        span_offsets = np.searchsorted(starts, padded_offsets)
        text_idx = ragged.parent_indices(span_offsets)
        spans = pa.StructArray.from_arrays(
            [starts - padded_offsets[text_idx], ends - padded_offsets[text_idx]],
            ["start", "end"],
        )
        output_bytes = data[
            ~ragged.ranges_to_mask(starts - text_idx, ends - text_idx, len(data))
        ]
        output_offsets = (
            offsets - ragged.lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        output_texts = pa.Array.from_buffers(
            pa.binary(),
            len(texts),
            [None, pa.py_buffer(output_offsets), pa.py_buffer(output_bytes)],
        )
        return pa.StructArray.from_arrays(
            [ragged.to_arrow(spans, span_offsets), output_texts], ["spans", "kept"]
        )

    def remove_spans(
        texts: pa.Array, candidate_runs: pa.Array, unique_runs: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                remove_spans_from_slice(
                    texts[part], candidate_runs[part], unique_runs[part]
                )
                for part in iter_batch_slices(texts)
            ]
        )

    return arrow_udf(
        remove_spans, "spans array<struct<start: long, end: long>>, kept binary"
    )("text", "segments", "cleared")
