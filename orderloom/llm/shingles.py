"""Build each document's word shingle set, ordered by ascending document frequency.

Counting with one row per shingle would shuffle several times the corpus size. Instead, documents are
hash-partitioned into chunks of bounded size. Each chunk sends a four-byte key per distinct shingle to
a bucket, which returns the global counts of those that occur more than once. This limits skew: even a
hot shingle costs its bucket only one key per chunk. Key collisions can only overestimate a frequency.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, octet_length, pmod, size, xxhash64

from orderloom.functions.numbers import INT_MAX, coalesce_zero
from orderloom.llm import ragged
from orderloom.llm.documents import nest_extra_columns, compute_num_groups
from orderloom.llm.texts import WHITE_SPACE, Words, iter_batch_slices, hash_windows

CHUNK_BYTES = 8 << 20

# Estimated size of a row excluding its text, used when sizing chunks.
_ROW_OVERHEAD_BYTES = 32

BITMAP_WORDS = 8

_SHINGLE_SET_SCHEMA = (
    "doc_id long, text_hash long, size long, set_key binary, "
    "shared array<long>, frequencies array<int>, bitmap array<long>"
)


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and the per-text offsets into them.

    A text with fewer than `shingle_size` words forms a single shingle. A text with no words has none.
    """
    words = Words.of(texts, WHITE_SPACE)
    padded_offsets = words.offsets + (shingle_size - 1) * np.arange(len(words.offsets))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[
        ragged.concat_ranges(padded_offsets[:-1], padded_offsets[:-1] + words.counts)
    ] = words.hashes()
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    hashes = hash_windows(padded, shingle_size)[
        ragged.concat_ranges(padded_offsets[:-1], padded_offsets[:-1] + counts)
    ].view(np.int64)
    offsets = ragged.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = ragged.is_run_start(hashes)
    is_first[offsets[:-1][counts > 0]] = True
    return hashes[is_first], offsets - np.searchsorted(
        np.flatnonzero(~is_first), offsets
    )


def build_ordered_shingle_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold_pct: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per distinct `doc_id` and `text_hash`, with its shingle set's `size` and 128-bit `set_key`.

    `shared` lists the shingles that may also occur in another document, rarest first, and `frequencies`
    holds their counts. Each one toggles a bit of `bitmap`, so the Hamming distance between two bitmaps
    is a lower bound on the size of the lists' symmetric difference. All three columns are empty if less
    than `threshold_pct` percent of the shingles are shared, since the document cannot match any other.
    """
    texts = nest_extra_columns(docs).select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    )
    n_chunks = compute_num_groups(
        texts, coalesce_zero(octet_length("text")) + _ROW_OVERHEAD_BYTES, chunk_bytes
    )
    partitioned = texts.withColumn(
        "chunk", pmod(xxhash64("doc_id", "text_hash"), lit(n_chunks))
    ).repartition("chunk")
    chunks = partitioned.dropDuplicates(["chunk", "doc_id", "text_hash"]).groupBy(
        "chunk"
    )

    def to_bucketed_keys(hashes: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket (one of `n_chunks`) into the high 32 bits and its key into the low 32 bits."""
        return ((hashes >> 32 & 0xFFFFFFFF) * n_chunks & ~0xFFFFFFFF) | (
            hashes & 0xFFFFFFFF
        )

    def compute_partial_counts(chunk: pa.Table) -> pa.Table:
        key_arrays = [
            to_bucketed_keys(compute_shingle_sets(chunk["text"][part], shingle_size)[0])
            for part in iter_batch_slices(chunk["text"])
        ]
        keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
        bucket_starts = np.flatnonzero(ragged.is_run_start(keys >> 32))
        chunk_ids = np.full(len(bucket_starts), chunk["chunk"][0].as_py())
        return _build_shuffle_messages(
            chunk_ids,
            keys[bucket_starts] >> 32,
            keys,
            counts,
            np.append(bucket_starts, len(keys)),
        )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        (keys, offsets), (counts, _) = ragged.from_arrow(
            bucket["keys"]
        ), ragged.from_arrow(bucket["counts"])
        shingle_ids = np.unique(keys, return_inverse=True)[1]
        totals = np.minimum(np.bincount(shingle_ids, counts), INT_MAX)[shingle_ids]
        shared_idx = np.flatnonzero(totals > 1)
        return _build_shuffle_messages(
            bucket["chunk"],
            bucket["bucket"],
            keys[shared_idx],
            totals[shared_idx],
            np.searchsorted(shared_idx, offsets),
        )

    def build_chunk_sets(chunk: pa.Table, global_counts: pa.Table) -> pa.Table:
        global_counts = global_counts.sort_by("bucket")
        (keys, offsets), (totals, _) = ragged.from_arrow(
            global_counts["keys"]
        ), ragged.from_arrow(global_counts["counts"])
        shared_keys = global_counts["bucket"].to_numpy()[
            ragged.parent_indices(offsets)
        ] << 32 | keys.view(np.uint32)
        frequency_lookup = _FrequencyLookup(shared_keys, totals)
        tables = []
        for part in iter_batch_slices(chunk["text"]):
            hashes, offsets = compute_shingle_sets(chunk["text"][part], shingle_size)
            set_columns = _sort_shingles_by_frequency(
                hashes,
                offsets,
                frequency_lookup(to_bucketed_keys(hashes)),
                threshold_pct,
            )
            tables.append(
                pa.table(
                    {
                        "doc_id": chunk["doc_id"][part],
                        "text_hash": chunk["text_hash"][part],
                        **set_columns,
                    }
                )
            )
        return pa.concat_tables(tables)

    message_schema = "chunk long, bucket long, keys array<int>, counts array<int>"
    global_counts = (
        chunks.applyInArrow(compute_partial_counts, message_schema)
        .groupBy("bucket")
        .applyInArrow(merge_counts, message_schema)
    )
    return chunks.cogroup(
        global_counts.where(size("keys") > 0).groupBy("chunk")
    ).applyInArrow(build_chunk_sets, _SHINGLE_SET_SCHEMA)


class _FrequencyLookup:
    """Frequency lookup over sorted keys, defaulting to 1. A bitmap prefilter avoids most binary searches."""

    def __init__(self, sorted_keys: np.ndarray, totals: np.ndarray):
        self.known, self.totals = sorted_keys, totals
        self.occupied = np.zeros(16 << len(sorted_keys).bit_length(), bool)
        self.occupied[sorted_keys & len(self.occupied) - 1] = True

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        candidate_idx = np.flatnonzero(self.occupied[keys & len(self.occupied) - 1])
        positions = np.searchsorted(self.known[:-1], keys[candidate_idx])
        frequencies = np.ones(len(keys), np.int32)
        frequencies[candidate_idx] = np.where(
            self.known[positions] == keys[candidate_idx], self.totals[positions], 1
        )
        return frequencies


def _build_shuffle_messages(
    chunk_ids, bucket_ids, keys: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    list_columns = [
        ragged.to_arrow(values.astype(np.int32), offsets) for values in (keys, counts)
    ]
    return pa.table(
        [chunk_ids, bucket_ids, *list_columns], ["chunk", "bucket", "keys", "counts"]
    )


def _sort_shingles_by_frequency(
    hashes: np.ndarray, offsets: np.ndarray, frequencies: np.ndarray, threshold_pct: int
) -> dict:
    sizes = np.diff(offsets)
    shared_idx = np.flatnonzero(frequencies > 1)
    shared_offsets = np.searchsorted(shared_idx, offsets)
    n_shared = np.diff(shared_offsets)
    is_candidate = (sizes > 0) & (100 * n_shared >= threshold_pct * sizes)
    selected_idx = shared_idx[np.repeat(is_candidate, n_shared)]
    selected_offsets = ragged.lengths_to_offsets(n_shared * is_candidate)
    # The sort is stable, so shingles with equal frequency stay in hash order.
    selected_idx = selected_idx[
        np.argsort(
            ragged.parent_indices(selected_offsets) << 32 | frequencies[selected_idx],
            kind="stable",
        )
    ]
    n_bits = 64 * BITMAP_WORDS
    bit_positions = (
        ragged.parent_indices(ragged.lengths_to_offsets(n_shared[is_candidate]))
        * n_bits
        + hashes[selected_idx] % n_bits
    )
    bitmaps = np.packbits(
        np.bincount(bit_positions, minlength=is_candidate.sum() * n_bits) % 2
    ).view(np.int64)
    set_keys = [
        xxhash.xxh3_128_digest(hashes[start:end])
        for start, end in pairwise(offsets.tolist())
    ]
    return {
        "size": sizes,
        "set_key": pa.array(set_keys, pa.binary()),
        "shared": ragged.to_arrow(hashes[selected_idx], selected_offsets),
        "frequencies": ragged.to_arrow(frequencies[selected_idx], selected_offsets),
        "bitmap": ragged.to_arrow(
            bitmaps, ragged.lengths_to_offsets(is_candidate * BITMAP_WORDS)
        ),
    }
