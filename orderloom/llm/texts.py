"""Vectorised byte access, tokenisation and hashing for Arrow text columns."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderloom.llm import ragged

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Intermediate arrays take tens of bytes per byte of text, so batches are split into slices of this size.
SLICE_BYTES = 1 << 20

# An odd number with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices holding about `target_bytes` of text each. Individual texts are never split."""
    offsets = ragged.lengths_to_offsets(
        np.asarray(pc.binary_length(texts).fill_null(0))
    )
    starts = np.flatnonzero(ragged.is_run_start(offsets[:-1] // target_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def get_text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets. Nulls are treated as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    if not len(filled):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = filled.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class Words:
    """The flattened, dictionary-encoded words of a batch of texts, with ASCII letters lowercased.

    Word i is `vocabulary[codes[i]]` and spans bytes `starts[i]` to `ends[i]` of its text.
    Text j contains words `offsets[j]` to `offsets[j + 1]`.
    """

    vocabulary: pa.LargeBinaryArray
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, separators: bytes) -> "Words":
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", separators[:1]
        )
        data, text_offsets = get_text_bytes(terminated)
        in_word = np.frombuffer(
            data.tobytes().translate(
                bytes(byte not in separators for byte in range(256))
            ),
            bool,
        )
        starts, ends = ragged.find_true_runs(in_word)
        word_bytes = data.tobytes().translate(bytes(range(256)).lower(), separators)
        buffers = [
            None,
            pa.py_buffer(ragged.lengths_to_offsets(ends - starts)),
            pa.py_buffer(word_bytes),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1], np.diff(offsets))
        return cls(
            words.dictionary,
            np.asarray(words.indices),
            starts - text_starts,
            ends - text_starts,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches and processes."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(False)), np.uint64
        )[self.codes]

    def window_starts(self, window_size: int) -> np.ndarray:
        """Return the start index of every window of `window_size` words that lies within a single text."""
        return ragged.concat_ranges(
            self.offsets[:-1],
            np.maximum(self.offsets[1:] - window_size + 1, self.offsets[:-1]),
        )


def hash_windows(word_hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a polynomial hash of every full sliding window of `window_size` words."""
    n_windows = max(len(word_hashes) - window_size + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(window_size):
        hashes += word_hashes[offset : offset + n_windows]
        hashes *= HASH_MULTIPLIER
    return hashes
