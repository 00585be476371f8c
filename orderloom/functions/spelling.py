"""Blocking keys for fuzzy matching: strings that differ by one typo share a key, avoiding pairwise comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WEIGHT_SEED = 11


def deletion_keys(text: Column) -> Column:
    """Return n + 1 keys for a non-null string of length n: one per character deletion, then one for the full string.

    Each key is a hash made of two 64-bit sums of the code points, with random weights per position.
    Deleting a character shifts the following ones left by one position, so prefix sums give all keys in
    linear time. Slicing and hashing each variant with built-in functions would take quadratic time.
    """

    @arrow_udf("array<struct<high: long, low: long>>")
    def compute_keys(texts: pa.Array) -> pa.Array:
        padded = [text + " " for text in texts.to_pylist()]
        lengths = np.array([len(text) for text in padded])
        ends = np.cumsum(lengths)
        codes = (
            np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(np.int64)
            + 1
        )
        codes[ends - 1] = 0
        first_idx = np.repeat(ends - lengths, lengths)
        last_idx = np.repeat(ends - 1, lengths)
        positions = np.arange(len(codes)) - first_idx
        weights = (
            np.random.PCG64(WEIGHT_SEED).random_raw((lengths.max(), 2)).view(np.int64)
        )
        terms = codes[:, None] * weights[positions]
        shifted_terms = codes[:, None] * weights[positions - 1]
        prefix_sums = np.cumsum(terms, axis=0) - terms
        shifted_sums = np.cumsum(shifted_terms, axis=0)
        high, low = (
            prefix_sums - prefix_sums[first_idx] + shifted_sums[last_idx] - shifted_sums
        ).T
        return pa.ListArray.from_arrays(
            [0, *ends], pa.StructArray.from_arrays([high, low], ["high", "low"])
        )

    return compute_keys(text)
