"""Pack documents into training sequences of several allowed lengths, minimising padding.

Uses best-fit decreasing for variable-sized bin packing (Friesen and Langston, 1986; Kang and Park, 2003).
Only lengths are shuffled. They are hash-partitioned into groups of bounded size that are packed
independently, which wastes less than one sequence per group.
"""

import math
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from orderloom.llm.documents import compute_num_groups, row_key, materialise
from orderloom.operators.duplicates import repeat_rows
from orderloom.operators.joins import lookup_join

# Training cost of one sequence at each allowed length: a fixed overhead of 64, plus 1 per token,
# plus length squared over 65,536 for attention. Length 2,048 has the lowest cost per token.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65_536 for length in (512, 1024, 2048, 4096, 8192)
}

PIECES_PER_GROUP = 100_000

_PLACEMENT_SCHEMA = (
    "doc_id long, piece int, first_token long, n_tokens int, text_hash long, "
    "sequence_id long, sequence_length int, offset int"
)


def tokenize_whitespace(text: Column | str = "text") -> Column:
    """Split text into tokens on ASCII whitespace, without a tokenizer model."""
    return regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)


def encode_token_ids(tokenizer_file: str, text: Column | str = "text") -> Column:
    """Encode text as token ids using a tokenizer saved in the JSON format of the `tokenizers` package."""
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.encode_special_tokens = True
        for batch in batches:
            encodings = (
                tokenizer.encode(value.as_py() or "", add_special_tokens=False)
                for value in batch
            )
            yield pa.array(
                [np.array(encoding.ids, np.int32) for encoding in encodings],
                pa.list_(pa.int32()),
            )

    return arrow_udf(encode, "array<int>")(make_valid_utf8(text))


def pack_sequences(
    docs: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    tokens: Column | None = None,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Assign every document's tokens to sequences whose lengths are keys of `costs`.

    `tokens` defaults to `tokenize_whitespace()`; pass a column such as `encode_token_ids(...)` to override it.
    Only documents over the maximum sequence length are split, into pieces of that length plus a remainder.
    Returns one row per piece: `doc_id`, `text_hash`, 0-based `piece`, `first_token`, `n_tokens`, and its
    placement as `sequence_id`, `sequence_length` and `offset`. Other columns are ignored.

    Null or empty text yields one zero-token piece with a null sequence. Duplicate rows and rows
    with a null id are all packed. Pieces of equal size are placed in ascending id order.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "there must be a permitted sequence length, and all must be positive"
        )
    max_length = max(costs)
    token_count = greatest(
        F.size(tokenize_whitespace() if tokens is None else tokens), lit(0)
    ).cast("long")
    doc_sizes = docs.select(row_key(), token_count.alias("size"))
    doc_counts = materialise(doc_sizes.groupBy("row_key", "size").count())
    last_piece = expr(f"int(greatest(size - 1, 0) div {max_length})")
    n_groups = compute_num_groups(
        doc_counts, col("count") * (last_piece + 1), pieces_per_group
    )

    # Number the duplicates so that they are also distributed across groups, deterministically.
    numbered_docs = repeat_rows(doc_counts, "count", number="copy")
    first_token = col("piece").cast("long") * max_length
    pieces = numbered_docs.withColumn(
        "piece", explode(sequence(lit(0), last_piece))
    ).select(
        "row_key.doc_id",
        "piece",
        first_token.alias("first_token"),
        least(col("size") - first_token, lit(max_length)).cast("int").alias("n_tokens"),
        "row_key.text_hash",
        pmod(xxhash64("row_key", "copy", "piece"), lit(n_groups)).alias("group"),
    )

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [
                ("n_tokens", "descending"),
                *((name, "ascending") for name in group.column_names),
            ]
        )
        bins, lengths, offsets = pack_best_fit(
            [size for size in group["n_tokens"].to_pylist() if size], costs
        )
        sequence_ids = bins * n_groups + group["group"][0].as_py()
        placements = {
            "sequence_id": sequence_ids,
            "sequence_length": lengths.astype(np.int32),
            "offset": offsets.astype(np.int32),
        }
        for name, values in placements.items():
            null_padding = pa.nulls(
                len(group) - len(values), pa.from_numpy_dtype(values.dtype)
            )
            group = group.append_column(name, pa.chunked_array([values, null_padding]))
        return group.drop_columns("group")

    return pieces.groupBy("group").applyInArrow(pack_group, _PLACEMENT_SCHEMA)


def fill_sequences(
    docs: DataFrame, pieces: DataFrame, longest: int, tokens: Column | None = None
) -> DataFrame:
    """Build sequences from a packing plan. `longest` (the maximum length) and `tokens` must match the plan.

    Returns one row per sequence: `sequence_id`, `sequence_length`, unpadded `tokens`, and
    `doc_ids` with their start `offsets`.
    """
    tokenised = docs.select(
        row_key(), (tokenize_whitespace() if tokens is None else tokens).alias("tokens")
    )
    piece_starts = explode(
        sequence(lit(0), greatest(F.size("tokens") - 1, lit(0)), lit(longest))
    )
    exploded = tokenised.withColumn("first_token", piece_starts)
    piece_tokens = exploded.withColumn(
        "tokens", F.slice("tokens", col("first_token") + 1, longest)
    )
    placements = pieces.dropna(subset="sequence_id").withColumn(
        "row_key", struct("doc_id", "text_hash")
    )
    joined = lookup_join(
        placements,
        piece_tokens.dropDuplicates(["row_key", "first_token"]),
        ["row_key", "first_token"],
    )
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "tokens")))
    return joined.groupBy("sequence_id", "sequence_length").agg(
        flatten(sorted_pieces["tokens"]).alias("tokens"),
        sorted_pieces["doc_id"].alias("doc_ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items presorted by descending size, returning each item's bin, final bin capacity and offset.

    Each item goes into the open bin with the tightest fit. If none has room, a new bin is opened at the
    capacity with the lowest cost per unplaced token it could hold. Finally, each bin is resized to the
    cheapest capacity that fits its contents.
    """
    capacities = sorted(costs)
    residuals: list[int] = []
    bins_by_residual: dict[int, list[int]] = defaultdict(list)
    loads, bins, offsets, remaining_tokens = [], [], [], sum(sizes)
    for size in sizes:
        best_fit_index = bisect_left(residuals, size)
        if best_fit_index < len(residuals):
            residual = residuals[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_index]
        else:
            _, residual = min(
                (costs[cap] / min(cap, remaining_tokens), cap)
                for cap in capacities
                if cap >= size
            )
            bin_id = len(loads)
            loads.append(0)
        bins.append(bin_id)
        offsets.append(loads[bin_id])
        loads[bin_id] += size
        remaining_tokens -= size
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(bin_id)
    final_capacities = [
        min(capacities, key=lambda cap: costs[cap] if cap >= load else math.inf)
        for load in loads
    ]
    return (
        np.array(bins, np.int64),
        np.array(final_capacities, np.int64)[bins],
        np.array(offsets, np.int64),
    )
