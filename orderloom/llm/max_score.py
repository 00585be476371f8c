"""Exact top-k search by integer inner product, with MaxScore pruning (Turtle and Flood, 1995).

A vector is a row of `id`, distinct `terms` and their `weights`; for an embedding, the terms are its
dimensions. Candidates are partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and runs one block of queries, and the per-shard results are then merged for each query.
"""

from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from orderloom.llm import ragged
from orderloom.llm.documents import compute_num_groups, materialise
from orderloom.session import shuffle_partitions

SHARD_POSTINGS = 1_000_000
BLOCK_POSTINGS = 32_000

# Below this squared norm, neither an inner product nor any of its partial sums can overflow 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62

# Number of promising rows to score fully, per requested result, to set the initial threshold.
_SEEDS_PER_ANSWER = 4


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Convert `vec_id` and `embedding` to vectors with integer weights floor(`scale` * x).

    Rows are dropped if the id or embedding is null, if any component is null or non-finite, or if the
    norm is large enough that scores could overflow 64 bits. Other columns are ignored.
    """
    scaled = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        transform("embedding", lambda x: x.cast("double") * scale).alias("scaled"),
    )
    # This also rejects nulls and NaNs: a null component makes the sum null, and Spark orders NaN above all numbers.
    is_valid = (
        aggregate("scaled", lit(0.0), lambda acc, x: acc + x * x) < _MAX_SQUARED_LENGTH
    )
    return scaled.where(isnotnull("id") & is_valid).select(
        "id",
        transform("scaled", lambda _, i: i).alias("terms"),
        transform("scaled", lambda x: floor(x)).alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = False,
    shard_postings: int = SHARD_POSTINGS,
    block_postings: int = BLOCK_POSTINGS,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query as `query_id`, 1-based `rank`, `id` and `score`.

    Ties are broken by ascending id. Missing terms have weight 0, so vectors may differ in length or be
    empty. Rows with a null are dropped. Duplicate candidates each get their own rank, while queries
    are deduplicated. Distinct queries that share an id are ranked separately.
    """
    if k < 1:
        raise ValueError("at least one answer must be asked for")
    columns = [
        col("id").cast("long"),
        col("terms").cast("array<long>"),
        col("weights").cast("array<long>"),
    ]
    # Surrogate keys distribute even duplicate rows across shards. Materialising keeps the keys stable.
    candidates = materialise(
        candidates.select(columns)
        .dropna()
        .withColumn("key", monotonically_increasing_id())
    )
    queries = materialise(
        queries.select(columns)
        .dropna()
        .distinct()
        .withColumn("key", monotonically_increasing_id())
    )
    n_shards = compute_num_groups(candidates, size("terms") + 1, shard_postings)
    n_blocks = compute_num_groups(queries, size("terms") + k, block_postings)
    # (shard, block) tiles are small but compute-heavy, so AQE must not coalesce their partitions.
    n_partitions = min(
        4 * n_shards * n_blocks, 4 * shuffle_partitions(queries.sparkSession)
    )

    def group_by_tile(df: DataFrame, shard: Column, block: Column):
        tiled = df.select(
            "*", shard.cast("long").alias("shard"), block.cast("long").alias("block")
        )
        return tiled.repartition(n_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        index = ShardIndex(shard)
        (terms, offsets), (weights, _) = ragged.from_arrow(
            block["terms"]
        ), ragged.from_arrow(block["weights"])
        results = [
            index.search(
                terms[start:end],
                weights[start:end],
                k,
                query_id if skip_own_id else None,
            )
            for query_id, (start, end) in zip(
                block["id"].to_pylist(), pairwise(offsets)
            )
        ]
        query_rows = block.take(
            np.repeat(
                np.arange(len(results)),
                np.fromiter((hits.shape[1] for hits in results), int),
            )
        )
        ids, scores = np.hstack([np.zeros((2, 0), np.int64), *results])
        return pa.table(
            {
                "key": query_rows["key"],
                "query_id": query_rows["id"],
                "id": ids,
                "score": scores,
            }
        )

    shards = group_by_tile(
        _replicate_rows(candidates, n_blocks),
        pmod(xxhash64("key"), lit(n_shards)),
        col("copy"),
    )
    blocks = group_by_tile(
        _replicate_rows(queries, n_shards),
        col("copy"),
        pmod(xxhash64("key"), lit(n_blocks)),
    )
    shard_results = shards.cogroup(blocks).applyInArrow(
        search_tile, "key long, query_id long, id long, score long"
    )
    rank = row_number().over(Window.partitionBy("key").orderBy(desc("score"), "id"))
    return shard_results.select("query_id", rank.alias("rank"), "id", "score").where(
        col("rank") <= k
    )


def _replicate_rows(df: DataFrame, n_copies: int) -> DataFrame:
    return df.withColumn("copy", explode(sequence(lit(0), lit(n_copies - 1))))


class ShardIndex:
    """Inverted index over one shard of vectors, with rows numbered in id order.

    Posting list i belongs to `terms[i]`, spans `offsets[i]` to `offsets[i + 1]`, and is sorted by row.
    """

    def __init__(self, vectors: pa.Table):
        vectors = vectors.sort_by("id")
        self.ids = vectors["id"].to_numpy()
        (terms, offsets), (weights, _) = ragged.from_arrow(
            vectors["terms"]
        ), ragged.from_arrow(vectors["weights"])
        self.terms, list_ids = np.unique(terms, return_inverse=True)
        order = np.argsort(list_ids, kind="stable")
        self.rows = ragged.parent_indices(offsets)[order]
        self.weights = weights[order]
        self.keys = list_ids[order] * len(self.ids) + self.rows
        self.offsets = ragged.lengths_to_offsets(np.bincount(list_ids))
        self.least = np.minimum.reduceat(self.weights, self.offsets[:-1])
        self.greatest = np.maximum.reduceat(self.weights, self.offsets[:-1])

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, excluded_id: int | None
    ) -> np.ndarray:
        """Return the top `k` matches for one query as a two-row array of ids and scores.

        Terms are sorted by descending score upper bound. Trailing terms whose bounds sum to less than the
        threshold are non-essential: a row matching only those cannot reach the top `k`. Essential posting
        lists are traversed in full. The rest are probed only for rows that can still reach the threshold.
        """
        term_mask = np.isin(terms, self.terms) & (weights != 0)
        list_ids = np.searchsorted(self.terms, terms[term_mask])
        weights = weights[term_mask]
        upper_bounds = np.maximum(
            np.maximum(
                weights * self.least[list_ids], weights * self.greatest[list_ids]
            ),
            0,
        )
        order = np.argsort(-upper_bounds)
        list_ids = list_ids[order]
        weights = weights[order]
        remaining_bounds = list(accumulate(upper_bounds[order][::-1].tolist()))[::-1]

        scores = np.zeros(len(self.ids), np.int64)
        rows = np.flatnonzero(self.ids != excluded_id)
        n_leading = sum(2 * bound > remaining_bounds[0] for bound in remaining_bounds)
        self._traverse(scores, list_ids[:n_leading], weights[:n_leading])
        threshold = self._threshold(rows, scores[rows], list_ids, weights, k)
        n_essential = max(
            n_leading, sum(bound >= threshold for bound in remaining_bounds)
        )
        self._traverse(
            scores, list_ids[n_leading:n_essential], weights[n_leading:n_essential]
        )

        scores = scores[rows]
        for i in range(n_essential, len(list_ids)):
            competitive = np.flatnonzero(scores >= threshold - remaining_bounds[i])
            rows = rows[competitive]
            scores = scores[competitive] + weights[i] * self._probe(list_ids[i], rows)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return np.array([self.ids[rows[top_k]], scores[top_k]])

    def _threshold(
        self,
        rows: np.ndarray,
        partial_scores: np.ndarray,
        list_ids: np.ndarray,
        weights: np.ndarray,
        k: int,
    ) -> int:
        """Return a lower bound on the k-th best score. Seeds are scored in full because weights may be negative."""
        n_seeds = min(_SEEDS_PER_ANSWER * k, len(rows))
        if n_seeds < k:
            return np.iinfo(np.int64).min
        seeds = rows[np.argpartition(partial_scores, -n_seeds)[-n_seeds:]]
        return int(
            np.sort(
                weights
                @ self._find(list_ids[:, None] * len(self.ids) + seeds, slice(None))
            )[-k]
        )

    def _traverse(
        self, scores: np.ndarray, list_ids: np.ndarray, weights: np.ndarray
    ) -> None:
        for start, end, weight in zip(
            self.offsets[list_ids].tolist(),
            self.offsets[list_ids + 1].tolist(),
            weights,
        ):
            # Skip the row index lookup when the posting list covers every row, as with dense vectors.
            rows = slice(None) if end - start == len(scores) else self.rows[start:end]
            scores[rows] += weight * self.weights[start:end]

    def _probe(self, list_id: int, rows: np.ndarray) -> np.ndarray:
        postings = slice(self.offsets[list_id], self.offsets[list_id + 1])
        if postings.stop - postings.start == len(self.ids):
            return self.weights[postings][rows]
        return self._find(list_id * len(self.ids) + rows, postings)

    def _find(self, keys: np.ndarray, postings: slice) -> np.ndarray:
        """Look up the weights for `keys` within a slice of postings, returning 0 for missing keys."""
        positions = np.searchsorted(self.keys[postings][:-1], keys)
        return self.weights[postings][positions] * (
            self.keys[postings][positions] == keys
        )
