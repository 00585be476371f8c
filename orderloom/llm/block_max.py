"""Exact nearest neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from orderloom.llm import ragged

BLOCK_ROWS = 64

# Number of queries searched per vectorised batch.
_QUERY_BATCH_SIZE = 256

# Bounds and scores are summed in different orders, so inflate the bounds to allow for floating-point error.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-9


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix: row i has the `terms` and positive `weights` from `offsets[i]` to `offsets[i + 1]`."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, rows: np.ndarray) -> "SparseRows":
        starts = self.offsets[rows]
        ends = self.offsets[rows + 1]
        entries = ragged.concat_ranges(starts, ends)
        return SparseRows(
            self.terms[entries],
            self.weights[entries],
            ragged.lengths_to_offsets(ends - starts),
        )


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks of consecutive rows, each with its maximum weight.

    Block pruning works best when adjacent rows are similar. Only non-empty (term, block) pairs are stored,
    so a large vocabulary costs no more memory than its postings.
    """

    def __init__(self, rows: SparseRows, n_terms: int, block_rows: int = BLOCK_ROWS):
        self.block_rows = block_rows
        self.n_blocks = len(rows) // block_rows + 1
        block, slot = np.divmod(ragged.parent_indices(rows.offsets), block_rows)
        cells = rows.terms * self.n_blocks + block
        order = np.argsort(cells, kind="stable")
        self.slots = slot[order]
        self.weights = rows.weights[order]
        self.cells, sizes = np.unique(cells, return_counts=True)
        self.cell_offsets = ragged.lengths_to_offsets(sizes)
        maxima = np.maximum.reduceat(self.weights, self.cell_offsets[:-1])
        term_offsets = np.searchsorted(
            self.cells, np.arange(n_terms + 1) * self.n_blocks
        )
        # Sparse term-by-block matrix of maximum weights.
        self.block_max = SparseRows(self.cells % self.n_blocks, maxima, term_offsets)

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` row indices and inner product scores, breaking ties by lowest index.

        Only rows that share a term with the query are candidates. Results are padded with row -1 and score 0.
        """
        rows = np.full((len(queries), k), -1)
        scores = np.zeros((len(queries), k))
        nonempty_ids = np.flatnonzero(np.diff(queries.offsets))
        for start in range(0, len(nonempty_ids), _QUERY_BATCH_SIZE):
            batch_ids = nonempty_ids[start : start + _QUERY_BATCH_SIZE]
            rows[batch_ids], scores[batch_ids] = self._search_side_by_side(
                queries.take(batch_ids), k
            )
        return rows, scores

    def _search_side_by_side(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search a batch. Each query scans blocks by descending upper bound until none can reach its k-th score."""
        bounds = self._bounds(queries) * _BOUND_TOLERANCE_FACTOR
        best_rows = np.full((len(queries), k), -1)
        best_scores = np.zeros((len(queries), k))
        active_ids = np.arange(len(queries))
        for blocks in np.argsort(-bounds).T:
            bound = bounds[active_ids, blocks[active_ids]]
            active_ids = active_ids[
                (bound > 0) & (bound >= best_scores[active_ids, -1])
            ]
            if not len(active_ids):
                break
            rows = np.hstack(
                [
                    best_rows[active_ids],
                    blocks[active_ids, None] * self.block_rows
                    + np.arange(self.block_rows),
                ]
            )
            scores = np.hstack(
                [
                    best_scores[active_ids],
                    self._block_products(queries.take(active_ids), blocks[active_ids]),
                ]
            )
            top_k = np.lexsort((rows, -scores))[:, :k]
            best_rows[active_ids], best_scores[active_ids] = np.take_along_axis(
                rows, top_k, 1
            ), np.take_along_axis(scores, top_k, 1)
        return best_rows, best_scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on the inner product for each query and block."""
        bounds = np.empty((len(queries), self.n_blocks))
        for query_id, (start, end) in enumerate(pairwise(queries.offsets)):
            maxima = self.block_max.take(queries.terms[start:end])
            weights = np.repeat(queries.weights[start:end], np.diff(maxima.offsets))
            bounds[query_id] = np.bincount(
                maxima.terms, weights * maxima.weights, self.n_blocks
            )
        return bounds

    def _block_products(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute the inner product of each query with every row in its corresponding block."""
        query_ids = ragged.parent_indices(queries.offsets)
        cells = queries.terms * self.n_blocks + blocks[query_ids]
        starts, ends = (
            self.cell_offsets[np.searchsorted(self.cells, cells, side)]
            for side in ("left", "right")
        )
        postings = ragged.concat_ranges(starts, ends)
        score_indices = (
            np.repeat(query_ids, ends - starts) * self.block_rows + self.slots[postings]
        )
        partial_scores = (
            np.repeat(queries.weights, ends - starts) * self.weights[postings]
        )
        return np.bincount(
            score_indices, partial_scores, len(queries) * self.block_rows
        ).reshape(len(queries), -1)
