"""Top-k vector search that scans dimensions in blocks and prunes unlikely pairs early.

After a random rotation, the first d coordinates of two vectors behave like a random sample of
all D, and their cosine similarity estimates the full one. After each column block, a pair is
tested against the hypothesis that it reaches its query's current k-th best score, and is pruned
if that is rejected (based on Gao and Long, 2023). The test uses the Fisher transformation, under
which the estimate's variance is 1 / (d - 2) - 1 / (D - 2). Remaining pairs are scored exactly.
"""

import math
from typing import Self

import numpy as np

BLOCK_DIMENSIONS = 16

_VALUES_PER_TILE = 2**21
_CANDIDATES_PER_TILE = 256
# While more than this fraction of a tile's pairs remains, a matrix product is faster than a gather.
_DENSITY_THRESHOLD = 1 / 16
# Allows for float32 rounding error in the cosines, so that exact ties are never pruned.
_TOLERANCE = 1e-4
_NO_ID = np.iinfo(np.int64).max


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and norms of non-zero rows, avoiding overflow and underflow."""
    scale = np.abs(vectors).max(axis=1, keepdims=True)
    norms = np.linalg.norm(vectors / scale, axis=1, keepdims=True)
    return (vectors / scale / norms).astype(np.float32), (scale * norms)[:, 0]


class VectorBlocks:
    """Vectors and their ids, with the rotated unit vectors split into column blocks."""

    def __init__(self, ids: np.ndarray, original: np.ndarray, rotated: np.ndarray):
        self.ids, self.original = ids, original
        self.norms = normalize_vectors(original)[1]
        offsets = range(BLOCK_DIMENSIONS, rotated.shape[1], BLOCK_DIMENSIONS)
        self.blocks = [
            np.ascontiguousarray(block) for block in np.hsplit(rotated, offsets)
        ]
        squared_norms = [np.square(block).sum(axis=1) for block in self.blocks]
        self.norms_so_far = np.sqrt(np.cumsum(squared_norms, axis=0))


class TopKSearch:
    """Track the top `k` candidates for each query by inner product, breaking ties by smaller id.

    A pair is pruned when it falls `z_score` standard errors below its query's k-th best score, or
    below the known lower bound in `min_scores`. An infinite `z_score` disables early pruning and
    makes the search exact. `blocks_read` counts the blocks evaluated across all pairs.
    """

    def __init__(
        self,
        queries: VectorBlocks,
        candidates: VectorBlocks,
        k: int,
        z_score: float,
        min_scores: np.ndarray,
    ):
        self._queries = queries
        self._candidates = candidates
        self._to_beat = min_scores
        self._scores = np.full((len(queries.ids), k), -np.inf)
        self._ids = np.full((len(queries.ids), k), _NO_ID)
        dimensions = queries.original.shape[1]
        self._margins = [
            math.tanh(z_score * math.sqrt(1 / (n_scanned - 2) - 1 / (dimensions - 2)))
            for n_scanned in range(BLOCK_DIMENSIONS, dimensions, BLOCK_DIMENSIONS)
        ] + [0.0]
        self._queries_per_tile = (
            _VALUES_PER_TILE // (_CANDIDATES_PER_TILE * dimensions) + 1
        )
        self.blocks_read = 0

    def turn_to(self, candidates: VectorBlocks) -> None:
        """Switch to a new candidate set, keeping the current top-k results."""
        self._candidates = candidates

    def scan(self, query_rows: np.ndarray, candidate_rows: np.ndarray) -> Self:
        """Search the given candidate rows for the given query rows, in tiles of bounded size."""
        for candidate_start in range(0, len(candidate_rows), _CANDIDATES_PER_TILE):
            candidate_tile = candidate_rows[
                candidate_start : candidate_start + _CANDIDATES_PER_TILE
            ]
            for query_start in range(0, len(query_rows), self._queries_per_tile):
                query_tile = query_rows[
                    query_start : query_start + self._queries_per_tile
                ]
                self._keep_best(*self._survivors(query_tile, candidate_tile))
        return self

    def results(self) -> list[np.ndarray]:
        """Return query ids, candidate ids and scores, with one entry per neighbour found."""
        rows, ranks = np.nonzero(self._scores > -np.inf)
        return [
            self._queries.ids[rows],
            self._ids[rows, ranks],
            self._scores[rows, ranks],
        ]

    def _survivors(
        self, query_tile: np.ndarray, candidate_tile: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate row indices of the pairs not pruned at any block."""
        queries = self._queries
        candidates = self._candidates
        min_scores = np.maximum(self._scores[query_tile, -1], self._to_beat[query_tile])
        min_scores /= queries.norms[query_tile]
        thresholds = (
            (min_scores[:, None] / candidates.norms[candidate_tile])
            .clip(-1, 1)
            .astype(np.float32)
            .ravel()
        )
        pairs, products = np.arange(len(thresholds)), np.zeros(
            len(thresholds), np.float32
        )
        for block, margin in enumerate(self._margins):
            block_products, norms = self._read_block(
                block, query_tile, candidate_tile, pairs
            )
            products += block_products
            self.blocks_read += len(pairs)
            if margin < 1:
                min_cosine = (thresholds - margin) / (
                    1 - thresholds * margin
                ) - _TOLERANCE
                unpruned = np.flatnonzero(products >= min_cosine * norms)
                pairs, thresholds, products = (
                    a.take(unpruned) for a in (pairs, thresholds, products)
                )
            if not len(pairs):
                break
        return (
            query_tile[pairs // len(candidate_tile)],
            candidate_tile[pairs % len(candidate_tile)],
        )

    def _read_block(
        self,
        block: int,
        query_tile: np.ndarray,
        candidate_tile: np.ndarray,
        pairs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's inner product for one block and its product of cumulative norms."""
        queries = self._queries.blocks[block][query_tile]
        candidates = self._candidates.blocks[block][candidate_tile]
        query_norms = self._queries.norms_so_far[block][query_tile]
        candidate_norms = self._candidates.norms_so_far[block][candidate_tile]
        if len(pairs) > _DENSITY_THRESHOLD * len(query_tile) * len(candidate_tile):
            return (queries @ candidates.T).take(pairs), np.outer(
                query_norms, candidate_norms
            ).take(pairs)
        left, right = np.divmod(pairs, len(candidate_tile))
        products = np.einsum(
            "ij,ij->i", queries.take(left, 0), candidates.take(right, 0)
        )
        return products, query_norms.take(left) * candidate_norms.take(right)

    def _keep_best(self, left: np.ndarray, right: np.ndarray) -> None:
        """Score pairs on the original vectors and merge them into each query's top k."""
        not_self_match = self._queries.ids[left] != self._candidates.ids[right]
        left = left[not_self_match]
        right = right[not_self_match]
        # Sum in a fixed order so that equal vectors get equal scores wherever they are stored.
        exact_scores = (
            self._queries.original[left] * self._candidates.original[right]
        ).cumsum(1)[:, -1]
        affected_rows = np.unique(left)
        k = self._ids.shape[1]
        rows = np.concatenate([np.repeat(affected_rows, k), left])
        scores = np.concatenate([self._scores[affected_rows].ravel(), exact_scores])
        ids = np.concatenate(
            [self._ids[affected_rows].ravel(), self._candidates.ids[right]]
        )
        order = np.lexsort((ids, -scores, rows))
        top_k = order[
            np.searchsorted(rows[order], affected_rows)[:, None] + np.arange(k)
        ]
        self._scores[affected_rows], self._ids[affected_rows] = (
            scores[top_k],
            ids[top_k],
        )
