"""Partition vectors into cells by direction and norm, and compute score bounds per cell.

Each inverted list holds the vectors closest to one centroid by cosine similarity. Inner products
also scale with norm, so each list is split into cells of similar norm. The minimum and maximum
norm and angle over all rows of a cell then bound its inner products with any query.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from barwright.llm.dimension_scan import normalize_vectors

_VALUES_PER_STEP = 2**22
_K_MEANS_PASSES = 12
_CELLS_PER_DOUBLING = 2
# Allows for rounding error in angles computed from single-precision cosines.
_TOLERANCE = 2e-3


@dataclass(frozen=True)
class Quantizer:
    """Coarse quantizer: a random rotation and the list centroids in the rotated space."""

    rotation: np.ndarray
    centroids: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int, seed: int) -> "Quantizer":
        """Fit centroids with spherical k-means. Empty clusters keep their previous centroid."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2))[0].astype(
            np.float32
        )
        points = np.unique(normalize_vectors(sample)[0], axis=0) @ rotation
        centroids = rng.permutation(points)[:n_lists]
        for _ in range(_K_MEANS_PASSES):
            sums = np.zeros_like(centroids)
            np.add.at(
                sums, cls(rotation, centroids).nearest_lists(points, 1)[:, 0], points
            )
            is_nonempty = sums.any(axis=1)
            centroids[is_nonempty] = normalize_vectors(sums[is_nonempty])[0]
        return cls(rotation, centroids)

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors and apply the rotation."""
        return normalize_vectors(vectors)[0] @ self.rotation

    def nearest_lists(self, rotated: np.ndarray, n: int) -> np.ndarray:
        """Return the ids of the `n` nearest lists for each rotated unit vector, unordered."""

        def find_nearest(batch: np.ndarray) -> np.ndarray:
            cosines = batch @ self.centroids.T
            return (
                cosines.argmax(1)[:, None]
                if n == 1
                else cosines.argpartition(-n)[:, -n:].copy()
            )

        n_batches = len(rotated) * len(self.centroids) // _VALUES_PER_STEP + 1
        return np.concatenate(
            [find_nearest(batch) for batch in np.array_split(rotated, n_batches)]
        )

    def place(self, vectors: np.ndarray) -> dict[str, np.ndarray]:
        """Return each vector's `cell`, `norm` and centroid `angle`. High-norm cells sort first."""
        unit_vectors, norms = normalize_vectors(vectors)
        rotated = unit_vectors @ self.rotation
        norms = np.nan_to_num(norms)
        list_ids = self.nearest_lists(rotated, 1)[:, 0]
        cosines = np.einsum(
            "ij,ij->i", rotated, self.centroids[list_ids], dtype=np.float64
        )
        norm_bucket = np.rint(np.log2(norms) * _CELLS_PER_DOUBLING).astype(np.int64)
        return {
            "cell": -norm_bucket << 32 | list_ids,
            "norm": norms,
            "angle": np.arccos(cosines.clip(-1, 1)),
        }


def cells_to_list_ids(cells: np.ndarray) -> np.ndarray:
    """Extract the inverted list id from each cell id."""
    return cells & (2**32 - 1)


class CellBounds(NamedTuple):
    """Norm and angle ranges of every non-empty cell, sorted by `cell`."""

    cell: np.ndarray
    min_norm: np.ndarray
    max_norm: np.ndarray
    min_angle: np.ndarray
    max_angle: np.ndarray

    def reach(
        self, cells: np.ndarray, cosines: np.ndarray, kinship: float
    ) -> np.ndarray:
        """Return an upper bound on the inner product of each cell's rows with a unit query.

        `cosines` holds the query-to-centroid similarities. The query and each row also have a
        residual orthogonal to the centroid. The bound holds for rows whose residual has a cosine
        similarity of at most `kinship` with the query's, so a value of 1 covers all rows.
        """
        indices = self.cell.searchsorted(cells)
        parallel = cosines.astype(np.float64).clip(-1, 1)
        orthogonal = kinship * np.sqrt(1 - parallel**2)
        angle = np.arctan2(orthogonal, parallel).clip(
            self.min_angle[indices], self.max_angle[indices]
        )
        max_cosine = parallel * np.cos(angle) + orthogonal * np.sin(angle) + _TOLERANCE
        return max_cosine * np.where(
            max_cosine > 0, self.max_norm[indices], self.min_norm[indices]
        )
