"""Count and locate text units (code points, words or lines) using content-defined chunking.

A rolling hash over a 16-byte window picks the chunk boundaries, so a passage is chunked the same
way at any offset. The number of unit boundaries inside each chunk is cached by chunk content. A
text's unit count is the sum of these counts plus the units that start on a chunk boundary. Prefix
sums identify the single chunk that must be scanned to locate a given unit.
"""

import numpy as np
import pyarrow as pa

from barwright.llm import ragged
from barwright.llm.memo import MemoCache

MEAN_CHUNK_BYTES = 256
MAX_CHUNK_BYTES = 2_048

_WINDOW_BYTES = 16
_CACHE_BYTES = 64 * 2**20
_GEAR_TABLE = np.random.default_rng(0).integers(2**16, size=256, dtype=np.uint16)
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Predicates for whether a unit starts at a UTF-8 byte, given the previous byte. A word includes
# its trailing whitespace, and a line its line feed. A text's first byte always starts a unit.
UNITS = {
    "code_point": lambda prev, curr: curr >> 6 != 0b10,
    "word": lambda prev, curr: _IS_WHITESPACE[prev] & ~_IS_WHITESPACE[curr],
    "line": lambda prev, curr: prev == ord("\n"),
}


def find_chunk_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the chunk offsets for concatenated texts. Each text is chunked independently."""
    hashes = _GEAR_TABLE.take(data)
    window = 1
    while window < _WINDOW_BYTES:
        hashes[window:] += hashes[:-window] << window
        window *= 2
    candidates = np.flatnonzero(hashes < 2**16 // MEAN_CHUNK_BYTES)
    candidates = candidates[
        candidates - bounds[np.searchsorted(bounds, candidates, "right") - 1]
        >= _WINDOW_BYTES
    ]
    # In a run of identical bytes, all positions are candidates or none are. Either way, the run
    # is split into fixed-size chunks.
    offsets = np.union1d(
        candidates[np.diff(candidates, prepend=0) >= _WINDOW_BYTES], bounds
    )
    oversized = np.flatnonzero(np.diff(offsets) > MAX_CHUNK_BYTES)
    forced_offsets = (
        np.arange(offsets[i], offsets[i + 1], MAX_CHUNK_BYTES) for i in oversized
    )
    return np.unique(np.concatenate([offsets, *forced_offsets]))


class ChunkCountCache(MemoCache[int]):
    """Per-worker cache of the number of units starting inside each chunk, for one of `UNITS`."""

    def __init__(self, unit: str, capacity: int = _CACHE_BYTES):
        super().__init__(self._summarize, capacity)
        self.begins_unit = UNITS[unit]

    def inner_starts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a unit, excluding the first byte of each chunk."""
        is_start = self.begins_unit(np.roll(data, 1), data)
        is_start[bounds[:-1]] = False
        return is_start

    def _summarize(self, chunks: list[bytes]) -> list[int]:
        data, bounds = ragged.flatten(pa.array(chunks, pa.large_binary()))
        return np.add.reduceat(
            self.inner_starts(data, bounds), bounds[:-1], dtype="i4"
        ).tolist()


class ChunkIndex:
    """Chunk index over a batch of non-null texts. `n_units` holds each text's unit count."""

    def __init__(self, texts: pa.Array, cache: ChunkCountCache):
        self._summaries = cache
        data, self._bounds = ragged.flatten(texts)
        self._cuts = find_chunk_offsets(data, self._bounds)
        self._chunks = ragged.cut(data, self._cuts)
        chunk_starts = self._cuts[:-1]
        self._seams = cache.begins_unit(data[chunk_starts - 1], data[chunk_starts])
        self._seams |= np.isin(chunk_starts, self._bounds)
        counts, indices = cache.look_up(self._chunks)
        inner_counts = np.array(counts, np.int64)[indices.to_numpy()]
        self._before_chunk = ragged.sizes_to_offsets(inner_counts + self._seams)
        self._before_text = self._before_chunk[
            np.searchsorted(self._cuts, self._bounds)
        ]
        self.n_units = np.diff(self._before_text)

    def byte_offsets(self, unit_counts: np.ndarray) -> np.ndarray:
        """Return the byte length of the first `unit_counts` units of each text."""
        offsets = np.diff(self._bounds)
        in_range = np.flatnonzero(unit_counts < self.n_units)
        targets = self._before_text[in_range] + unit_counts[in_range]
        chunk_ids = np.searchsorted(self._before_chunk, targets, "right") - 1
        data, bounds = ragged.flatten(self._chunks.take(chunk_ids))
        is_start = self._summaries.inner_starts(data, bounds)
        is_start[bounds[:-1]] = self._seams[chunk_ids]
        starts = np.flatnonzero(is_start)
        target_starts = starts[
            np.searchsorted(starts, bounds[:-1])
            + targets
            - self._before_chunk[chunk_ids]
        ]
        offsets[in_range] = (
            self._cuts[chunk_ids] + target_starts - bounds[:-1] - self._bounds[in_range]
        )
        return offsets
