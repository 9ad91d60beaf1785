"""A bounded memoization cache for byte strings that recur across texts."""

from collections.abc import Callable, Sequence

import pyarrow as pa

# Approximate Python memory overhead per entry, excluding the key bytes.
_BYTES_PER_ENTRY = 140


class MemoCache[Value]:
    """Caches the result of `compute` for each byte string, using about `capacity` bytes.

    Keys are looked up by hash and then compared byte by byte, so collisions cost time but never
    affect results. Each time half the capacity fills up, entries that were not accessed during
    that period are evicted.
    """

    def __init__(
        self, compute: Callable[[list[bytes]], Sequence[Value]], capacity: int
    ):
        self._compute = compute
        self._capacity = capacity
        self._recent: dict[bytes, Value] = {}
        self._older: dict[bytes, Value] = {}
        self._size = 0
        self.n_computed = 0

    def look_up(self, keys: pa.Array) -> tuple[list[Value], pa.Array]:
        """Return the values for the distinct keys, and each input key's index into them."""
        if 2 * self._size > self._capacity:
            self._older, self._recent, self._size = self._recent, {}, 0
        encoded = keys.dictionary_encode()
        distinct_keys = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._recent.get, distinct_keys))
        misses = [i for i, value in enumerate(values) if value is None]
        for i in misses:
            values[i] = self._older.pop(distinct_keys[i], None)
        if uncached := [i for i in misses if values[i] is None]:
            for i, value in zip(
                uncached,
                self._compute([distinct_keys[j] for j in uncached]),
                strict=True,
            ):
                values[i] = value
            self.n_computed += len(uncached)
        added_keys = [distinct_keys[i] for i in misses]
        self._recent.update(zip(added_keys, [values[i] for i in misses], strict=True))
        self._size += _BYTES_PER_ENTRY * len(added_keys) + sum(map(len, added_keys))
        return values, encoded.indices
