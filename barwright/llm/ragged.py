"""Zero-copy conversion between variable-length Arrow columns and flat NumPy arrays with offsets.

Value n of a column is `data[offsets[n] : offsets[n + 1]]`.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def flatten(
    values: pa.Array, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat data and offsets of a string or binary array, viewed as `dtype`."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    data = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return data, (offsets - offsets[0]) // data.itemsize


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Split `data` into binary values delimited by consecutive offsets."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def lookup_and_concat(
    table: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.LargeBinaryArray:
    """Look up `indices` in `table` and concatenate the results between consecutive offsets."""
    data, byte_offsets = flatten(table.take(indices))
    return cut(data, byte_offsets[offsets])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert value sizes to cumulative offsets, starting at 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def segment_sums(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(data)[offsets])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices, each exceeding `limit` by at most its first row's size."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(sizes)])
    )
