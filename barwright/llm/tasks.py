"""Helpers for code that runs in Spark's Python workers."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SLICE_BYTES = 2 * 2**20


def cache_per_worker[Data, Built](
    spark: SparkSession, factory: Callable[[Data], Built], data: Data
) -> Callable[[], Built]:
    """Return a getter for tasks that lazily computes `factory(data)` once per worker process.

    `data` is broadcast, so it must be small and of fixed size, like a vocabulary. The result,
    including its internal caches, is stored on the broadcast value, which a worker retains
    for as long as its tasks use it.
    """
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_create() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_create


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of a few megabytes each, without splitting any text.

    Nulls become empty strings. Spark strings can contain invalid UTF-8 bytes, which are
    replaced with U+FFFD.
    """
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(byte_lengths) // _SLICE_BYTES)) + 1
    for start, end in itertools.pairwise([0, *boundaries.tolist(), len(texts)]):
        yield _as_valid_utf8(texts[start:end].fill_null(""))


def _as_valid_utf8(texts: pa.Array) -> pa.Array:
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        raw_texts = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], texts.type
        )
    return texts


def iter_texts(texts: pa.Array) -> Iterator[str]:
    """Yield each text without materializing the whole batch as Python strings."""
    for text_slice in iter_text_slices(texts):
        yield from text_slice.to_pylist()
