"""Merge the token end offsets of two tokenizations of the same bytes, in independent segments.

Uses the Merge Path algorithm (Odeh et al., 2012). Merging two sorted lists traces a path through
their grid, whose n-th step lies on the n-th diagonal and can be found by binary search. The path
can therefore be split into balanced segments up front, and the segments merged in parallel.

A link is the byte range between two consecutive end offsets, where one A token and one B token
overlap. An end offset shared by both tokenizations closes an alignment group.
"""

import bisect
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from barwright.llm import ragged

# Delimiters in serialized groups: between ids of one side, between A and B ids, and after a group.
SEPARATORS = ",|;"

# All segments of a batch are merged at once, with the segment index packed above the offset bits.
_OFFSET_BITS = 40


def split_path(
    a_ends: np.ndarray, b_ends: np.ndarray, max_steps: int
) -> list[tuple[int, int]]:
    """Return the number of A and B ends before each evenly spaced split, including both endpoints.

    A split that would separate two equal end offsets is moved forward by one step.
    """
    n_a, n_b = len(a_ends), len(b_ends)

    def find_intersection(diagonal: int) -> tuple[int, int]:
        def is_past_path(a_index: int) -> bool:
            return a_ends[a_index] > b_ends[diagonal - 1 - a_index]

        a = bisect.bisect_left(
            range(min(diagonal, n_a)), True, max(diagonal - n_b, 0), key=is_past_path
        )
        b = diagonal - a
        return a, b + int(a > 0 and b < n_b and a_ends[a - 1] == b_ends[b])

    n_segments = -(-(n_a + n_b) // max_steps)
    inner_splits = (
        find_intersection((n_a + n_b) * i // n_segments) for i in range(1, n_segments)
    )
    return [(0, 0), *inner_splits, (n_a, n_b)]


class Tokenization(NamedTuple):
    """One tokenization of a batch of segments.

    Consecutive `bounds` delimit a segment's `ids`: the tokens that end in it (its own tokens), plus
    one that is still open at its end. `starts` holds the byte offset of each segment's first token,
    and `widths` holds the byte length of every token in the vocabulary.
    """

    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    widths: np.ndarray

    def own(self, values: np.ndarray) -> np.ndarray:
        """Filter per-token values to the tokens that end within their segment."""
        return np.delete(values, self.bounds[1:] - 1)

    def own_bounds(self) -> np.ndarray:
        """Return the segment boundaries within the output of `own`."""
        return self.bounds - np.arange(len(self.bounds))

    def ends(self) -> np.ndarray:
        """Return the end offsets of each segment's own tokens, increasing across segments."""
        offsets = ragged.sizes_to_offsets(self.widths.take(self.ids))
        base_offsets = self.starts + (np.arange(len(self.starts)) << _OFFSET_BITS)
        shifts = np.repeat(
            base_offsets - offsets[self.bounds[:-1]], np.diff(self.bounds)
        )
        return self.own(offsets[1:] + shifts)


class Overlaps:
    """Ordered links of a batch of segments. Segment n spans `bounds[n]` to `bounds[n + 1]`.

    `a_done` and `b_done` count the own tokens, across all segments, that end before each link ends.
    """

    def __init__(self, a: Tokenization, b: Tokenization):
        self.a, self.b = a, b
        steps = np.concatenate([a.ends() << 1, b.ends() << 1 | 1])
        # The stable sort detects the two sorted runs and merges them in one pass.
        steps.sort(kind="stable")
        is_duplicate = np.zeros(len(steps) + 1, bool)
        is_duplicate[1:-1] = steps[1:] ^ steps[:-1] == 1
        unique_indices = np.flatnonzero(~is_duplicate[:-1])
        self.b_done = ragged.sizes_to_offsets(steps & 1).take(unique_indices)
        self.a_done = unique_indices - self.b_done
        self.closes_group = is_duplicate[1:].take(unique_indices)
        self.bounds = unique_indices.searchsorted(a.own_bounds() + b.own_bounds())

    def pieces(self) -> np.ndarray:
        """Return the segment index of each link."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token ids of each link."""
        segments = self.pieces()
        return self.a.ids.take(self.a_done + segments), self.b.ids.take(
            self.b_done + segments
        )

    def fragments(self, id_strings: pa.Array) -> list[pa.Array]:
        """Serialize each segment's groups as four fragments to combine with adjacent segments.

        These are the A ids of its first closed group, the rest through its last closed group, and
        the A ids and B ids of the group left open. `id_strings` comes from `numeral_table`.
        """
        a_bounds = self.a.own_bounds()
        b_bounds = self.b.own_bounds()
        a_group_ends, b_group_ends = (
            counts[self.closes_group] + 1 for counts in (self.a_done, self.b_done)
        )
        a_sizes = np.diff(
            np.sort(np.concatenate([a_group_ends, a_bounds]), kind="stable")
        )
        b_sizes = np.diff(
            np.sort(np.concatenate([b_group_ends, b_bounds]), kind="stable")
        )
        is_b = np.tile([False, True], len(a_sizes)).repeat(
            np.stack([a_sizes, b_sizes], 1).ravel()
        )
        codes = np.empty(len(is_b), np.int32)
        codes[~is_b] = _build_token_codes(self.a, a_group_ends, SEPARATORS.index("|"))
        codes[is_b] = _build_token_codes(self.b, b_group_ends, SEPARATORS.index(";"))

        n_closed = a_group_ends.searchsorted(a_bounds, "right")
        a_group_ends = np.append(0, a_group_ends)
        b_group_ends = np.append(0, b_group_ends)
        a_start, b_start = a_bounds[:-1], b_bounds[:-1]
        a_last = np.maximum(a_group_ends[n_closed[1:]], a_start)
        b_last = np.maximum(b_group_ends[n_closed[1:]], b_start)
        a_first = a_group_ends.take(n_closed[:-1] + 1, mode="clip").clip(
            a_start, a_last
        )
        starts = [
            a_start + b_start,
            a_first + b_start,
            a_last + b_last,
            a_bounds[1:] + b_last,
        ]
        parts = ragged.lookup_and_concat(
            id_strings, codes, np.append(np.stack(starts, 1), len(codes))
        )
        return [parts[i :: len(starts)] for i in range(len(starts))]


def numeral_table(vocab_size: int) -> pa.Array:
    """Build a lookup table of every token id in decimal, followed by each of the `SEPARATORS`."""
    id_strings = [
        f"{token_id}{separator}"
        for token_id in range(vocab_size)
        for separator in SEPARATORS
    ]
    return pa.array(id_strings, pa.large_binary())


def _build_token_codes(
    tokens: Tokenization, group_ends: np.ndarray, separator_index: int
) -> np.ndarray:
    codes = tokens.own(tokens.ids).astype(np.int32) * len(SEPARATORS)
    codes[group_ends - 1] += separator_index
    return codes
