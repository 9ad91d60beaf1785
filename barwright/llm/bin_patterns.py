"""Bin packing over a histogram of item lengths.

Items of equal length are interchangeable, so a solution is a list of patterns with repeat
counts. Solution size and running time depend on the bin capacity, not on the number of items.
"""

import bisect
from collections import Counter
from operator import attrgetter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """`repeats` identical bins, each with `runs` of (length, copies) and free capacity `room`."""

    runs: tuple[tuple[int, int], ...]
    repeats: int
    room: int


def plan_bins(counts: dict[int, int], capacity: int) -> list[BinPattern]:
    """Apply the dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: dict[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction and return the fixed bins and remaining items.

    A set of items A dominates a set B if B can be partitioned into subsets that are each no longer
    than a distinct item of A. If a set containing an item dominates all other feasible sets with
    that item, it is a bin in some optimal packing. Removing items cannot create new feasible sets,
    so the bin is repeated as often as the counts allow. Iterates until no more bins can be fixed.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed: list[BinPattern] = []
    n_fixed = -1
    while len(fixed) > n_fixed:
        n_fixed = len(fixed)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length] and (
                items := _find_dominant_set(length, remaining, capacity)
            ):
                runs = tuple(Counter(items).items())
                repeats = min(int(remaining[item]) // copies for item, copies in runs)
                np.subtract.at(remaining, items, repeats)
                fixed.append(BinPattern(runs, repeats, capacity - sum(items)))
    return fixed, {
        length: int(remaining[length]) for length in np.flatnonzero(remaining).tolist()
    }


def _find_dominant_set(
    length: int, remaining: np.ndarray, capacity: int
) -> list[int] | None:
    """Return a dominant set of an item of `length` and up to two others, or None if not found."""
    free_space = capacity - length
    available = remaining[: free_space + 1].copy()
    if length <= free_space:
        available[length] -= 1
    if available[free_space]:
        return [length, free_space]

    candidates = np.repeat(np.arange(free_space + 1), np.minimum(available, 3))
    if not len(candidates):
        return [length]
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None

    # Pair each candidate with the longest earlier one that fits; these pairs dominate all others.
    partner_ends = np.minimum(
        np.searchsorted(candidates, free_space - candidates, "right"),
        np.arange(len(candidates)),
    )
    partners = np.where(partner_ends > 0, candidates[partner_ends - 1], 0)
    longest = int(candidates[-1])
    partner = int(partners[-1])
    if not np.all((candidates + partners <= longest) | (partners <= partner)):
        return None
    return [length, longest, partner] if partner else [length, longest]


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in, batching identical bins."""
    sort_key = attrgetter("room")
    bins: list[BinPattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect.bisect_left(bins, length, key=sort_key)
            best_fit = (
                bins.pop(index)
                if index < len(bins)
                else BinPattern((), remaining, capacity)
            )
            copies = min(best_fit.room // length, remaining)
            repeats = min(best_fit.repeats, remaining // copies)
            runs = (*best_fit.runs, (length, copies))
            bisect.insort(
                bins,
                BinPattern(runs, repeats, best_fit.room - copies * length),
                key=sort_key,
            )
            if best_fit.runs and repeats < best_fit.repeats:
                bisect.insort(
                    bins,
                    best_fit._replace(repeats=best_fit.repeats - repeats),
                    key=sort_key,
                )
            remaining -= copies * repeats
    return bins
