"""Detect alternating swing highs and lows in a price series (ZigZag).

The scan over closes is a state machine that tracks the `side` (1 seeks a high, -1 a low) and the
current extreme. Scans that start a day in different states converge quickly, so each day reduces
to a small state transition table. The tables are built in parallel, and only they are folded
sequentially per contract. Each day is then scanned in parallel from its resolved start state.
"""

import bisect
import itertools
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import to_millionths
from barwright.operators.chunked import (
    DAY_KEY,
    PRECEDING_FRAME,
    propagate_chunk_state,
    pack_days,
)

# Sentinel index for an extreme carried over from an earlier day.
PRIOR_DAY_INDEX = -1


class DayTransition(NamedTuple):
    """The end state of a day that starts on `side` with an extreme of at least `from_level`."""

    side: int
    from_level: int
    extreme: int
    side_after: int


def swing_points(bars: DataFrame, reversal: Fraction = Fraction(1, 100)) -> DataFrame:
    """Find each contract's alternating highs and lows, confirmed by a retracement of `reversal`."""

    @pandas_udf("array<array<bigint>>")
    def compute_transitions_udf(daily_closes: pd.Series) -> pd.Series:
        return daily_closes.map(
            lambda closes: list(
                map(list, compute_day_transitions(closes.tolist(), reversal))
            )
        )

    @pandas_udf("array<array<int>>")
    def find_swings_udf(
        daily_closes: pd.Series, levels: pd.Series, sides: pd.Series
    ) -> pd.Series:
        day_inputs = zip(daily_closes, levels.tolist(), sides.tolist(), strict=True)
        return pd.Series(
            [
                find_confirmed_swings(closes.tolist(), *state, reversal)
                for closes, *state in day_inputs
            ]
        )

    scaled_bars = bars.select("*", *alias_exprs(units=to_millionths("close_price")))
    packed_days = pack_days(scaled_bars, "close_price", "units")
    end_state = (
        "named_struct('side', int(o[3]), 'level', bars[o[2]].units, 'bar', bars[o[2]])"
    )
    transitions = packed_days.withColumn(
        "outcomes", compute_transitions_udf("bars.units")
    ).selectExpr(
        *DAY_KEY,
        "bars[0] AS first_bar",
        "transform(outcomes, o -> named_struct('side', o[0], 'from_level', o[1],"
        f" 'after', if(o[2] = {PRIOR_DAY_INDEX}, NULL, {end_state}))) AS outcomes",
    )
    matches_state = "o -> o.side = state.side AND o.from_level <= state.level"
    # Closes are positive, so an initial level of zero makes the first bar the extreme.
    start_states = propagate_chunk_state(
        transitions,
        series="contract",
        chunk=["trade_date"],
        initial="named_struct('side', 1, 'level', 0L, 'bar', chunks[0].first_bar)",
        step=f"nvl(element_at(filter(chunk.outcomes, {matches_state}), -1).after, state)",
    )
    swing_struct = (
        "struct(nvl(get(bars, at[0]), state.bar) AS extreme, bars[at[1]] AS confirming)"
    )
    over_prior_days = (
        f"OVER (PARTITION BY contract ORDER BY trade_date {PRECEDING_FRAME})"
    )
    return (
        packed_days.join(start_states, DAY_KEY)
        .withColumn("pairs", find_swings_udf("bars.units", "state.level", "state.side"))
        .selectExpr(*DAY_KEY, f"transform(pairs, at -> {swing_struct}) AS swings")
        .selectExpr("*", f"nvl(sum(size(swings)) {over_prior_days}, 0) AS n_before")
        .selectExpr("contract", "n_before", "posexplode(swings) AS (place, swing)")
        .selectExpr(
            "contract",
            "n_before + place + 1 AS swing_no",
            "if((n_before + place) % 2 = 0, 'HIGH', 'LOW') AS kind",
            "swing.extreme.bar_time",
            "swing.extreme.close_price",
            "swing.confirming.bar_time AS confirmed_at",
        )
    )


def find_confirmed_swings(
    closes: list[int], level: int, side: int, reversal: Fraction
) -> list[list[int]]:
    """Return [extreme index, confirming bar index] for each swing confirmed during the day."""
    swings, extreme_idx = [], PRIOR_DAY_INDEX
    for idx, new_side in _iter_extremes(closes, 0, level, side, reversal):
        if new_side != side:
            swings.append([extreme_idx, idx])
        extreme_idx, side = idx, new_side
    return swings


def compute_day_transitions(
    closes: list[int], reversal: Fraction
) -> list[DayTransition]:
    """Build a day's transition table, mapping every start state to its end state.

    For each side, a transition applies up to the next transition's `from_level`. The first bar
    to change the state either breaks the current extreme or confirms it, so it is a new intraday
    high or low. After that bar, the start state no longer matters.
    """
    running_extremes = {
        1: [*itertools.accumulate(closes, max)],
        -1: [*itertools.accumulate(closes, min)],
    }
    end_state_cache: dict[tuple[int, int], tuple[int, int]] = {}

    def resolve_end_state(state: tuple[int, int]) -> tuple[int, int]:
        path = [state]
        next_states = _iter_extremes(
            closes, state[0] + 1, closes[state[0]], state[1], reversal
        )
        while path[-1] not in end_state_cache and (
            next_state := next(next_states, None)
        ):
            path.append(next_state)
        end_state_cache.update(
            dict.fromkeys(path, end_state_cache.get(path[-1], path[-1]))
        )
        return end_state_cache[state]

    def iter_transitions(side: int) -> Iterator[DayTransition]:
        trigger_ratio = 1 - side * reversal
        breakout_keys = [side * close for close in running_extremes[side]]
        reversal_keys = [
            -side * close * trigger_ratio.denominator
            for close in running_extremes[-side]
        ]
        thresholds = {
            math.floor(close / trigger_ratio) for close in set(running_extremes[-side])
        }
        thresholds.update(running_extremes[side])
        prev_end_state = None
        for level in sorted(
            {0, *thresholds, *(threshold + 1 for threshold in thresholds)}
        ):
            first_breakout = bisect.bisect_right(breakout_keys, side * level), side
            first_reversal = (
                bisect.bisect_left(
                    reversal_keys, -side * level * trigger_ratio.numerator
                ),
                -side,
            )
            first_change = min(first_breakout, first_reversal)
            end_state = (
                resolve_end_state(first_change)
                if first_change[0] < len(closes)
                else (PRIOR_DAY_INDEX, side)
            )
            if end_state != prev_end_state:
                yield DayTransition(side, level, *end_state)
            prev_end_state = end_state

    return [*iter_transitions(1), *iter_transitions(-1)]


def _iter_extremes(
    closes: list[int], start: int, level: int, side: int, reversal: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield the index and resulting side of each new extreme, scanning from index `start`."""
    numerator, denominator = reversal.as_integer_ratio()
    for idx in range(start, len(closes)):
        signed_move = side * (closes[idx] - level)
        if signed_move > 0 or -signed_move * denominator >= level * numerator:
            side = side if signed_move > 0 else -side
            level = closes[idx]
            yield idx, side
