"""Resample time bars into volume bars.

Each group boundary depends on all preceding bars, but the work is still split by trading day:

1. For each day, compute the end state for every bar that could close the carried-over group.
   Only bars that start within the day's first `group_volume` of volume are candidates.
2. Scan each contract's transition tables in date order to get each day's carried-over volume.
3. Assign group numbers to each day's bars from that start state.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import MILLION, to_millionths, ohlcv_aggregates
from barwright.operators.chunked import DAY_KEY, pack_days
from barwright.schemas import OHLCV_FIELDS

_DAY_TRANSITION_SCHEMA = (
    "total bigint, reached array<bigint>, closed array<bigint>, left_open array<bigint>"
)
_DAY_START_STATE_SCHEMA = (
    "contract string, trade_date date, closed bigint, open_units bigint"
)


def volume_bars(bars: DataFrame, group_volume: int = 10_000) -> DataFrame:
    """Aggregate each contract's bars into groups that close when volume reaches `group_volume`.

    Bars are never split and excess volume does not carry into the next group. The last group
    may be incomplete.
    """
    threshold = group_volume * MILLION

    @pandas_udf(_DAY_TRANSITION_SCHEMA)
    def compute_transitions_udf(daily_units: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [_compute_day_transitions(units, threshold) for units in daily_units]
        )

    @pandas_udf("array<bigint>")
    def count_prior_groups_udf(
        daily_units: pd.Series, open_units: pd.Series
    ) -> pd.Series:
        day_inputs = zip(daily_units, open_units, strict=True)
        return pd.Series(
            [
                _count_prior_groups(units, carryover, threshold)
                for units, carryover in day_inputs
            ]
        )

    # A bar at or above the threshold always closes its group, so capping it preserves boundaries.
    capped_units = to_millionths(f"least(volume, {group_volume})")
    packed_days = pack_days(
        bars.select("*", *alias_exprs(units=capped_units)), *OHLCV_FIELDS, "units"
    )

    start_states = (
        packed_days.select(*DAY_KEY, compute_transitions_udf("bars.units").alias("day"))
        .select(*DAY_KEY, "day.*")
        .repartition("contract")
        .sortWithinPartitions(*DAY_KEY)
        .mapInPandas(
            partial(_compute_day_start_states, threshold), _DAY_START_STATE_SCHEMA
        )
    )
    return (
        packed_days.join(start_states, DAY_KEY)
        .withColumn("closed_today", count_prior_groups_udf("bars.units", "open_units"))
        .selectExpr("contract", "closed", "inline(arrays_zip(bars, closed_today))")
        .selectExpr("contract", "closed + closed_today + 1 AS group_no", "bars.*")
        .groupBy("contract", "group_no")
        .agg(
            *alias_exprs(
                start_time="min(bar_time)",
                end_time="max(bar_time)",
                **ohlcv_aggregates(),
            )
        )
    )


def _compute_day_transitions(units: np.ndarray, threshold: int) -> dict:
    """Compute the day's closed group count and leftover volume for each possible first boundary."""
    cumulative_units = np.cumsum(units)
    bar_indices = np.arange(len(cumulative_units))
    next_boundary = np.searchsorted(cumulative_units, cumulative_units + threshold)
    last_boundary = np.where(
        next_boundary < len(cumulative_units), next_boundary, bar_indices
    )
    n_later_groups = (last_boundary > bar_indices).astype(np.int64)
    # Pointer jumping finds each bar's last group boundary in a logarithmic number of iterations.
    while not np.array_equal(last_boundary[last_boundary], last_boundary):
        n_later_groups += n_later_groups[last_boundary]
        last_boundary = last_boundary[last_boundary]
    is_candidate = (units > 0) & (cumulative_units - units < threshold)
    return {
        "total": cumulative_units[-1],
        "reached": cumulative_units[is_candidate],
        "closed": n_later_groups[is_candidate] + 1,
        "left_open": cumulative_units[-1]
        - cumulative_units[last_boundary[is_candidate]],
    }


def _compute_day_start_states(
    threshold: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Yield the closed group count and carried-over volume at the start of each day.

    The input must be sorted by contract and trade date.
    """
    contract, n_closed, open_units = None, 0, 0
    for batch in batches:
        start_states = []
        for day in batch.itertuples():
            if day.contract != contract:
                contract = day.contract
                n_closed = 0
                open_units = 0
            start_states.append((contract, day.trade_date, n_closed, open_units))
            transition_idx = np.searchsorted(day.reached, threshold - open_units)
            if transition_idx < len(day.reached):
                n_closed = n_closed + day.closed[transition_idx]
                open_units = day.left_open[transition_idx]
            else:
                open_units += day.total
        yield pd.DataFrame(start_states)


def _count_prior_groups(
    units: np.ndarray, open_units: int, threshold: int
) -> np.ndarray:
    """Count the groups closed earlier in the same day for each bar."""
    cumulative_units = np.cumsum(units)
    next_boundary = np.searchsorted(
        cumulative_units, cumulative_units + threshold
    ).tolist()
    boundary_flags = np.zeros(len(cumulative_units), np.int64)
    bar_idx = np.searchsorted(cumulative_units, threshold - open_units)
    while bar_idx < len(cumulative_units):
        boundary_flags[bar_idx] = 1
        bar_idx = next_boundary[bar_idx]
    return np.cumsum(boundary_flags) - boundary_flags
