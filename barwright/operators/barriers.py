"""Label each bar by whether a long entry at its close hits the profit target or the stop first.

An exit can be arbitrarily far ahead, but the search never needs a whole contract in one task. A
trade still open after its entry day can only exit at a bar that sets a new intraday high or low,
on a day that breaks the range of all days in between. Each day is therefore searched
independently, with only those candidate bars appended.
"""

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from barwright.functions.expressions import first_matching_label, alias_exprs
from barwright.functions.prices import to_millionths
from barwright.operators.chunked import (
    DAY_KEY,
    PRECEDING_FRAME,
    DAY_WINDOW,
    repartition_by_day,
)
from barwright.sources.scratch import materialize

_BARS_PER_SEARCH = 2**17

# The later days on which a day's trades may exit, each with its bar offset from the entry day.
_LOOKAHEAD_DAYS_EXPR = """aggregate(
    collect_list(struct(trade_date, n_bars, high, low)) OVER (
        PARTITION BY contract ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING),
    struct(
        cast(array() AS array<struct<later_date: date, n_before: bigint>>) AS days,
        n_bars AS n_before, least_target - 1 AS high, greatest_stop + 1 AS low),
    (seen, day) -> struct(
        if(seen.high < greatest_target AND seen.low > least_stop
                AND (day.high > seen.high OR day.low < seen.low),
            seen.days || array(struct(day.trade_date AS later_date, seen.n_before AS n_before)),
            seen.days) AS days,
        seen.n_before + day.n_bars AS n_before,
        greatest(seen.high, day.high) AS high,
        least(seen.low, day.low) AS low),
    seen -> seen.days)"""


def target_stop_outcomes(
    bars: DataFrame, target: Decimal = Decimal("0.01"), stop: Decimal = Decimal("0.005")
) -> DataFrame:
    """For each clean bar, find the first later bar trading `target` above or `stop` below its close.

    Both are fractions of the close, and prices are compared exactly. `outcome` is TARGET, STOP,
    BOTH if one bar hits both barriers, or OPEN. `bars_held` includes the exit bar.
    """
    if not (target > 0 and 0 < stop <= 1):
        raise ValueError("target must be positive, and stop between 0 and 1")
    days = materialize(_pack_days(bars, Decimal(str(target)), Decimal(str(stop))))
    shifted_extremes = "transform(records, r -> struct(r.place + n_before AS place, r.time, r.high, r.low))"
    lookahead_bars = (
        days.select(*DAY_KEY, *alias_exprs(ahead=_LOOKAHEAD_DAYS_EXPR))
        .selectExpr(*DAY_KEY, "inline(ahead)")
        .join(
            days.select("contract", "records", *alias_exprs(later_date="trade_date")),
            ["contract", "later_date"],
        )
        .groupBy(*DAY_KEY)
        .agg(
            *alias_exprs(ahead=f"flatten(sort_array(collect_list({shifted_extremes})))")
        )
    )
    path_expr = "transform(bars, b -> struct(b.place, b.time, b.high, b.low)) || nvl(ahead, array())"
    paths = days.join(lookahead_bars, DAY_KEY, "left").select(
        "contract",
        *alias_exprs(path=path_expr, targets="bars.target", stops="bars.stop"),
    )
    exits = paths.mapInArrow(
        _find_exits,
        "contract string, bar_time timestamp_ntz, exit_time timestamp_ntz, bars_held bigint,"
        " at_target boolean, at_stop boolean",
    )
    cases = {
        "OPEN": "exit_time IS NULL",
        "STOP": "NOT at_target",
        "TARGET": "NOT at_stop",
    }
    outcome_expr = first_matching_label(cases, otherwise="BOTH")
    return exits.select(
        "contract",
        "bar_time",
        *alias_exprs(outcome=outcome_expr),
        "exit_time",
        "bars_held",
    )


def _pack_days(bars: DataFrame, target: Decimal, stop: Decimal) -> DataFrame:
    """Collect each day's `bars` and its `records`, the bars that set a new intraday high or low.

    Prices and barrier levels are in integer millionths.
    """
    close = to_millionths("close_price")
    over_prior_bars = f"OVER ({DAY_WINDOW} {PRECEDING_FRAME})"
    is_new_extreme = f"high_price > max(high_price) {over_prior_bars} OR low_price < min(low_price) {over_prior_bars}"
    levels = repartition_by_day(bars).select(
        *DAY_KEY,
        *alias_exprs(
            place=f"bigint(row_number() OVER ({DAY_WINDOW}))",
            time="bar_time",
            high=to_millionths("high_price"),
            low=to_millionths("low_price"),
            target=f"bigint(least(ceil({close} * {1 + target:f}BD), {2**62}))",
            stop=f"bigint(floor({close} * {1 - stop:f}BD))",
            is_record=f"nvl({is_new_extreme}, true)",
        ),
    )
    bar_fields = "place, time, high, low"
    return levels.groupBy(*DAY_KEY).agg(
        *alias_exprs(
            bars=f"sort_array(collect_list(struct({bar_fields}, target, stop)))",
            records=f"sort_array(collect_list(struct({bar_fields})) FILTER (WHERE is_record))",
            n_bars="count(*)",
            high="max(high)",
            low="min(low)",
            least_target="min(target)",
            greatest_target="max(target)",
            least_stop="min(stop)",
            greatest_stop="max(stop)",
        )
    )


def _find_exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slice_ids = (
            pc.list_value_length(batch["path"]).to_numpy().cumsum() // _BARS_PER_SEARCH
        )
        for _, offset, n_days in zip(
            *np.unique(slice_ids, True, return_counts=True), strict=True
        ):
            yield _search_days(batch.slice(offset, n_days))


def _search_days(days: pa.RecordBatch) -> pa.RecordBatch:
    """Search the days' concatenated price paths for exits. Each path starts with its day's bars."""
    path = days["path"].flatten()
    bar_numbers, high, low = (
        path.field(name).to_numpy() for name in ("place", "high", "low")
    )
    targets, stops = (days[name].flatten().to_numpy() for name in ("targets", "stops"))
    path_lengths, n_entries = (
        pc.list_value_length(days[name]).to_numpy() for name in ("path", "targets")
    )
    day_indices = np.repeat(np.arange(len(days)), n_entries)
    entries = np.flatnonzero(bar_numbers <= n_entries.repeat(path_lengths))
    path_ends = path_lengths.cumsum()[day_indices]

    exits = _find_first_barrier_hits(
        high, low, entries + 1, targets, stops, int(path_lengths.max())
    )
    is_open = exits >= path_ends
    exits[is_open] = 0
    return pa.record_batch(
        {
            "contract": days["contract"].take(day_indices),
            "bar_time": path.field("time").take(entries),
            "exit_time": path.field("time").take(pa.array(exits, mask=is_open)),
            "bars_held": pa.array(
                bar_numbers[exits] - bar_numbers[entries], mask=is_open
            ),
            "at_target": high[exits] >= targets,
            "at_stop": low[exits] <= stops,
        }
    )


def _find_first_barrier_hits(
    high: np.ndarray,
    low: np.ndarray,
    starts: np.ndarray,
    upper_barriers: np.ndarray,
    lower_barriers: np.ndarray,
    max_lookahead: int,
) -> np.ndarray:
    """From each start, find the first bar that hits either barrier, if within `max_lookahead`.

    Builds a sparse table of highs and lows over ranges of 1, 2, 4, ... bars, then advances all
    searches together by binary lifting, skipping the widest ranges first.
    """
    sparse_table = [(1, high, low)]
    while 2 * sparse_table[-1][0] <= max_lookahead:
        width, highs, lows = sparse_table[-1]
        next_indices = np.minimum(np.arange(len(high)) + width, len(high) - 1)
        sparse_table.append(
            (
                2 * width,
                np.maximum(highs, highs[next_indices]),
                np.minimum(lows, lows[next_indices]),
            )
        )
    for width, highs, lows in reversed(sparse_table):
        indices = np.minimum(starts, len(high) - 1)
        starts = starts + width * (
            (highs[indices] < upper_barriers) & (lows[indices] > lower_barriers)
        )
    return starts
