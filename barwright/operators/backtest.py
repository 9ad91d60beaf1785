"""Backtest moving-average crossover strategies."""

import itertools
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import cast_to_total_type
from barwright.functions.times import SECONDS_PER_DAY, epoch_seconds
from barwright.operators.chunked import (
    PRECEDING_FRAME,
    RUNNING_FRAME,
    apply_chunked_windows,
)

FAST_BARS = (5, 10, 20)
SLOW_BARS = (50, 100, 200)

_STRATEGY_KEY = "root, fast_bars, slow_bars"


def crossover_backtest(
    series: DataFrame,
    split_date: date,
    fast_bars: Sequence[int] = FAST_BARS,
    slow_bars: Sequence[int] = SLOW_BARS,
) -> DataFrame:
    """Compute trade count, profit and max drawdown per root and strategy on a continuous series.

    A strategy is a pair of moving-average lengths. It is long while the fast average of the
    closes is above the slow one and short while it is below, effective from the next bar's open.
    Profit is in points, before costs. `chosen` flags the most profitable strategy before
    `split_date`; its `test_profit` is the out-of-sample profit from that date on.

    Weeks are processed in parallel; only their totals and extremes are combined per strategy.
    """
    strategies = list(itertools.product(sorted(set(fast_bars)), sorted(set(slow_bars))))
    weekly_stats = (
        _simulate_trades(series, strategies)
        .groupBy("root", "fast_bars", "slow_bars", "week")
        .agg(
            *alias_exprs(
                n_trades="count_if(is_trade)",
                total="sum(profit)",
                early=f"sum(if(bar_time < TIMESTAMP_NTZ'{split_date}', profit, 0))",
                peak="max(so_far)",
                trough="min(so_far)",
                inner_fall="max(fall)",
            )
        )
    )
    over_prior_weeks = (
        f"OVER (PARTITION BY {_STRATEGY_KEY} ORDER BY week {PRECEDING_FRAME})"
    )
    over_profit_desc = (
        "OVER (PARTITION BY root ORDER BY train_profit DESC, fast_bars, slow_bars)"
    )
    return (
        weekly_stats.repartition("root")
        .select("*", *alias_exprs(start=f"nvl(sum(total) {over_prior_weeks}, 0)"))
        .select(
            "*",
            *alias_exprs(old_peak=f"greatest(max(start + peak) {over_prior_weeks}, 0)"),
        )
        .groupBy("root", "fast_bars", "slow_bars")
        .agg(
            *alias_exprs(
                n_trades="sum(n_trades)",
                train_profit=cast_to_total_type("sum(early)"),
                test_profit=cast_to_total_type("sum(total - early)"),
                max_drawdown=cast_to_total_type(
                    "max(greatest(inner_fall, old_peak - start - trough))"
                ),
            )
        )
        .select("*", *alias_exprs(chosen=f"row_number() {over_profit_desc} = 1"))
    )


def _simulate_trades(series: DataFrame, strategies: list[tuple[int, int]]) -> DataFrame:
    """Compute `profit` and whether the position changed, per bar and strategy.

    `so_far` is the cumulative profit within the week, and `fall` is the drawdown from its peak.
    """

    def running_sum_exprs(window: str) -> dict[str, str]:
        return {"closes": f"sum(close_price) OVER ({window} {RUNNING_FRAME})"}

    def signal_exprs(window: str) -> dict[str, str]:
        def rolling_sum(n_bars: int) -> str:
            return f"(closes - lag(closes, {n_bars}, 0) OVER ({window}))"

        # Compare the averages as cross-multiplied sums to keep the comparison exact.
        signals = (
            f"if(row_number() OVER ({window}) < {max(fast, slow)}, 0,"
            f" int(sign({rolling_sum(fast)} * {slow} - {rolling_sum(slow)} * {fast})))"
            for fast, slow in strategies
        )
        return {"signals": f"array({', '.join(signals)})"}

    def position_exprs(window: str) -> dict[str, str]:
        return {
            "held": f"lag(signals) OVER ({window})",
            "held_before": f"lag(signals, 2) OVER ({window})",
            "move": f"nvl(lead(open_price) OVER ({window}), close_price) - open_price",
        }

    week = alias_exprs(week=f"{epoch_seconds('bar_time')} div {7 * SECONDS_PER_DAY}")
    bars = apply_chunked_windows(
        series.select("root", "bar_time", "open_price", "close_price", *week),
        running_sum_exprs,
        signal_exprs,
        position_exprs,
        series="root",
        chunk="week",
        order="bar_time",
        before=max(map(max, strategies)) + 1,
        after=1,
    )

    # Explode the strategies into rows only after the last window, so a task sorts each bar once.
    over_week = f"OVER (PARTITION BY root, week ORDER BY bar_time {RUNNING_FRAME})"
    profits = [
        cast_to_total_type(f"nvl(held[{i}], 0) * move") for i in range(len(strategies))
    ]
    cumulative_profits = {
        f"so_far_{i}": f"sum({profit}) {over_week}" for i, profit in enumerate(profits)
    }
    peaks = {
        f"peak_{i}": f"max(so_far_{i}) {over_week}" for i in range(len(strategies))
    }
    strategy_structs = (
        f"named_struct('fast_bars', {fast}, 'slow_bars', {slow}, 'profit', {profits[i]},"
        f" 'so_far', so_far_{i}, 'fall', peak_{i} - so_far_{i},"
        f" 'is_trade', nvl(held[{i}], 0) <> nvl(held_before[{i}], 0))"
        for i, (fast, slow) in enumerate(strategies)
    )
    return (
        bars.repartition("root", "week")
        .select("*", *alias_exprs(**cumulative_profits))
        .select("*", *alias_exprs(**peaks))
        .selectExpr(
            "root", "week", "bar_time", f"inline(array({', '.join(strategy_structs)}))"
        )
    )
