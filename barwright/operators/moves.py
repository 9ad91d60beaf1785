"""Large price moves: maximum drawdowns and rolling high-low ranges."""

from pyspark.sql import DataFrame

from barwright.functions import contracts
from barwright.functions.expressions import alias_exprs
from barwright.functions.times import epoch_seconds
from barwright.operators.chunked import (
    DAY_KEY,
    PRECEDING_FRAME,
    DAY_WINDOW,
    RUNNING_FRAME,
    repartition_by_day,
    first_per,
)
from barwright.schemas import NUMBER_TYPE


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each contract's maximum drawdown on closing prices, and its recovery time.

    A day's largest drawdown either starts at a peak on the same day, or runs from the peak of the
    preceding days to the day's lowest close. Days are therefore aggregated independently and then
    compared.
    """
    closes = repartition_by_day(bars.select(*DAY_KEY, "bar_time", "close_price"))
    # Structs compare field by field: the minimum `peak` is the earliest highest close, and the
    # minimum `fall` is the largest drawdown, with ties broken by earliest trough, then peak.
    peak = "struct(-close_price AS negated, bar_time)"

    def build_drawdown_expr(peak_col: str, trough_col: str) -> str:
        return (
            f"struct({trough_col}.close_price + {peak_col}.negated AS depth, {trough_col}.bar_time AS trough_time,"
            f" {peak_col}.bar_time AS peak_time, -{peak_col}.negated AS peak_close)"
        )

    daily_summaries = (
        closes.select(
            *DAY_KEY,
            *alias_exprs(
                peak=f"min({peak}) OVER ({DAY_WINDOW} {RUNNING_FRAME})",
                bar="struct(close_price, bar_time)",
            ),
        )
        .groupBy(*DAY_KEY)
        .agg(
            *alias_exprs(
                peak="min(peak)",
                low="min(bar)",
                fall=f"min({build_drawdown_expr('peak', 'bar')})",
            )
        )
        .select(
            "*",
            *alias_exprs(
                old=f"min(peak) OVER (PARTITION BY contract ORDER BY trade_date {PRECEDING_FRAME})"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                deepest=f"least(fall, nvl2(old, {build_drawdown_expr('old', 'low')}, NULL))"
            ),
        )
        .select(
            *DAY_KEY,
            "peak",
            *alias_exprs(worst="min(deepest) OVER (PARTITION BY contract)"),
        )
    )
    days_at_peak = daily_summaries.filter("-peak.negated >= worst.peak_close").select(
        *DAY_KEY, "worst.*"
    )
    is_recovered = "bar_time > trough_time AND close_price >= peak_close"
    return (
        closes.join(days_at_peak, DAY_KEY)
        .groupBy(
            "contract",
            *alias_exprs(drawdown=f"cast(-depth AS {NUMBER_TYPE})"),
            "peak_time",
            "peak_close",
            "trough_time",
        )
        .agg(*alias_exprs(recovery_time=f"min(bar_time) FILTER (WHERE {is_recovered})"))
    )


def trailing_swings(bars: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each bar's `swing`, the high-low range over the trailing `window_seconds`.

    Time is split into buckets of that length. A bar's frame is a prefix of its own bucket plus a
    suffix of the previous one, so two running extrema replace a full frame scan for every bar.
    """
    epoch_second = epoch_seconds("bar_time")
    bucketed_bars = bars.select(
        *DAY_KEY,
        "bar_time",
        "high_price",
        "low_price",
        *alias_exprs(second=epoch_second, is_own="explode(array(true, false))"),
    ).select(
        "*",
        *alias_exprs(
            cell=f"second div {window_seconds} + int(NOT is_own)",
            offset=f"second % {window_seconds}",
        ),
    )
    prefix_window = "OVER (PARTITION BY cell, contract ORDER BY offset)"
    suffix_window = "OVER (PARTITION BY cell, contract ORDER BY offset DESC)"
    high = (
        f"greatest(max(if(is_own, high_price, NULL)) {prefix_window},"
        f" max(if(is_own, NULL, high_price)) {suffix_window})"
    )
    low = (
        f"least(min(if(is_own, low_price, NULL)) {prefix_window},"
        f" min(if(is_own, NULL, low_price)) {suffix_window})"
    )
    swings = bucketed_bars.select(
        "*", *alias_exprs(swing=f"cast({high} - {low} AS {NUMBER_TYPE})")
    )
    return swings.filter("is_own").select(*DAY_KEY, "bar_time", "swing")


def largest_moves(
    bars: DataFrame, top_n: int = 10, window_seconds: int = 1_800
) -> DataFrame:
    """Return the `top_n` days per root, ranked by their largest swing within `window_seconds`."""
    swings = trailing_swings(bars, window_seconds).select(
        "*", *alias_exprs(root=contracts.extract_root("contract"))
    )
    rank = "row_number() OVER (PARTITION BY root ORDER BY swing DESC, trade_date)"
    return (
        first_per(swings, "trade_date, root", "swing DESC, bar_time, contract")
        .select(
            "root",
            *alias_exprs(move_rank=rank),
            "trade_date",
            "contract",
            "bar_time",
            "swing",
        )
        .filter(f"move_rank <= {top_n}")
    )
