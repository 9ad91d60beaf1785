"""Technical indicators, with one output row per clean bar."""

import math

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import cast_to_total_type
from barwright.operators.chunked import (
    DAY_KEY,
    DAY_WINDOW,
    RUNNING_FRAME,
    repartition_by_day,
    propagate_chunk_state,
    apply_chunked_windows,
)

_BAR_KEY_COLUMNS = (*DAY_KEY, "bar_time")
_CONTRACT_SERIES = {"series": "contract", "chunk": "trade_date", "order": "bar_time"}

# Limits the block size so that EMA scale factors never exceed e to this power.
_MAX_EXPONENT = 400


def running_vwap(bars: DataFrame) -> DataFrame:
    """Compute the cumulative volume and the VWAP of the typical price within each trading day."""
    typical_price = "(double(high_price) + double(low_price) + double(close_price)) / 3"
    volume = f"sum(volume) OVER ({DAY_WINDOW} {RUNNING_FRAME})"
    turnover = (
        f"sum({typical_price} * double(volume)) OVER ({DAY_WINDOW} {RUNNING_FRAME})"
    )
    return bars.select(
        "contract",
        "bar_time",
        *alias_exprs(
            running_volume=cast_to_total_type(volume),
            vwap=f"try_divide({turnover}, double({volume}))",
        ),
    )


def moving_bands(
    bars: DataFrame, length: int = 20, deviations: float = 2.0
) -> DataFrame:
    """Compute Bollinger Bands and the Donchian channel over the last `length` bars.

    Window frames span days. All values are null until a contract has `length` bars.
    """

    def build_window_exprs(window: str) -> dict[str, str]:
        frame = f"OVER ({window} ROWS {length - 1} PRECEDING)"
        return {
            "is_full": f"row_number() OVER ({window}) >= {length}",
            "mean": f"avg(close) {frame}",
            "spread": f"stddev_pop(close) {frame}",
            "highest": f"max(high_price) {frame}",
            "lowest": f"min(low_price) {frame}",
        }

    prices = bars.select(
        *_BAR_KEY_COLUMNS,
        "high_price",
        "low_price",
        *alias_exprs(close="double(close_price)"),
    )
    band_exprs = {
        "mean_close": "mean",
        "upper_band": f"mean + {deviations} * spread",
        "lower_band": f"mean - {deviations} * spread",
        "channel_high": "highest",
        "channel_low": "lowest",
    }
    return apply_chunked_windows(
        prices, build_window_exprs, **_CONTRACT_SERIES, before=length - 1
    ).select(
        "contract",
        "bar_time",
        *alias_exprs(
            **{name: f"if(is_full, {expr}, NULL)" for name, expr in band_exprs.items()}
        ),
    )


def with_exponential_averages(
    bars: DataFrame, **averages: tuple[str, float]
) -> DataFrame:
    """Add a per-contract exponential moving average (EMA) for each `name=(column, alpha)`.

    Each EMA is seeded with the first value and uses `alpha` as its smoothing factor. It covers
    the full history, but no window partition holds more than a day of bars. With growth factor
    g = 1 / (1 - alpha), the EMA on row n of a block is (seed + sum(alpha * value_i * g^i)) / g^n.
    That is a running sum, and each block's seed is derived from the previous block's summary row.
    """
    growth_factors = {name: 1 / (1 - alpha) for name, (_, alpha) in averages.items()}
    block_rows = int(_MAX_EXPONENT / math.log(max(growth_factors.values())))
    block_window = (
        f"PARTITION BY contract, trade_date, block ORDER BY bar_time {RUNNING_FRAME}"
    )

    scale_exprs, sum_exprs, summary_exprs = {}, {}, {}
    for name, (column, alpha) in averages.items():
        scale_exprs[f"{name}_scale"] = (
            f"pow({growth_factors[name]}D, row_no % {block_rows} + 1)"
        )
        sum_exprs[f"{name}_sum"] = (
            f"sum({alpha}D * {column} * {name}_scale) OVER ({block_window})"
        )
        summary_exprs[f"{name}_first"] = f"min_by({column}, row_no)"
        summary_exprs[f"{name}_scale"] = f"max({name}_scale)"
        summary_exprs[f"{name}_sum"] = f"max_by({name}_sum, row_no)"

    running_sums = (
        repartition_by_day(bars)
        .select("*", *alias_exprs(row_no=f"row_number() OVER ({DAY_WINDOW}) - 1"))
        .select("*", *alias_exprs(block=f"row_no div {block_rows}", **scale_exprs))
        .select("*", *alias_exprs(**sum_exprs))
    )
    initial_state = ", ".join(f"chunks[0].{name}_first AS {name}" for name in averages)
    next_state = ", ".join(
        f"(state.{n} + chunk.{n}_sum) / chunk.{n}_scale AS {n}" for n in averages
    )
    block_seeds = propagate_chunk_state(
        running_sums.groupBy(*DAY_KEY, "block").agg(*alias_exprs(**summary_exprs)),
        series="contract",
        chunk=["trade_date", "block"],
        initial=f"struct({initial_state})",
        step=f"struct({next_state})",
    )
    # Join by day rather than by block to avoid reshuffling the bars.
    seeds_by_day = block_seeds.groupBy(*DAY_KEY).agg(
        *alias_exprs(starts="sort_array(collect_list(struct(block, state))).state")
    )
    ema_exprs = {
        name: f"(starts[block].{name} + {name}_sum) / {name}_scale" for name in averages
    }
    return running_sums.join(seeds_by_day, DAY_KEY).select(
        *bars.columns, *alias_exprs(**ema_exprs)
    )


def ema_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    An EMA of an EMA is a fixed linear combination of the two single EMAs, so the signal line
    needs no second pass over the bars. The three spans must differ.
    """
    if len({fast, slow, signal}) < 3 or min(fast, slow, signal) < 2:
        raise ValueError("the three spans must differ and be at least 2")

    def build_signal_term(ema_col: str, span: int) -> str:
        """Return SQL for the signal-span EMA of `ema_col` minus that of the close."""
        return f"{(span - 1) / (span - signal)}D * ({ema_col} - ema_signal)"

    emas = with_exponential_averages(
        bars.select(*_BAR_KEY_COLUMNS, *alias_exprs(close="double(close_price)")),
        ema_fast=("close", 2 / (fast + 1)),
        ema_slow=("close", 2 / (slow + 1)),
        ema_signal=("close", 2 / (signal + 1)),
    )
    macd_cols = alias_exprs(
        macd="ema_fast - ema_slow",
        macd_signal=f"{build_signal_term('ema_fast', fast)} - {build_signal_term('ema_slow', slow)}",
    )
    return emas.select("contract", "bar_time", "ema_fast", "ema_slow", *macd_cols)


def wilder_rsi_atr(bars: DataFrame, length: int = 14) -> DataFrame:
    """Compute Wilder's RSI and average true range (ATR), both null for the first `length` bars."""
    lagged_bars = apply_chunked_windows(
        bars.select(*_BAR_KEY_COLUMNS, "high_price", "low_price", "close_price"),
        # `bar_no` is exact through bar `length + 1` and greater than that afterwards.
        lambda window: {
            "previous": f"lag(close_price) OVER ({window})",
            "bar_no": f"row_number() OVER ({window})",
        },
        **_CONTRACT_SERIES,
        before=length + 1,
    )
    # Wilder's smoothing is seeded with the simple average of the first values. Scaling those up
    # to offset their remaining decay makes a zero-seeded EMA reach exactly that average.
    warmup_scale = f"pow({length / (length - 1)}D, greatest({length + 1} - bar_no, 0))"
    input_exprs = {
        "gain": "greatest(close_price - previous, 0)",
        "loss": "greatest(previous - close_price, 0)",
        "true_range": "greatest(high_price, previous) - least(low_price, previous)",
    }
    scaled_exprs = {
        name: f"nvl2(previous, double({expr}) * {warmup_scale}, 0)"
        for name, expr in input_exprs.items()
    }
    emas = with_exponential_averages(
        lagged_bars.select(
            *_BAR_KEY_COLUMNS,
            *alias_exprs(is_ready=f"bar_no > {length}", **scaled_exprs),
        ),
        **{f"mean_{name}": (name, 1 / length) for name in input_exprs},
    )
    rsi = "coalesce(100 * try_divide(mean_gain, mean_gain + mean_loss), 50)"
    return emas.select(
        "contract",
        "bar_time",
        *alias_exprs(
            rsi=f"if(is_ready, {rsi}, NULL)", atr="if(is_ready, mean_true_range, NULL)"
        ),
    )
