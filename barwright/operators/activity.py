"""Trading activity and volatility statistics by price level and time."""

import math
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import cast_to_total_type, log_ratio
from barwright.operators.chunked import (
    DAY_WINDOW,
    RUNNING_FRAME,
    UNBOUNDED_FRAME,
    repartition_by_day,
)

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def with_bar_return(bars: DataFrame) -> DataFrame:
    """Add `bar_return`, the log return since the contract's previous bar of the trading day."""
    return bars.select(
        "*",
        *alias_exprs(
            bar_return=log_ratio("close_price", f"lag(close_price) OVER ({DAY_WINDOW})")
        ),
    )


def realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute realized volatility and Parkinson range volatility per contract and trading day."""
    day_range = log_ratio("max(high_price)", "min(low_price)")
    aggregations = alias_exprs(
        n_returns="count(bar_return)",
        realized_vol="sqrt(sum(bar_return * bar_return))",
        range_vol=f"{day_range} / {math.sqrt(4 * math.log(2))}D",
    )
    return with_bar_return(bars).groupBy("contract", "trade_date").agg(*aggregations)


def volume_profile(bars: DataFrame, tail_percent: int = 15) -> DataFrame:
    """Return each day's highest-volume close and the price band excluding both volume tails."""
    price_window = "PARTITION BY contract, trade_date ORDER BY close_price"

    def price_at_percentile(percent: int) -> str:
        return f"min(close_price) FILTER (WHERE below * 100 >= total * {percent})"

    return (
        repartition_by_day(bars)
        .groupBy("contract", "trade_date", "close_price")
        .agg(*alias_exprs(volume="sum(volume)"))
        .select(
            "*",
            *alias_exprs(
                below=cast_to_total_type(
                    f"sum(volume) OVER ({price_window} {RUNNING_FRAME})"
                ),
                total=cast_to_total_type(
                    f"sum(volume) OVER ({price_window} {UNBOUNDED_FRAME})"
                ),
                most=f"max(volume) OVER ({price_window} {UNBOUNDED_FRAME})",
            ),
        )
        .filter("total > 0")
        .groupBy("contract", "trade_date")
        .agg(
            *alias_exprs(
                n_levels="count(*)",
                peak_price="min(close_price) FILTER (WHERE volume = most)",
                peak_volume=cast_to_total_type("max(volume)"),
                band_low=price_at_percentile(tail_percent),
                band_high=price_at_percentile(100 - tail_percent),
            )
        )
    )


def intraday_seasonality(bars: DataFrame) -> DataFrame:
    """Aggregate bar count, volume and absolute return per root and half hour of the week.

    The median is exact. It is derived from the cumulative counts of distinct volumes, so a time
    bucket's bars never have to be collected in one task.
    """
    bucket_keys = ("root", "day_of_week", "half_hour")
    volume_window = f"PARTITION BY {', '.join(bucket_keys)} ORDER BY volume"
    volume_counts = (
        with_bar_return(bars)
        .groupBy(
            "root",
            *alias_exprs(
                day_of_week="weekday(date(bar_time)) + 1",
                half_hour="int(hour(bar_time) * 2 + minute(bar_time) div 30)",
            ),
            "volume",
        )
        .agg(
            *alias_exprs(
                n="count(*)",
                n_returns="count(bar_return)",
                moved="sum(abs(bar_return))",
            )
        )
        .select(
            "*",
            *alias_exprs(
                n_through=f"sum(n) OVER ({volume_window} {RUNNING_FRAME})",
                n_all=f"sum(n) OVER ({volume_window} {UNBOUNDED_FRAME})",
            ),
        )
    )
    lower_median = "min(volume) FILTER (WHERE 2 * n_through >= n_all)"
    upper_median = "min(volume) FILTER (WHERE 2 * n_through > n_all)"
    bucket_stats = volume_counts.groupBy(*bucket_keys).agg(
        *alias_exprs(
            n_bars="sum(n)",
            median_volume=f"double({lower_median} + {upper_median}) / 2",
            traded="sum(double(volume) * n)",
            mean_abs_return="try_divide(sum(moved), sum(n_returns))",
        )
    )
    share_expr = "try_divide(traded, sum(traded) OVER (PARTITION BY root))"
    return bucket_stats.select(
        *bucket_keys,
        "n_bars",
        "median_volume",
        *alias_exprs(volume_share=share_expr),
        "mean_abs_return",
    )


def volume_quantiles(bars: DataFrame) -> DataFrame:
    """Compute the median and upper quantiles of bar volume per root and hour of the day.

    Volumes repeat, so counting them before the shuffle shrinks the data as a sketch would. The
    quantiles come from the cumulative counts, so they are exact and are always observed volumes.
    """
    volume_window = "PARTITION BY root, hour_of_day ORDER BY volume"
    volume_counts = (
        bars.groupBy("root", *alias_exprs(hour_of_day="hour(bar_time)"), "volume")
        .agg(*alias_exprs(n="count(*)"))
        .select(
            "*",
            *alias_exprs(
                n_through=f"sum(n) OVER ({volume_window} {RUNNING_FRAME})",
                n_all=f"sum(n) OVER ({volume_window} {UNBOUNDED_FRAME})",
            ),
        )
    )
    quantile_exprs = {
        name: f"min(volume) FILTER (WHERE n_through >= {quantile} * n_all)"
        for name, quantile in _QUANTILES.items()
    }
    return volume_counts.groupBy("root", "hour_of_day").agg(
        *alias_exprs(n_bars="sum(n)", **quantile_exprs)
    )


def frequent_price_levels(
    bars: DataFrame, min_share: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return the close prices that account for at least `min_share` of a root's bars.

    Prices fall on discrete ticks, so counting before the shuffle shrinks the data as well as a
    sketch would, and the counts are exact.
    """
    level_counts = bars.groupBy("root", "close_price").agg(
        *alias_exprs(estimated_bars="count(*)")
    )
    # Safe to broadcast: one row per root, and there are at most 18,278 roots.
    root_counts = level_counts.groupBy("root").agg(
        *alias_exprs(root_bars="sum(estimated_bars)")
    )
    return level_counts.join(broadcast(root_counts), "root").filter(
        f"estimated_bars >= {min_share} * root_bars"
    )
