"""Indicators, statistics and models over the clean bars."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.models import anomalies, direction, regimes, volatility
from barwright.operators import (
    activity,
    backtest,
    barriers,
    indicators,
    moves,
    relations,
    swings,
)
from barwright.operators.exchange_hours import summarize_sessions
from barwright.operators.resampling import daily_bars
from barwright.operators.rolls import continuous_series
from barwright.sources.datasets import read_clean_bars

# Models train on trading days before this date and score days on or after it.
SCORING_START_DATE = date(2025, 7, 1)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative volume-weighted average price (VWAP) within each trading day."""
    return indicators.running_vwap(read_clean_bars(spark, data_dir))


def moving_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average close, deviation bands and high-low channel."""
    return indicators.moving_bands(read_clean_bars(spark, data_dir))


def ema_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar exponential moving averages, MACD and signal line."""
    return indicators.ema_macd(read_clean_bars(spark, data_dir))


def wilder_rsi_atr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-bar relative strength index (RSI) and average true range (ATR)."""
    return indicators.wilder_rsi_atr(read_clean_bars(spark, data_dir))


def volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each day's highest-volume price and the price band for the middle 70% of volume."""
    return activity.volume_profile(read_clean_bars(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily volatility from bar-to-bar returns and from the high-low range."""
    return activity.realized_volatility(read_clean_bars(spark, data_dir))


def intraday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each root's distribution of volume and price movement by half hour of the week."""
    return activity.intraday_seasonality(read_clean_bars(spark, data_dir))


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bar volume quantiles per root and hour of day, for use as alert thresholds."""
    return activity.volume_quantiles(read_clean_bars(spark, data_dir))


def frequent_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the prices at which at least 0.2% of a root's bars close."""
    return activity.frequent_price_levels(read_clean_bars(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's maximum drawdown and when the price recovered."""
    return moves.max_drawdown(read_clean_bars(spark, data_dir))


def largest_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root's top ten days by largest price move in any 30-minute window."""
    return moves.largest_moves(read_clean_bars(spark, data_dir))


def swing_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each contract's alternating swing highs and lows, confirmed by a 1% reversal."""
    return swings.swing_points(read_clean_bars(spark, data_dir))


def pair_ratio_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price ratio of each non-ES bar to the latest ES bar as of its timestamp."""
    return relations.ratio_to_base(read_clean_bars(spark, data_dir))


def root_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return correlation and hedge ratio for each pair of roots."""
    return relations.root_correlations(daily_bars(read_clean_bars(spark, data_dir)))


def correlated_root_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group roots that are linked by correlation, directly or transitively."""
    return relations.correlated_groups(daily_bars(read_clean_bars(spark, data_dir)))


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a moving-average crossover rule per root in-sample and report out-of-sample profit."""
    series = continuous_series(read_clean_bars(spark, data_dir))
    return backtest.crossover_backtest(series, SCORING_START_DATE)


def exchange_session_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each regular session (Chicago time), its prior overnight and its gap fill time."""
    return summarize_sessions(read_clean_bars(spark, data_dir))


def target_stop_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a long entry at each close first hits a 1% target or 0.5% stop, and when."""
    return barriers.target_stop_outcomes(read_clean_bars(spark, data_dir))


def volatility_forecast(
    spark: SparkSession, data_dir: str, scoring_start_date: date = SCORING_START_DATE
) -> DataFrame:
    """Forecast daily volatility from the previous day, week and month, alongside actual values."""
    return volatility.forecast_volatility(
        realized_volatility(spark, data_dir), scoring_start_date
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit GARCH(1,1) to each root's daily returns and forecast the next day's volatility."""
    return volatility.fit_garch(daily_bars(read_clean_bars(spark, data_dir)))


def next_bar_direction(
    spark: SparkSession, data_dir: str, scoring_start_date: date = SCORING_START_DATE
) -> DataFrame:
    """Predict the probability that the next bar closes higher, alongside the actual outcome."""
    return direction.predict_direction(
        read_clean_bars(spark, data_dir), scoring_start_date
    )


def day_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading days into four regimes by range, direction and volume."""
    return regimes.cluster_days(daily_bars(read_clean_bars(spark, data_dir)))


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's anomaly score relative to its root and hour of day."""
    return anomalies.score_anomalies(read_clean_bars(spark, data_dir))
