"""Forecasts of daily volatility."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from barwright.functions.expressions import alias_exprs
from barwright.operators.relations import build_return_series
from barwright.sizing import repartition_across_cores
from barwright.sources.scratch import materialize

# Lookback of each feature, in rows: a trading day, a week and a month.
_HORIZONS = {"day": 1, "week": 5, "month": 22}

# Covariance eigenvalues below this, relative to the feature scale, are treated as zero.
_VARIANCE_TOLERANCE = 1e-13


def forecast_volatility(volatility: DataFrame, split_date: date) -> DataFrame:
    """Predict each day's log volatility from its means over the last day, week and month.

    Fits Corsi's heterogeneous autoregressive (HAR) model by least squares, pooled across
    contracts, on the rows of `activity.realized_volatility` before `split_date`. Returns the
    rows from that date on; `predicted` is null if the fit has no unique solution.
    """
    feature_exprs = {
        name: "avg(actual) OVER (PARTITION BY contract ORDER BY trade_date"
        f" ROWS BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
        for name, lookback in _HORIZONS.items()
    }
    features_df = materialize(
        volatility.where("realized_vol > 0")
        .select("contract", "trade_date", *alias_exprs(actual="ln(realized_vol)"))
        .select("*", *alias_exprs(**feature_exprs))
        .where("day IS NOT NULL")
    )
    prediction_expr = _fit_least_squares(
        features_df.where(f"trade_date < DATE'{split_date}'"), list(feature_exprs)
    )
    return features_df.where(f"trade_date >= DATE'{split_date}'").select(
        "contract", "trade_date", "actual", *alias_exprs(predicted=prediction_expr)
    )


def _fit_least_squares(train_df: DataFrame, feature_cols: list[str]) -> str:
    """Return a SQL expression predicting `actual`, fitted from one aggregation of the moments."""
    columns = [*feature_cols, "actual"]
    covariances = ", ".join(
        f"covar_pop({a}, {b})" for a in feature_cols for b in columns
    )
    moments = train_df.agg(
        *alias_exprs(
            n_rows="count(*)",
            means=f"array({', '.join(f'avg({column})' for column in columns)})",
            covariances=f"array({covariances})",
        )
    ).first()
    if moments.n_rows <= len(feature_cols):
        return "double(NULL)"
    means = np.array(moments.means)
    cov_matrix = np.reshape(moments.covariances, (len(feature_cols), len(columns)))
    eigenvalues = np.linalg.eigvalsh(cov_matrix[:, :-1])
    if eigenvalues[0] <= _VARIANCE_TOLERANCE * (
        eigenvalues[-1] + means[:-1] @ means[:-1]
    ):
        return "double(NULL)"
    slopes = np.linalg.solve(cov_matrix[:, :-1], cov_matrix[:, -1])
    intercept = means[-1] - slopes @ means[:-1]
    terms = (
        f"{slope}D * {name}" for slope, name in zip(slopes, feature_cols, strict=True)
    )
    return " + ".join([f"{intercept}D", *terms])


def fit_garch(daily_bars: DataFrame, min_days: int = 60) -> DataFrame:
    """Fit GARCH(1,1) to each root's daily returns and forecast the next day's volatility.

    The long-run variance is the mean squared return. Alpha and beta maximise the Gaussian
    likelihood on a grid with step 0.01 and alpha + beta <= 0.99. Roots are fitted in parallel.
    """

    @pandas_udf("long_run_variance double, alpha double, beta double, next_vol double")
    def fit(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_grid_search_garch(returns) for returns in series])

    returns_df = build_return_series(daily_bars).where(
        f"size(returns) >= {min_days} AND exists(returns, value -> value <> 0)"
    )
    fitted_df = repartition_across_cores(returns_df).withColumn("model", fit("returns"))
    return fitted_df.select(
        "root", *alias_exprs(n_days="bigint(size(returns))"), "model.*"
    )


def _grid_search_garch(returns: np.ndarray) -> dict[str, float]:
    """Run the variance recursion vectorised over the (alpha, beta) grid and return the best fit."""
    alpha, persistence = np.triu_indices(100)
    alpha, beta = alpha / 100, (persistence - alpha) / 100
    squared_returns = returns**2
    long_run_variance = squared_returns.mean()
    omega = (1 - alpha - beta) * long_run_variance
    variance = np.full(alpha.shape, long_run_variance)
    loss = np.zeros(alpha.shape)
    for squared_return in squared_returns:
        loss += np.log(variance) + squared_return / variance
        variance = omega + alpha * squared_return + beta * variance
    best = loss.argmin()
    return {
        "long_run_variance": long_run_variance,
        "alpha": alpha[best],
        "beta": beta[best],
        "next_vol": np.sqrt(variance[best]),
    }
