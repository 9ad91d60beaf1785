"""Test models against reference fits, holdout data and synthetic edge cases."""

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from barwright.models.direction import predict_direction
from barwright.models.regimes import cluster_days
from barwright.models.volatility import forecast_volatility
from barwright.operators.cleaning import clean_bars
from barwright.queries import analytics
from barwright.queries.sql import statement
from tests.builders import make_bar, make_bronze_df, rows_of
from tests.compare import run_sql, sample_dir

SAMPLE_DIR = sample_dir("sf0.01")


def test_volatility_forecast_matches_least_squares_fit(spark):
    days = run_sql(statement("realized_volatility"), SAMPLE_DIR).to_pandas()
    days = days[days.realized_vol > 0].sort_values(["contract", "trade_date"])
    days["actual"] = np.log(days.realized_vol)
    lagged = days.groupby("contract").actual.shift().groupby(days.contract)
    for window_size in (1, 5, 22):
        days[window_size] = (
            lagged.rolling(window_size, min_periods=1).mean().droplevel(0)
        )
    days = days.dropna().assign(one=1.0)
    is_train = days.trade_date < analytics.SCORING_START_DATE
    features = days[["one", 1, 5, 22]].to_numpy()
    weights = np.linalg.lstsq(features[is_train], days.actual[is_train])[0]

    forecasts = rows_of(analytics.volatility_forecast(spark, SAMPLE_DIR))

    holdout = days[~is_train]
    assert [row[:2] for row in forecasts] == list(
        zip(holdout.contract, holdout.trade_date, strict=True)
    )
    assert [row[2] for row in forecasts] == pytest.approx(
        list(holdout.actual), rel=1e-10
    )
    assert [row[3] for row in forecasts] == pytest.approx(
        features[~is_train] @ weights, rel=1e-10
    )


@pytest.mark.parametrize("first_scored", [date(2025, 1, 1), date(2025, 1, 7)])
def test_volatility_forecast_is_null_without_unique_fit(spark, first_scored):
    # With at most five days of history, the weekly and monthly features are identical.
    days = spark.range(160).selectExpr(
        "string(id div 8) AS contract",
        "DATE'2025-01-01' + int(id % 8) AS trade_date",
        "0.001 + rand(1) / 100 AS realized_vol",
    )
    assert set(rows_of(forecast_volatility(days, first_scored), "predicted")) == {
        (None,)
    }


def test_garch_loss_is_no_worse_than_grid_search(spark, data_dir):
    def evaluate_garch(squared_returns, alpha, beta):
        long_run_variance = variance = squared_returns.mean()
        loss = 0
        for squared_return in squared_returns:
            loss = loss + np.log(variance) + squared_return / variance
            variance = (
                (1 - alpha - beta) * long_run_variance
                + alpha * squared_return
                + beta * variance
            )
        return loss / len(squared_returns), np.sqrt(variance)

    returns = (
        run_sql(statement("root_returns"), data_dir)
        .to_pandas()
        .sort_values("trade_date")
    )
    squared_returns_by_root = {
        root: group.to_numpy() ** 2
        for root, group in returns.groupby("root").daily_return
        if len(group) >= 60 and group.any()
    }
    grid = (
        np.array([p for p in itertools.product(range(100), repeat=2) if sum(p) < 100]).T
        / 100
    )

    fits = analytics.garch_volatility(spark, data_dir).collect()

    assert sorted(fit.root for fit in fits) == sorted(squared_returns_by_root)
    for fit in fits:
        squared_returns = squared_returns_by_root[fit.root]
        loss, next_vol = evaluate_garch(squared_returns, fit.alpha, fit.beta)
        assert loss <= evaluate_garch(squared_returns, *grid)[0].min() + 1e-12
        actual = (fit.n_days, fit.long_run_variance, fit.next_vol)
        assert actual == pytest.approx(
            (len(squared_returns), squared_returns.mean(), next_vol)
        )


def test_direction_model_beats_chance_on_holdout_days(spark):
    scored = analytics.next_bar_direction(spark, SAMPLE_DIR).toPandas()
    n_up = scored.went_up.sum()
    n_down = (~scored.went_up).sum()
    auc = (scored.p_up.rank()[scored.went_up].sum() - n_up * (n_up + 1) / 2) / (
        n_up * n_down
    )
    assert len(scored) > 2000 and scored.p_up.between(0, 1).all()
    assert auc >= 0.55
    assert abs(scored.p_up.mean() - scored.went_up.mean()) <= 0.05


def test_direction_model_has_no_lookahead_bias(spark):
    rng = random.Random(2)
    start = datetime(2025, 1, 6)
    times = [start + timedelta(minutes=10 * step) for step in range(280)]
    rows = [make_bar("ESH25", time, rng.randint(95, 105)) for time in times]
    bars = clean_bars(make_bronze_df(spark, *rows))
    cutoff = "TIMESTAMP_NTZ'2025-01-07 12:00:00'"

    full_df = predict_direction(bars, date(2025, 1, 7)).where(f"bar_time < {cutoff}")
    truncated_df = predict_direction(
        bars.where(f"bar_time <= {cutoff}"), date(2025, 1, 7)
    )

    probabilities = dict(rows_of(full_df, "bar_time", "p_up"))
    assert probabilities and dict(
        rows_of(truncated_df, "bar_time", "p_up")
    ) == pytest.approx(probabilities)


def test_direction_probability_defaults_to_half_without_training_data(spark):
    rows = [
        make_bar("ESH25", f"20250106 12000{n}", close)
        for n, close in enumerate([1, 2, 2, 3, 1])
    ]
    scored = predict_direction(
        clean_bars(make_bronze_df(spark, *rows)), date(2025, 1, 1)
    )
    actual = rows_of(scored.selectExpr("second(bar_time)", "went_up", "p_up"))
    assert actual == [(2, True, 0.5), (3, False, 0.5)]


def test_regime_clusters_are_compact_and_ordered_by_price_range(spark):
    days = analytics.day_regime_clusters(spark, SAMPLE_DIR).toPandas()
    daily = days.merge(
        run_sql(statement("daily_bars"), SAMPLE_DIR).to_pandas(), how="outer"
    )
    raw_features = {
        "range_z": daily.high_price / daily.low_price,
        "return_z": daily.close_price / daily.open_price,
        "volume_z": daily.volume + 1,
    }
    for name, feature in raw_features.items():
        by_root = np.log(feature.astype(float)).groupby(daily.contract.str[:-3])
        z_scores = by_root.transform(
            lambda values: (values - values.mean()) / values.std(ddof=0)
        )
        np.testing.assert_allclose(daily[name], z_scores, atol=1e-9)

    points = days[list(raw_features)].to_numpy()
    centroids = np.array(
        [points[days.regime == regime].mean(axis=0) for regime in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(points)), days.regime]
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.6 * ((points - points.mean(axis=0)) ** 2).sum()
    )
