"""Test operators that carry state across days against sequential per-contract references."""

import itertools
import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from operator import attrgetter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barwright.operators.chunked import apply_chunked_windows
from barwright.operators.cleaning import clean_bars
from barwright.operators.indicators import ema_macd, wilder_rsi_atr
from barwright.operators.swings import (
    PRIOR_DAY_INDEX,
    compute_day_transitions,
    swing_points,
)
from barwright.operators.volume_clock import volume_bars
from barwright.sources.datasets import read_table
from barwright.sources.scratch import materialize
from tests.builders import make_bar, make_bronze_df, rows_of


def make_edge_case_series():
    """Yield bars for cases the sample lacks: long days, flat or steady trends, near reversals."""
    rng = random.Random(13)
    start = datetime(2022, 1, 3)
    close = 5000
    for step in range(9000):
        close += 0 if 3000 < step < 6000 else rng.randint(-3, 3)
        yield make_bar(
            "LH22",
            start + timedelta(seconds=15 * step),
            close,
            volume=rng.randint(0, 40),
        )
    for i in range(6000):
        close = 5000 + Decimal(i % 5000) / 50
        yield make_bar("RH22", start + timedelta(seconds=30 * i), close)
    for i in range(200):
        time = start + timedelta(hours=5 * i)
        yield make_bar("FH22", time, 70, volume=0)
        yield make_bar("UH22", time, 100 + i, volume=1250)
    for root in itertools.product("ABCDEF", repeat=2):
        time = start
        for _ in range(150):
            time += timedelta(minutes=rng.choice((1, 1, 1, 1, 1, 1500)))
            close = rng.choice(
                (9801, 9899, 9900, 9901, 9950, 9999, 10_000, 10_001, 10_100)
            )
            volume = rng.choice((0, "0.000001", 300, 300, 2500, "9999.999999", 10**11))
            yield make_bar(f"W{''.join(root)}H22", time, close, volume=volume)


@pytest.fixture(scope="module")
def bars(spark, data_dir):
    edge_cases_df = make_bronze_df(spark, *make_edge_case_series(), first_id=10**8)
    return materialize(
        clean_bars(read_table(spark, data_dir, "bronze_bars").union(edge_cases_df))
    )


@pytest.fixture(scope="module")
def contracts(bars) -> list[list]:
    rows = bars.orderBy("contract", "bar_time").collect()
    return [
        list(series) for _, series in itertools.groupby(rows, attrgetter("contract"))
    ]


def exponential_moving_average(values: list[float], alpha: float) -> list[float]:
    return list(
        itertools.accumulate(values, lambda ema, value: ema + alpha * (value - ema))
    )


def test_window_frames_span_multiple_small_chunks(spark):
    df = spark.range(300).selectExpr(
        "id % 2 AS series", "floor(sqrt(id)) AS chunk", "id"
    )

    def build_window_exprs(window: str) -> dict[str, str]:
        return {
            "ids": f"collect_list(id) OVER ({window} ROWS BETWEEN 3 PRECEDING AND 2 FOLLOWING)"
        }

    result_df = apply_chunked_windows(
        df,
        build_window_exprs,
        series="series",
        chunk="chunk",
        order="id",
        before=3,
        after=2,
    )
    assert rows_of(result_df, "id", "ids") == [
        (n, [m for m in range(n - 6, n + 5, 2) if 0 <= m < 300]) for n in range(300)
    ]


@pytest.mark.parametrize("spans", [(12, 26, 9), (2, 500, 30)])
def test_ema_and_macd_match_reference(bars, contracts, spans):
    actual_rows = iter(rows_of(ema_macd(bars, *spans)))
    for series in contracts:
        closes = [float(row.close_price) for row in series]
        fast, slow = (
            exponential_moving_average(closes, 2 / (span + 1)) for span in spans[:2]
        )
        macd = [a - b for a, b in zip(fast, slow, strict=True)]
        signal = exponential_moving_average(macd, 2 / (spans[2] + 1))
        for row, *expected in zip(series, fast, slow, macd, signal, strict=True):
            contract, time, *values = next(actual_rows)
            assert (contract, time) == (row.contract, row.bar_time)
            assert values == pytest.approx(
                expected, rel=1e-11, abs=1e-13 * float(row.close_price)
            )
    assert next(actual_rows, None) is None


def test_rsi_and_atr_match_reference(bars, contracts):
    def apply_wilder_smoothing(values: list[Decimal]) -> list[float | None]:
        seeded = [float(sum(values[:14])) / 14, *map(float, values[14:])]
        return [None] * 14 + exponential_moving_average(seeded, 1 / 14)

    actual_rows = iter(rows_of(wilder_rsi_atr(bars)))
    for series in contracts:
        pairs = [
            (prev_row.close_price, row) for prev_row, row in itertools.pairwise(series)
        ]
        gains = apply_wilder_smoothing(
            [max(row.close_price - prev_close, 0) for prev_close, row in pairs]
        )
        losses = apply_wilder_smoothing(
            [max(prev_close - row.close_price, 0) for prev_close, row in pairs]
        )
        true_ranges = apply_wilder_smoothing(
            [
                max(row.high_price, prev_close) - min(row.low_price, prev_close)
                for prev_close, row in pairs
            ]
        )
        for row, gain, loss, atr in zip(
            series, gains, losses, true_ranges, strict=False
        ):
            contract, time, *values = next(actual_rows)
            assert (contract, time) == (row.contract, row.bar_time)
            if atr is None:
                assert values == [None, None]
            else:
                rsi = 100 * gain / (gain + loss) if gain + loss else 50
                assert values == pytest.approx([rsi, atr], rel=1e-10, abs=0)
    assert next(actual_rows, None) is None


def test_volume_bars_match_reference(bars, contracts, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    expected = []
    for series in contracts:
        groups, volume = [[]], 0
        for row in series:
            if volume >= 10_000:
                groups.append([])
                volume = 0
            groups[-1].append(row)
            volume += row.volume
        expected += [
            (
                *(group[0].contract, bar_number, group[0].bar_time, group[-1].bar_time),
                group[0].open_price,
                max(row.high_price for row in group),
                min(row.low_price for row in group),
                group[-1].close_price,
                sum(row.volume for row in group),
                len(group),
            )
            for bar_number, group in enumerate(groups, 1)
        ]
    assert rows_of(volume_bars(bars)) == expected


def test_swing_points_match_reference(bars, contracts):
    expected = []
    for series in contracts:
        extreme = series[0]
        kind = "HIGH"
        swing_counter = itertools.count(1)
        for row in series[1:]:
            close = row.close_price
            level = extreme.close_price
            if close > level if kind == "HIGH" else close < level:
                extreme = row
            elif (
                100 * close <= 99 * level
                if kind == "HIGH"
                else 100 * close >= 101 * level
            ):
                swing = (
                    next(swing_counter),
                    kind,
                    extreme.bar_time,
                    level,
                    row.bar_time,
                )
                expected.append((row.contract, *swing))
                extreme = row
                kind = "LOW" if kind == "HIGH" else "HIGH"
    assert rows_of(swing_points(bars)) == expected


@given(st.lists(st.integers(970, 1_030), min_size=1, max_size=12))
@settings(
    max_examples=300, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)
def test_day_transitions_match_reference_for_every_initial_state(closes):
    transitions = compute_day_transitions(closes, Fraction(1, 100))
    for initial_side, initial_level in itertools.product((1, -1), range(950, 1_050)):
        extreme_index = PRIOR_DAY_INDEX
        side = initial_side
        level = initial_level
        for i, close in enumerate(closes):
            if side * close > side * level:
                extreme_index, level = i, close
            elif side * 100 * close <= side * (100 - side) * level:
                extreme_index, side, level = i, -side, close
        *_, actual = (
            t
            for t in transitions
            if t.side == initial_side and t.from_level <= initial_level
        )
        assert (actual.extreme, actual.side_after) == (extreme_index, side)


def test_transition_count_is_bounded_for_long_slowly_rising_day():
    assert (
        len(
            compute_day_transitions(list(range(5_000_000, 5_020_000)), Fraction(1, 100))
        )
        <= 8
    )
