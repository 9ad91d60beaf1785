"""Example-based tests on small synthetic bar datasets with hand-computed expected rows.

Each test covers the tie-breaking and boundary cases of its rule. 6 January 2025 is a Monday.
"""

import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from barwright.operators.backtest import crossover_backtest
from barwright.operators.cleaning import clean_bars
from tests.builders import make_bar, make_bronze_df, rows_of, with_ids
from tests.compare import get_query_plan

NOON = datetime(2025, 1, 6, 12)
MONDAY = NOON.date()


def at(seconds: int = 0, days: int = 0) -> datetime:
    return NOON + timedelta(days, seconds)


def weekdays(count: int) -> list[datetime]:
    return [at(days=n // 5 * 7 + n % 5) for n in range(count)]


def make_bar_series(contract: str, closes, times=None) -> list[dict]:
    times = times or [at(60 * n) for n in range(len(closes))]
    return [
        make_bar(contract, time, close)
        for time, close in zip(times, closes, strict=False)
    ]


@pytest.fixture
def run(run_query):
    return lambda query_name, *bars, **tables: run_query(
        query_name, bronze_bars=with_ids(bars), **tables
    )


def test_detects_gaps_over_300_seconds_within_a_trading_day(run):
    sunday = datetime(2025, 1, 5, 23, 59)
    bars = make_bar_series(
        "ESH25", [9, 10, 11, 14, 20], [sunday, at(), at(300), at(601), at(days=1)]
    )
    assert run("bar_gaps", *bars) == [
        ("ESH25", MONDAY, sunday, at(), 43_260, 1),
        ("ESH25", MONDAY, at(300), at(601), 301, 3),
    ]


def test_spikes_require_full_window_and_deviation_over_two_percent(run):
    closes = [500, *[100] * 4, 102, "102.000001", 98, "97.999999", *[100] * 4, 1]
    assert run("price_spikes", *make_bar_series("ESH25", closes, weekdays(14))) == [
        ("ESH25", at(days=8), Decimal("102.000001"), 100),
        ("ESH25", at(days=10), Decimal("97.999999"), 100),
    ]


def test_minute_grid_forward_fills_closes_within_each_day(run):
    bars = make_bar_series("ESH25", [1, 2, 3, 4], [at(5), at(59), at(180), at(days=1)])
    assert run("minute_grid_fill", *bars) == [
        ("ESH25", at(), 2, 2, False),
        ("ESH25", at(60), 2, 0, True),
        ("ESH25", at(120), 2, 0, True),
        ("ESH25", at(180), 3, 1, False),
        ("ESH25", at(days=1), 4, 1, False),
    ]


def test_resample_buckets_are_start_inclusive_and_weeks_begin_on_saturday(run):
    saturday = datetime(2025, 1, 11)
    times = [saturday + timedelta(seconds=n) for n in (-1, 0, 299, 300)]
    actual = run("resampled_bars", *make_bar_series("ESH25", [1, 3, 2, 5], times))
    assert [
        (width, (time - saturday).total_seconds() / 60, *rest)
        for width, _, time, *rest in actual
    ] == [
        (5, -5, 1, 1, 1, 1, 1, 1),
        (5, 0, 3, 3, 2, 2, 2, 2),
        (5, 5, 5, 5, 5, 5, 1, 1),
        (15, -15, 1, 1, 1, 1, 1, 1),
        (15, 0, 3, 5, 2, 5, 3, 3),
        (60, -60, 1, 1, 1, 1, 1, 1),
        (60, 0, 3, 5, 2, 5, 3, 3),
        (10_080, -10_080, 1, 1, 1, 1, 1, 1),
        (10_080, 0, 3, 5, 2, 5, 3, 3),
    ]


def test_point_in_time_bars_exclude_loads_exactly_at_cutoff(run):
    bars = make_bar("ESH25", NOON, 1, "2025-01-01"), make_bar(
        "ESH25", NOON, 2, "2025-07-01"
    )
    assert run("daily_bars_as_known", *bars) == [
        (date(2025, 7, 1), "ESH25", MONDAY, 1, 1, 1, True),
        (date(2026, 1, 1), "ESH25", MONDAY, 2, 1, 1, False),
    ]


def test_front_contract_rolls_after_expiry_and_prices_are_back_adjusted(run):
    expiry = datetime(2025, 3, 21, 12)
    monday = datetime(2025, 3, 24)
    june = datetime(2025, 6, 2)
    bars = [
        make_bar("ESH25", expiry, 10),
        make_bar("ESJ25", expiry, 50),
        make_bar("ESM25", june, 2),
    ]
    bars.append(make_bar("ESJ25", monday, 20, open_price=13, low_price=13))
    assert run("roll_schedule", *bars) == [
        ("ES", "ESH25", date(2025, 3, 21), expiry, expiry, 1, "ESJ25", 3),
        ("ES", "ESJ25", date(2025, 4, 18), monday, monday, 1, "ESM25", -18),
        ("ES", "ESM25", date(2025, 6, 20), june, june, 1, None, None),
    ]
    assert run("continuous_series", *bars) == [
        ("ES", expiry, "ESH25", -5, -5, -5, -5, 1, -15),
        ("ES", monday, "ESJ25", -5, 2, -5, 2, 1, -18),
        ("ES", june, "ESM25", 2, 2, 2, 2, 1, 0),
    ]


def test_vwap_is_null_until_first_volume_and_resets_daily(run):
    bars = [
        make_bar("ESH25", at(), 50, volume=0),
        make_bar("ESH25", at(1), 9, high_price=12),
    ]
    bars += [make_bar("ESH25", at(2), 20, volume=3), make_bar("ESH25", at(days=1), 7)]
    actual = run("running_vwap", *bars)
    assert [row[2:] for row in actual] == [(0, None), (1, 10), (4, 17.5), (1, 7)]


def test_moving_bands_start_at_twentieth_bar_and_span_days(run):
    actual = run(
        "moving_bands", *make_bar_series("ESH25", [30] + [10] * 20, weekdays(21))
    )
    band_offset = 2 * math.sqrt(19)
    assert [row[2:] for row in actual] == [(None,) * 5] * 19 + [
        (11, approx(11 + band_offset), approx(11 - band_offset), 30, 10),
        (10, 10, 10, 10, 10),
    ]


def test_volume_profile_uses_inclusive_thresholds_and_breaks_ties_by_lowest_price(run):
    volumes = {1: 0, 2: 15, 3: 35, 4: 35, 5: 15}
    bars = [
        make_bar("ESH25", at(close), close, volume=volume)
        for close, volume in volumes.items()
    ]
    bars.append(make_bar("ESH25", at(days=1), volume=0))
    assert run("volume_profile", *bars) == [("ESH25", MONDAY, 5, 3, 35, 2, 4)]


def test_realized_volatility_excludes_overnight_returns(run):
    bars = make_bar_series(
        "ESH25", [10, 20, 20, 10, 99], [at(), at(1), at(2), at(3), at(days=1)]
    )
    assert run("realized_volatility", *bars) == [
        (
            "ESH25",
            MONDAY,
            3,
            approx(math.log(2) * 2**0.5),
            approx(math.log(2) ** 0.5 / 2),
        ),
        ("ESH25", date(2025, 1, 7), 0, None, 0),
    ]


def test_seasonality_buckets_by_calendar_day_and_interpolates_medians(run):
    bars = [
        make_bar("ESH25", datetime(2025, 1, 5, 23, 30), 10, volume=2),
        make_bar("NQH25", NOON, volume=0),
    ]
    bars += [
        make_bar("ESH25", at(), 20, volume=1),
        make_bar("ESH25", at(1_799), 20, volume=5),
    ]
    assert run("intraday_seasonality", *bars) == [
        ("ES", 1, 24, 2, 3, 0.75, approx(math.log(2) / 2)),
        ("ES", 7, 47, 1, 2, 0.25, None),
        ("NQ", 1, 24, 1, 0, None, None),
    ]


def test_max_drawdown_picks_earliest_tie_and_recovers_at_peak_price(run):
    days = weekdays(7)
    bars = make_bar_series("ESH25", [9, 9, 5, 8, 9, 5, 6], days) + make_bar_series(
        "NQH25", [1, 2], days
    )
    assert run("max_drawdown", *bars, *make_bar_series("YMH25", [3, 1], days)) == [
        ("ESH25", 4, days[0], 9, days[2], days[4]),
        ("NQH25", 0, days[0], 1, days[0], days[1]),
        ("YMH25", 2, days[0], 3, days[1], None),
    ]


def test_largest_moves_use_inclusive_1800_second_lookback_and_rank_top_ten_days(run):
    bars = make_bar_series("ESH25", [10, 15, 90], [at(), at(1_800), at(3_601)])
    flat_days = weekdays(12)[1:]
    assert run(
        "largest_moves", *bars, *make_bar_series("ESH25", [1] * 11, flat_days)
    ) == [
        ("ES", 1, MONDAY, "ESH25", at(1_800), 5),
        *(
            ("ES", rank, day.date(), "ESH25", day, 0)
            for rank, day in enumerate(flat_days[:9], 2)
        ),
    ]


def test_asof_join_uses_300_second_tolerance_and_nearest_expiry(run):
    bars = [make_bar("ESH25", NOON, 4), make_bar("ESG25", NOON, 2)]
    assert run(
        "pair_ratio_asof",
        *bars,
        *make_bar_series("NQH25", [6] * 3, [at(-1), at(300), at(301)]),
    ) == [
        ("NQH25", at(-1), None, None, None, None),
        ("NQH25", at(300), "ESG25", NOON, 2, 3),
        ("NQH25", at(301), None, None, None, None),
    ]


def test_correlations_require_twenty_overlapping_returns_and_nonzero_variance(run):
    closes = {
        "A": [1, 2] * 11,
        "B": [4, 1] * 11,
        "C": [2**n for n in range(21)],
        "D": [1, 2] * 10,
    }
    bars = [
        row
        for root in closes
        for row in make_bar_series(f"{root}H25", closes[root], weekdays(21))
    ]
    assert run("root_correlations", *bars) == [
        ("A", "B", 20, approx(-1), approx(-2)),
        ("A", "C", 20, None, None),
        ("B", "C", 20, None, None),
    ]


def test_correlated_roots_are_grouped_transitively(run):
    closes = {
        "A": [1, 2, 1, 2],
        "B": [1, 2, 4, 2],
        "AB": [1, 4, 4, 4],
        "Z": [2, 1, 2, 1],
    }
    bars = [
        row
        for root in closes
        for row in make_bar_series(f"{root}H25", closes[root] * 6, weekdays(21))
    ]
    assert run("correlated_root_groups", *bars) == [
        ("A", "A", 3, 1),
        ("AB", "A", 3, 2),
        ("B", "A", 3, 1),
        ("Z", "Z", 1, 0),
    ]


def test_quality_report_classifies_rows_by_first_failed_check_or_deduplication_result(
    run,
):
    bars = [
        make_bar("esh25", "junk"),
        make_bar("ESH25", "junk", None),
        make_bar("ESH25", at(days=99), None),
    ]
    bars += [make_bar("ESH25", NOON, -1, volume=None), make_bar("ESH25", NOON, 0)]
    bars += [make_bar("ESH25", NOON, close) for close in (1, 1, 2, 2)]
    assert run("bar_quality_report", *bars) == [
        ("ESH25", 8, 0, 1, 1, 1, 1, 1, 1, 2),
        ("esh25", 1, 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_revision_history_records_reverted_values_and_skips_unchanged_redeliveries(run):
    loads = [(1, 1), (2, 1), (3, 9), (3, 2), (4, 1)]
    bars = [
        make_bar("ESH25", NOON, close, f"2025-0{month}-01") for month, close in loads
    ]
    actual = run("bar_revision_history", *bars, make_bar("ESH25", at(1)))
    assert [(row[2], row[6], *row[8:]) for row in actual] == [
        (1, 1, datetime(2025, 1, 1), datetime(2025, 3, 1)),
        (2, 2, datetime(2025, 3, 1), datetime(2025, 4, 1)),
        (3, 1, datetime(2025, 4, 1), None),
    ]


def test_coverage_counts_consecutive_missing_days_across_weekends(run):
    listings = [{"root": "ES", "month_code": month} for month in "FH"]
    bars = make_bar_series("ESH25", [1, 1, 1], [at(), at(days=3), at(days=9)])
    assert run("contract_coverage", *bars, listings=listings) == [
        ("ESF25", 8, 8, MONDAY, 8),
        ("ESH25", 8, 5, date(2025, 1, 7), 3),
    ]


def test_expiry_calendar_lists_third_fridays_in_stored_contract_range(run):
    listings = [
        {"root": root, "month_code": month} for root in ("ES", "NQ") for month in "HMUZ"
    ]
    assert run(
        "expiry_calendar",
        make_bar("ESH24", ""),
        make_bar("ESU24", ""),
        listings=listings,
    ) == [
        ("ESH24", "ES", date(2024, 3, 15)),
        ("ESM24", "ES", date(2024, 6, 21)),
        ("ESU24", "ES", date(2024, 9, 20)),
    ]


def test_backtest_trades_on_bar_after_signal_and_breaks_ties_by_shorter_window(spark):
    closes = [10, 12, 15, 11, 11, 20, 18]
    bars = clean_bars(
        make_bronze_df(spark, *make_bar_series("ESH25", closes, weekdays(7)))
    )
    assert rows_of(crossover_backtest(bars, date(2025, 1, 8), [1], [2, 3])) == [
        ("ES", 1, 2, 4, 0, -13, 13, True),
        ("ES", 1, 3, 3, 0, -7, 9, False),
    ]


def test_backtest_sorts_bars_once_for_all_rules(spark):
    bars = clean_bars(make_bronze_df(spark, *make_bar_series("ESH25", [10, 12, 15])))
    sorts = re.findall(
        r"- Sort \[(.*)\]", get_query_plan(crossover_backtest(bars, MONDAY))
    )
    bar_time_sorts = [keys for keys in sorts if "bar_time" in keys]
    assert bar_time_sorts
    assert not any("fast_bars" in keys for keys in bar_time_sorts)


def test_backtest_handles_null_root_null_prices_duplicates_and_empty_input(spark):
    closes = map(Decimal, [10, 12, 15, 11, 11, 20, 18])
    rows = [
        (None, time, close, close)
        for time, close in zip(weekdays(7), closes, strict=True)
    ]
    rows += [("NQ", time, None, None) for time in weekdays(7)]
    rows += [("YM", NOON, Decimal(5), Decimal(5))] * 2
    price_schema = "open_price decimal(28,6), close_price decimal(28,6)"
    bars = spark.createDataFrame(
        rows, f"root string, bar_time timestamp_ntz, {price_schema}"
    )

    assert rows_of(crossover_backtest(bars, date(2025, 1, 8), [1], [2, 3])) == [
        (None, 1, 2, 4, 0, -13, 13, True),
        (None, 1, 3, 3, 0, -7, 9, False),
        ("NQ", 1, 2, 0, 0, None, None, True),
        ("NQ", 1, 3, 0, 0, None, None, False),
        ("YM", 1, 2, 0, 0, 0, 0, True),
        ("YM", 1, 3, 0, 0, 0, 0, False),
    ]
    assert crossover_backtest(bars.limit(0), MONDAY).isEmpty()
