"""Test contract windows and trading days against known dates."""

from datetime import date

from barwright.functions.times import next_trading_day, trade_date
from barwright.operators.naming import contract_windows
from tests.builders import make_bar, make_bronze_df, rows_of

CONTRACT_WINDOWS = [
    ("ESH00", date(1999, 12, 18), date(2000, 3, 17)),
    ("ESH24", date(2023, 12, 16), date(2024, 3, 15)),
    ("ESH25", date(2024, 12, 21), date(2025, 3, 21)),
    ("ESM24", date(2024, 3, 16), date(2024, 6, 21)),
    ("ESU24", date(2024, 6, 22), date(2024, 9, 20)),
    ("ESZ99", date(2099, 9, 19), date(2099, 12, 18)),
    ("NQM26", date(2026, 3, 21), date(2026, 6, 19)),
]


def test_contract_windows_run_from_saturday_to_third_friday(spark):
    names = [code for code, _, _ in CONTRACT_WINDOWS] + ["ESH25", "esh25", "ESH25 "]
    windows = contract_windows(
        make_bronze_df(spark, *(make_bar(name, "") for name in names))
    )
    assert rows_of(windows, "contract", "window_start", "expiry") == CONTRACT_WINDOWS


def test_trading_days_skip_weekends_but_not_holidays(spark):
    days_df = spark.sql("SELECT explode(array(12, 13, 14, 15, 24)) AS n")
    date_expr = "make_date(2024, 12, n)"
    result_df = days_df.selectExpr(
        "n", f"day({trade_date(date_expr)})", f"day({next_trading_day(date_expr)})"
    )
    assert rows_of(result_df) == [
        (12, 12, 13),
        (13, 13, 16),
        (14, 16, 16),
        (15, 16, 16),
        (24, 24, 25),
    ]
