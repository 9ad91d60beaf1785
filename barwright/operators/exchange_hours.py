"""Regular sessions, overnight trading and opening gaps in the exchange's local time."""

from dataclasses import dataclass
from datetime import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import convert_timezone, expr, lit

from barwright.functions.expressions import alias_exprs, alias_exprs_once
from barwright.operators.chunked import RUNNING_FRAME, prepare_for_self_join
from barwright.schemas import NUMBER_TYPE


@dataclass(frozen=True)
class ExchangeHours:
    """Regular trading hours: `opens` to `closes` (exclusive) in `zone`, Monday to Friday."""

    zone: str = "America/Chicago"
    opens: time = time(8, 30)
    closes: time = time(15)

    def __post_init__(self):
        if self.opens >= self.closes:
            raise ValueError(
                "regular hours must open before they close, on the same day"
            )


def summarize_sessions(
    bars: DataFrame, hours: ExchangeHours = ExchangeHours(), bar_zone: str = "UTC"
) -> DataFrame:
    """Return one row per contract and local date that has bars in regular trading hours.

    Bar times are interpreted in `bar_zone`. Bars outside regular hours count as overnight trading
    for the contract's next session, however far ahead it is. `opening_gap` is the open minus the
    previous session's close, and `filled_at` is the local time of the first regular-hours bar that
    trades back to that close.

    Bars are aggregated by day first, so only daily summaries are sorted within each contract.
    """
    session_keys = ["contract", "day"]
    local_bars = prepare_for_self_join(
        _with_exchange_time(bars, hours, bar_zone), session_keys
    )
    regular_filter = "FILTER (WHERE is_regular)"
    overnight_filter = "FILTER (WHERE NOT is_regular)"
    reverse_window = f"PARTITION BY contract ORDER BY day DESC {RUNNING_FRAME}"
    sessions = (
        local_bars.groupBy(*session_keys)
        .agg(
            *alias_exprs(
                open=f"min_by(open_price, bar_time) {regular_filter}",
                close=f"max_by(close_price, bar_time) {regular_filter}",
                high=f"max(high_price) {overnight_filter}",
                low=f"min(low_price) {overnight_filter}",
            )
        )
        .withColumn("day", expr(f"min(nvl2(open, day, NULL)) OVER ({reverse_window})"))
        .groupBy(*session_keys)
        .agg(
            *alias_exprs(
                open="max(open)", close="max(close)", high="max(high)", low="min(low)"
            )
        )
        .filter("open IS NOT NULL")
        .withColumn(
            "before", expr("lag(close) OVER (PARTITION BY contract ORDER BY day)")
        )
    )
    fills_gap = "open > before AND low_price <= before OR open < before AND high_price >= before"
    return (
        local_bars.join(sessions, session_keys)
        .groupBy("contract", *alias_exprs(session_date="day"))
        .agg(
            *alias_exprs(
                open_price="max(open)",
                close_price="max(close)",
                overnight_high="max(high)",
                overnight_low="min(low)",
                opening_gap=f"cast(max(open - before) AS {NUMBER_TYPE})",
                filled_at=f"min(local_time) FILTER (WHERE is_regular AND ({fills_gap}))",
            )
        )
    )


def _with_exchange_time(
    bars: DataFrame, hours: ExchangeHours, bar_zone: str
) -> DataFrame:
    """Add `local_time`, `is_regular` and `day`, the local date that rolls over at the close."""
    open_second, close_second = (
        3600 * t.hour + 60 * t.minute + t.second for t in (hours.opens, hours.closes)
    )
    second_of_day = (
        "(3600 * hour(local_time) + 60 * minute(local_time) + second(local_time))"
    )
    local_time = convert_timezone(lit(bar_zone), lit(hours.zone), "bar_time")
    is_regular = f"weekday(date(local_time)) < 5 AND {second_of_day} BETWEEN {open_second} AND {close_second - 1}"
    day = f"date_add(date(local_time), int({second_of_day} >= {close_second}))"
    local_bars = bars.withColumn("local_time", local_time)
    return local_bars.select("*", alias_exprs_once(is_regular=is_regular, day=day))
