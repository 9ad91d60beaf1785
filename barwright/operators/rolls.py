"""Build a continuous futures series for each root, rolling contracts at expiry."""

from pyspark.sql import DataFrame

from barwright.functions import contracts
from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import cast_to_total_type
from barwright.operators.chunked import DAY_KEY, RUNNING_FRAME, prepare_for_self_join
from barwright.schemas import NUMBER_TYPE, PRICE_FIELDS

_BY_EXPIRY = "PARTITION BY root ORDER BY expiry"


def roll_schedule(bars: DataFrame) -> DataFrame:
    """Return each contract's period as its root's front contract and the roll gap to the next.

    The front contract on a given day is the next to expire among contracts with at least one bar.
    """
    return _compute_front_periods(bars).drop("trade_dates")


def continuous_series(bars: DataFrame) -> DataFrame:
    """Return each root's front-contract bars, back-adjusted by the sum of all later roll gaps."""
    bars = prepare_for_self_join(bars, DAY_KEY)
    cumulative_gap = f"sum(roll_gap) OVER ({_BY_EXPIRY} DESC {RUNNING_FRAME})"
    front_days = (
        _compute_front_periods(bars)
        .select(
            "contract",
            "trade_dates",
            *alias_exprs(adjustment=cast_to_total_type(f"nvl({cumulative_gap}, 0)")),
        )
        .select(
            "contract", "adjustment", *alias_exprs(trade_date="explode(trade_dates)")
        )
    )
    return bars.join(front_days, DAY_KEY).select(
        "root",
        "bar_time",
        "contract",
        *alias_exprs(
            **{
                field: cast_to_total_type(f"{field} + adjustment")
                for field in PRICE_FIELDS
            }
        ),
        "volume",
        "adjustment",
    )


def _compute_front_periods(bars: DataFrame) -> DataFrame:
    """Compute the roll schedule and each front contract's trade dates from daily aggregates."""
    daily_summary = bars.groupBy("contract", "trade_date").agg(
        *alias_exprs(
            root=contracts.extract_root("contract"),
            expiry=contracts.expiry_date(contracts.delivery_month("contract")),
            first_time="min(bar_time)",
            last_time="max(bar_time)",
            n_bars="count(*)",
            first_open="min_by(open_price, bar_time)",
            last_close="max_by(close_price, bar_time)",
        )
    )
    prev_expiry = f"max(expiry) OVER ({_BY_EXPIRY} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    front_periods = (
        daily_summary.select("*", *alias_exprs(expiry_before=prev_expiry))
        .filter("expiry_before IS NULL OR expiry_before < trade_date")
        .groupBy("root", "contract", "expiry")
        .agg(
            *alias_exprs(
                first_time="min(first_time)",
                last_time="max(last_time)",
                n_bars="sum(n_bars)",
                first_open="min_by(first_open, trade_date)",
                last_close="max_by(last_close, trade_date)",
                trade_dates="collect_list(trade_date)",
            )
        )
    )
    roll_columns = alias_exprs(
        next_contract=f"lead(contract) OVER ({_BY_EXPIRY})",
        roll_gap=f"cast(lead(first_open) OVER ({_BY_EXPIRY}) - last_close AS {NUMBER_TYPE})",
    )
    return front_periods.select("*", *roll_columns).drop("first_open", "last_close")
