"""Data quality and completeness checks for stored bars."""

from decimal import Decimal

from pyspark.sql import DataFrame

from barwright.functions import contracts
from barwright.functions.expressions import alias_exprs, alias_exprs_once
from barwright.functions.prices import OHLCV_STRUCT
from barwright.functions.times import epoch_seconds, next_trading_day, parse_bar_time
from barwright.operators.chunked import (
    first_per,
    apply_chunked_windows,
    prepare_for_self_join,
)
from barwright.operators.cleaning import (
    QUALITY_RULES,
    flag_invalid_rows,
    get_valid_rows,
)
from barwright.operators.naming import listed_contracts
from barwright.schemas import NUMBER_TYPE, OHLCV_FIELDS


def quality_report(bronze: DataFrame) -> DataFrame:
    """Count invalid rows (by quality rule) and clean, duplicate and conflicting rows per file."""
    variants = (
        flag_invalid_rows(bronze)
        .groupBy(
            *alias_exprs(bar_time="if(flaw IS NULL, bar_time, NULL)"),
            "source_file",
            "flaw",
            *alias_exprs(numbers=f"if(flaw IS NULL, {OHLCV_STRUCT}, NULL)"),
        )
        .agg(*alias_exprs(n_rows="count(*)", latest="max(struct(loaded_at, id))"))
    )
    bar_counts = variants.groupBy("bar_time", "source_file", "flaw").agg(
        *alias_exprs(n_rows="sum(n_rows)", n_like_clean="max_by(n_rows, latest)")
    )
    rule_aggs = {
        f"n_{rule.lower()}": f"sum(if(flaw = '{rule}', n_rows, 0))"
        for rule in QUALITY_RULES
    }
    return bar_counts.groupBy("source_file").agg(
        *alias_exprs(
            n_rows="sum(n_rows)",
            **rule_aggs,
            n_clean="count_if(flaw IS NULL)",
            n_repeats="sum(if(flaw IS NULL, n_like_clean - 1, 0))",
            n_conflicts="sum(if(flaw IS NULL, n_rows - n_like_clean, 0))",
        )
    )


def contract_freshness(bronze: DataFrame) -> DataFrame:
    """Report the latest price, load time and invalid row count per file. Supports streaming."""
    latest_valid_bar = (
        "max(if(flaw IS NULL, struct(bar_time, loaded_at, id, close_price), NULL))"
    )
    freshness_aggs = alias_exprs(
        n_rows="count(*)",
        n_flawed="count(flaw)",
        last_loaded_at="max(loaded_at)",
        last_bar_time=f"{latest_valid_bar}.bar_time",
        last_close=f"{latest_valid_bar}.close_price",
    )
    return flag_invalid_rows(bronze).groupBy("source_file").agg(*freshness_aggs)


def revision_history(bronze: DataFrame) -> DataFrame:
    """Return every version of each corrected bar with its validity interval (SCD Type 2).

    Rows are deduplicated within each load first, so a bar's window holds one row per load.
    """
    load_window = "PARTITION BY bar_time, contract ORDER BY loaded_at"
    return (
        first_per(
            get_valid_rows(bronze), "bar_time, contract, loaded_at", "bronze_id DESC"
        )
        .select("*", *alias_exprs(previous=f"lag({OHLCV_STRUCT}) OVER ({load_window})"))
        .filter(f"previous IS DISTINCT FROM {OHLCV_STRUCT}")
        .select(
            "contract",
            "bar_time",
            *alias_exprs(version_no=f"row_number() OVER ({load_window})"),
            *OHLCV_FIELDS,
            *alias_exprs(
                valid_from="loaded_at", valid_to=f"lead(loaded_at) OVER ({load_window})"
            ),
        )
        .filter("version_no > 1 OR valid_to IS NOT NULL")
    )


def next_trading_days(bronze: DataFrame) -> DataFrame:
    """Return the next trading day, and whether it has bars, for each source file and bar date."""
    dates = (
        bronze.select(
            "source_file",
            alias_exprs_once(bar_date=f"date({parse_bar_time('bar_timestamp')})"),
        )
        .filter("bar_date IS NOT NULL")
        .distinct()
        .select("*", *alias_exprs(next_trading_day=next_trading_day("bar_date")))
    )
    next_dates = (
        "collect_list(bar_date) OVER (PARTITION BY source_file ORDER BY bar_date"
        " ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)"
    )
    return dates.select(
        "*",
        *alias_exprs(next_has_bars=f"array_contains({next_dates}, next_trading_day)"),
    )


def contract_coverage(bars: DataFrame, listings: DataFrame) -> DataFrame:
    """Summarize the weekdays with no bars for each listed contract, within its root's date range."""
    by_contract = prepare_for_self_join(bars, ["contract"]).groupBy("contract")
    observed_days = by_contract.agg(*alias_exprs(days="collect_set(trade_date)"))
    root_date_ranges = observed_days.groupBy(
        *alias_exprs(root=contracts.extract_root("contract"))
    ).agg(
        *alias_exprs(span_start="min(array_min(days))", span_end="max(array_max(days))")
    )
    all_days = "sequence(greatest(window_start, span_start), least(expiry, span_end))"
    longest_run = """aggregate(
        expected,
        struct(0 AS run, 0 AS longest),
        (so_far, day) -> if(
            array_contains(missing, day),
            struct(so_far.run + 1 AS run, greatest(so_far.longest, so_far.run + 1) AS longest),
            struct(0 AS run, so_far.longest AS longest))
    ).longest"""
    return (
        listed_contracts(root_date_ranges, listings)
        .select(
            "contract",
            *alias_exprs(expected=f"filter({all_days}, day -> weekday(day) < 5)"),
        )
        .join(observed_days, "contract", "left")
        .select(
            "*",
            *alias_exprs(missing="nvl2(days, array_except(expected, days), expected)"),
        )
        .select(
            "contract",
            *alias_exprs(
                n_expected="size(expected)",
                n_missing="size(missing)",
                first_missing="array_min(missing)",
                longest_missing_run=longest_run,
            ),
        )
    )


def bar_gaps(bars: DataFrame, max_gap_seconds: int = 300) -> DataFrame:
    """Find gaps over `max_gap_seconds` between consecutive bars, per contract and trading day.

    Bars are pre-aggregated into time buckets of that length. No gap fits inside a bucket, so
    only the buckets need sorting.
    """
    buckets = bars.groupBy(
        "contract",
        "trade_date",
        *alias_exprs(cell=f"{epoch_seconds('bar_time')} div {max_gap_seconds}"),
    ).agg(
        *alias_exprs(
            gap_end="min(bar_time)",
            last_time="max(bar_time)",
            first_open="min_by(open_price, bar_time)",
            last_close="max_by(close_price, bar_time)",
        )
    )
    bucket_window = "PARTITION BY contract, trade_date ORDER BY cell"
    gap_start = f"lag(last_time) OVER ({bucket_window})"
    return buckets.select(
        "contract",
        "trade_date",
        *alias_exprs(gap_start=gap_start),
        "gap_end",
        *alias_exprs(
            gap_seconds=f"cast(gap_end - {gap_start} AS bigint)",
            price_jump=f"cast(first_open - lag(last_close) OVER ({bucket_window}) AS {NUMBER_TYPE})",
        ),
    ).filter(f"gap_seconds > {max_gap_seconds}")


def price_spikes(
    bars: DataFrame, neighbours: int = 5, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Find bars whose close deviates from the rolling median by more than a relative `tolerance`.

    The window covers the bar and `neighbours` bars on each side. Bars with an incomplete window
    are skipped.
    """

    def build_window_exprs(window: str) -> dict[str, str]:
        offsets = range(-neighbours, neighbours + 1)
        return {
            "closes": f"array({', '.join(_shifted_close(n, window) for n in offsets)})"
        }

    windowed = apply_chunked_windows(
        bars.select("contract", "trade_date", "bar_time", "close_price"),
        build_window_exprs,
        series="contract",
        chunk="trade_date",
        order="bar_time",
        before=neighbours,
        after=neighbours,
    )
    has_full_window = f"closes[0] IS NOT NULL AND closes[{2 * neighbours}] IS NOT NULL"
    median = alias_exprs_once(
        median_close=f"if({has_full_window}, sort_array(closes)[{neighbours}], NULL)"
    )
    with_median = windowed.select("contract", "bar_time", "close_price", median)
    return with_median.filter(
        f"abs(close_price - median_close) > {tolerance} * median_close"
    )


def _shifted_close(offset: int, window: str) -> str:
    return f"lead(close_price, {offset}) OVER ({window})" if offset else "close_price"
