"""Data quality and deduplication rules for the silver layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from barwright.functions import contracts
from barwright.functions.expressions import (
    first_matching_label,
    alias_exprs,
    alias_exprs_once,
)
from barwright.functions.prices import OHLCV_STRUCT
from barwright.functions.times import epoch_seconds, parse_bar_time, trade_date
from barwright.operators.chunked import UNBOUNDED_FRAME
from barwright.schemas import OHLCV_FIELDS

# Conditions that exclude a bronze row from silver, in order of precedence.
QUALITY_RULES = {
    "BAD_CODE": "delivery_month IS NULL",
    "BAD_TIME": "bar_time IS NULL",
    "OUTSIDE_WINDOW": f"date(bar_time) NOT BETWEEN {contracts.window_start('delivery_month')}"
    f" AND {contracts.expiry_date('delivery_month')}",
    "MISSING_VALUE": " OR ".join(f"{name} IS NULL" for name in OHLCV_FIELDS),
    "IMPOSSIBLE": "low_price <= 0 OR volume < 0 OR least(open_price, close_price) < low_price"
    " OR greatest(open_price, close_price) > high_price",
}

# Packs the contract code (parsed as base 36) and the bar's epoch seconds into one unique integer.
# Spark sorts on a prefix of the first key, so putting this key first avoids string comparisons.
BAR_KEY = f"bigint(conv(contract, 36, 10)) * 4200000000 + {epoch_seconds('bar_time')}"

_BAR_DIMENSIONS = {
    "contract": "contract",
    "root": contracts.extract_root("contract"),
    "bar_time": "bar_time",
    "trade_date": trade_date("bar_time"),
}

_PRECEDENCE = ("loaded_at", "bronze_id", *OHLCV_FIELDS)

# Structs compare field by field, so this selects the latest record by load time, then id.
_LATEST_RECORD = f"max(struct({', '.join(_PRECEDENCE)}))"
_LATEST_OHLCV = [f"winner.{name}" for name in OHLCV_FIELDS]


def flag_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Add the parsed `bar_time` and `flaw`, which is null for valid rows. Supports streaming."""
    parsed = bronze.select(
        "*",
        alias_exprs_once(
            bar_time=parse_bar_time("bar_timestamp"),
            delivery_month=contracts.delivery_month("source_file"),
        ),
    )
    return parsed.selectExpr(
        "* EXCEPT (delivery_month)", f"{first_matching_label(QUALITY_RULES)} AS flaw"
    )


def get_invalid_rows(bronze: DataFrame) -> DataFrame:
    """Return the bronze rows that fail a quality rule, with the reason in `flaw`."""
    return flag_invalid_rows(bronze).filter("flaw IS NOT NULL").drop("bar_time")


def get_valid_rows(bronze: DataFrame) -> DataFrame:
    """Return the valid rows, including duplicates, with silver column names."""
    valid_rows = flag_invalid_rows(bronze).filter("flaw IS NULL")
    return valid_rows.selectExpr(
        "source_file AS contract",
        "bar_time",
        f"{trade_date('bar_time')} AS trade_date",
        *OHLCV_FIELDS,
        "id AS bronze_id",
        "loaded_at",
    )


def get_candidate_days(bronze: DataFrame) -> DataFrame:
    """Return the contracts and trading days that may have valid rows, without parsing each row.

    The result has one row per contract and calendar date, with the bronze row count as `n_rows`.
    """
    by_date = bronze.groupBy(
        *alias_exprs(contract="source_file", day="left(bar_timestamp, 8)")
    )
    daily_counts = by_date.agg(*alias_exprs(n_rows="count(*)"))
    parsed_cols = alias_exprs_once(
        bar_time=parse_bar_time("concat(day, ' 000000')"),
        delivery_month=contracts.delivery_month("contract"),
    )
    days_in_window = daily_counts.select("*", parsed_cols).filter(
        f"NOT ({QUALITY_RULES['OUTSIDE_WINDOW']})"
    )
    return days_in_window.select(
        "contract", *alias_exprs(trade_date=trade_date("bar_time")), "n_rows"
    )


def group_by_bar(df: DataFrame) -> GroupedData:
    """Group valid rows by contract and time. Duplicates are aggregated before the shuffle.

    Both columns are explicit grouping keys, so later filters on them are pushed down to the scan.
    """
    return df.groupBy(*alias_exprs(bar_key=BAR_KEY), "contract", "bar_time")


def clean_bars(bronze: DataFrame) -> DataFrame:
    """Return the last loaded valid row per contract and time, with `root` and `trade_date`."""
    latest_records = group_by_bar(get_valid_rows(bronze)).agg(
        *alias_exprs(winner=_LATEST_RECORD)
    )
    return latest_records.select(
        *alias_exprs(**_BAR_DIMENSIONS), *_LATEST_OHLCV, "winner.bronze_id"
    )


def deduplicate_bars(df: DataFrame) -> DataFrame:
    """Deduplicate valid rows to the latest record per bar, with the row count as `n_seen`."""
    latest_records = group_by_bar(df).agg(
        *alias_exprs(winner=_LATEST_RECORD, n_seen="count(*)")
    )
    return latest_records.select(*alias_exprs(**_BAR_DIMENSIONS), "winner.*", "n_seen")


def merge_bars(
    df: DataFrame, version: int, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Upsert incoming valid rows (those with a null `merged_in`) into the existing silver bars.

    Keeps the latest record by `loaded_at`, then id, and counts each bar's valid rows in `n_seen`.
    Bars with an incoming row get `merged_in` set to `version` and `change` set to INSERTED,
    CONFIRMED or UPDATED; other bars keep their existing values.

    `partition_cols` must be constant within a bar. Input already partitioned by one of them is not
    shuffled again, and each task's output is sorted by those columns, contract and time. All rows
    of a bar go to one task, so call `deduplicate_bars` first if there may be very many duplicates.
    """
    keys = ", ".join([*partition_cols, "contract", "bar_time"])
    latest_first = ", ".join(f"{name} DESC" for name in _PRECEDENCE)
    bar_window = f"PARTITION BY {keys} ORDER BY {latest_first}"
    ranked = df.select(
        "*",
        *alias_exprs(
            place=f"row_number() OVER ({bar_window})",
            before=f"max(if(merged_in IS NULL, NULL, {OHLCV_STRUCT})) OVER ({bar_window} {UNBOUNDED_FRAME})",
            touched=f"bool_or(merged_in IS NULL) OVER ({bar_window} {UNBOUNDED_FRAME})",
            n_rows=f"sum(coalesce(n_seen, 1)) OVER ({bar_window} {UNBOUNDED_FRAME})",
        ),
    )
    is_unchanged = f"{OHLCV_STRUCT} = before"
    change_type = first_matching_label(
        {"INSERTED": "before IS NULL", "CONFIRMED": is_unchanged}, "UPDATED"
    )
    return ranked.filter("place = 1").select(
        *alias_exprs(**_BAR_DIMENSIONS | {"trade_date": "trade_date"}),
        *OHLCV_FIELDS,
        "bronze_id",
        "loaded_at",
        *alias_exprs(
            n_seen="n_rows",
            change=f"if(touched, {change_type}, change)",
            merged_in=f"if(touched, {version}, merged_in)",
        ),
        *partition_cols,
    )
