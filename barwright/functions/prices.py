"""Arithmetic on prices and volumes."""

from barwright.schemas import OHLCV_FIELDS, TOTAL_TYPE

# A bar's OHLCV fields as a single struct, for null-safe comparison.
OHLCV_STRUCT = f"struct({', '.join(OHLCV_FIELDS)})"

MILLION = 1_000_000


def cast_to_total_type(amount: str) -> str:
    """Cast an exact sum to the storage type for totals."""
    return f"cast({amount} AS {TOTAL_TYPE})"


def to_millionths(number: str) -> str:
    """Convert a decimal with scale 6 to an exact integer number of millionths."""
    return f"cast({number} * {MILLION} AS bigint)"


def log_ratio(numerator: str, denominator: str) -> str:
    """Return the natural log of the ratio of two positive prices."""
    return f"ln(double({numerator}) / double({denominator}))"


def ohlcv_aggregates(
    time_col: str = "bar_time", n_bars: str = "count(*)"
) -> dict[str, str]:
    """Return the aggregate expressions that downsample bars, ordered by `time_col`, to one bar."""
    return {
        "open_price": f"min_by(open_price, {time_col})",
        "high_price": "max(high_price)",
        "low_price": "min(low_price)",
        "close_price": f"max_by(close_price, {time_col})",
        "volume": cast_to_total_type("sum(volume)"),
        "n_bars": n_bars,
    }
