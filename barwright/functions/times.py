"""Bar timestamp and trading day expressions. Timestamps are wall-clock values (`timestamp_ntz`)."""

SECONDS_PER_DAY = 86_400

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# `yyyyMMdd HHmmss` in ASCII digits, excluding year 0000.
_BAR_TIME_PATTERN = r"\A(?!0000)[0-9]{8} [0-9]{6}"


def parse_bar_time(text: str, followed_by: str = r"\z") -> str:
    """Parse a strict `yyyyMMdd HHmmss` timestamp, returning null if malformed or out of range.

    `followed_by` is a regex that must match right after the timestamp (default: end of string).
    """
    iso = (
        f"concat(substr({text}, 1, 4), '-', substr({text}, 5, 2), '-', substr({text}, 7, 5),"
        f" ':', substr({text}, 12, 2), ':', substr({text}, 14, 2))"
    )
    matches_format = f"{text} RLIKE r'{_BAR_TIME_PATTERN}{followed_by}'"
    return f"if({matches_format}, try_cast({iso} AS timestamp_ntz), NULL)"


def format_bar_time(timestamp: str) -> str:
    """Format a whole-second timestamp as `yyyyMMdd HHmmss`."""
    return f"replace(replace(cast({timestamp} AS string), '-'), ':')"


def format_month(timestamp: str) -> str:
    """Format a date or timestamp as `yyyy-MM`."""
    return f"left(cast(date({timestamp}) AS string), 7)"


def epoch_seconds(timestamp: str) -> str:
    """Convert `timestamp` to whole seconds since 1970-01-01 00:00:00."""
    return f"cast({timestamp} - {_EPOCH} AS bigint)"


def from_epoch(offset: str, unit: str = "SECOND") -> str:
    """Return the timestamp `offset` units after 1970-01-01 00:00:00."""
    return f"timestampadd({unit}, {offset}, {_EPOCH})"


def bucket_start(timestamp: str, width_seconds: str | int) -> str:
    """Return the start of the time bucket containing `timestamp`.

    Buckets are anchored at a Saturday midnight, so weekly buckets align with contract windows and
    any width that evenly divides a day aligns with midnight.
    """
    origin = "TIMESTAMP_NTZ'1970-01-03 00:00:00'"
    elapsed = f"cast({timestamp} - {origin} AS bigint)"
    return f"timestampadd(SECOND, {elapsed} div ({width_seconds}) * ({width_seconds}), {origin})"


def trade_date(timestamp: str) -> str:
    """Return the date of `timestamp`, rolling weekends forward to the next Monday."""
    day = f"date({timestamp})"
    return f"if(weekday({day}) < 5, {day}, next_day({day}, 'MON'))"


def next_trading_day(day: str) -> str:
    """Return the first weekday strictly after `day`. Holidays are not skipped."""
    return trade_date(f"date_add({day}, 1)")
