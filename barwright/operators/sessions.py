"""Gap-based sessionization of trading activity, with incremental merging across batches."""

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs
from barwright.functions.times import epoch_seconds
from barwright.operators.chunked import PRECEDING_FRAME, RUNNING_FRAME

MAX_SESSION_GAP_SECONDS = 1_800

_HIGH_LOW_AGGS = {"high_price": "max(high_price)", "low_price": "min(low_price)"}


def aggregate_session_buckets(
    bars: DataFrame, max_gap_seconds: int = MAX_SESSION_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each contract's rows into time buckets too short to contain a session break."""
    buckets = bars.groupBy(
        "contract",
        *alias_exprs(cell=f"{epoch_seconds('bar_time')} div {max_gap_seconds}"),
    )
    boundary_aggs = {"session_start": "min(bar_time)", "session_end": "max(bar_time)"}
    return buckets.agg(
        *alias_exprs(**boundary_aggs, n_rows="count(*)", **_HIGH_LOW_AGGS)
    ).drop("cell")


def join_stretches(
    sessions: DataFrame, max_gap_seconds: int = MAX_SESSION_GAP_SECONDS
) -> DataFrame:
    """Merge partial or complete sessions that overlap or are at most `max_gap_seconds` apart."""
    window = "PARTITION BY contract ORDER BY session_start"
    session_cutoff = f"max(session_end) OVER ({window} {PRECEDING_FRAME}) + INTERVAL {max_gap_seconds} SECONDS"
    boundary_aggs = {
        "session_start": "min(session_start)",
        "session_end": "max(session_end)",
    }
    return (
        sessions.select(
            "*", *alias_exprs(after_break=f"session_start > {session_cutoff}")
        )
        .select(
            "*",
            *alias_exprs(
                session_no=f"count_if(after_break) OVER ({window} {RUNNING_FRAME})"
            ),
        )
        .groupBy("contract", "session_no")
        .agg(*alias_exprs(**boundary_aggs, n_rows="sum(n_rows)", **_HIGH_LOW_AGGS))
        .drop("session_no")
    )
