"""Monitor a running watcher using only its text log."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.contracts import delivery_month
from barwright.functions.expressions import alias_exprs
from barwright.operators.logs import parse_entry_headers
from barwright.plans.warehouse import Warehouse
from barwright.sources.layer import Commit, Table
from barwright.sources.text_log import TextLog
from barwright.streaming.alerts import keep_rejection_alerts
from barwright.streaming.sink import POLL_SECONDS, Fold, commit_batches

LOGGED_OUTCOMES = Table(
    "logged_outcomes",
    {
        "source_file": "string",
        "outcome": "string",
        "level": "string",
        "message": "string",
        "n_entries": "bigint",
        "last_logged_at": "timestamp_ntz",
    },
)


def monitor_log(
    warehouse: Warehouse, log_dir: str, poll_seconds: float | None = POLL_SECONDS
) -> list[StreamingQuery]:
    """Start the two streams that update the outcome and alert tables from a `TextLog`."""
    log = TextLog(warehouse.spark, log_dir).follow()
    return [
        start_stream(warehouse, log, poll_seconds)
        for start_stream in (keep_outcomes, keep_rejection_alerts)
    ]


def keep_outcomes(
    warehouse: Warehouse, log: DataFrame, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Stream the entry count and latest timestamp per file name and outcome to `LOGGED_OUTCOMES`.

    `message` is the lexicographic minimum of those logged. It is null for unexpected errors, as
    each has its own cause. Entries without a file name are grouped under a null `source_file`,
    and lines that are not entry headers are ignored.
    """
    sink = Fold(
        LOGGED_OUTCOMES,
        _aggregate_outcomes,
        key="source_file",
        day=delivery_month("source_file"),
    )
    agg_input_cols = alias_exprs(
        message="if(outcome = 'UNEXPECTED', NULL, text)",
        n_entries="1L",
        last_logged_at="logged_at",
    )

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        entries = (
            parse_entry_headers(batch_df)
            .filter("logged_at IS NOT NULL")
            .select("*", *agg_input_cols)
        )
        sink.apply(commit, _aggregate_outcomes(entries), warehouse.layout)

    return commit_batches(
        log, warehouse.live(LOGGED_OUTCOMES), "log", merge_batch, poll_seconds
    )


def _aggregate_outcomes(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source_file", "outcome").agg(
        *alias_exprs(
            level="min(level)",
            message="min(message)",
            n_entries="sum(n_entries)",
            last_logged_at="max(last_logged_at)",
        )
    )
