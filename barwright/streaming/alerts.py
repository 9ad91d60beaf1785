"""Generate alerts from a stream of the loader's log lines."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barwright.operators.chunked import first_per
from barwright.operators.logs import rejection_alerts
from barwright.plans.warehouse import Warehouse
from barwright.sources.layer import Table
from barwright.streaming.sink import POLL_SECONDS, Fold, commit_batches

ALERTS = Table(
    "rejection_alerts",
    {
        "source_file": "string",
        "window_start": "timestamp_ntz",
        "n_failures": "bigint",
        "last_at": "timestamp_ntz",
    },
)


def keep_rejection_alerts(
    warehouse: Warehouse, log: DataFrame, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a stream that upserts windows with repeated failures of a file name into `ALERTS`.

    There is no watermark, so late lines are always counted. The trade-off is one small state
    row for each file name and window that has had a failure.
    """
    # A window's count only increases, so the row with the highest count is the latest.
    deduplicate = partial(
        first_per, keys="source_file, window_start", order="n_failures DESC"
    )
    sink = Fold(ALERTS, deduplicate, key="source_file", day="date(window_start)")
    upsert_batch = partial(sink.apply, layout=warehouse.layout)
    updates = rejection_alerts(log)
    return commit_batches(
        updates, warehouse.live(ALERTS), "log", upsert_batch, poll_seconds
    )
