"""Streaming jobs over bronze rows, such as `warehouse.bronze.read_stream(BRONZE_BARS)`.

Loads can arrive months late, so none of these jobs sets a watermark: late rows are never dropped,
and results do not depend on batching or arrival order. State that would grow as large as the
data is stored in a table instead of Spark's state store.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barwright.functions.contracts import delivery_month
from barwright.operators.chunked import first_per
from barwright.operators.cleaning import get_valid_rows
from barwright.operators.quality import contract_freshness
from barwright.operators.sessions import join_stretches, aggregate_session_buckets
from barwright.plans.gold import FIVE_MINUTES, Rollup, refresh_gold
from barwright.plans.silver import merge_into_silver
from barwright.plans.warehouse import Warehouse
from barwright.schemas import NUMBER_TYPE
from barwright.sources.layer import Commit, Table
from barwright.streaming.sink import POLL_SECONDS, Fold, commit_batches

SESSIONS = Table(
    "trading_sessions",
    {
        "contract": "string",
        "session_start": "timestamp_ntz",
        "session_end": "timestamp_ntz",
        "n_rows": "bigint",
        "high_price": NUMBER_TYPE,
        "low_price": NUMBER_TYPE,
    },
)

FRESHNESS = Table(
    "contract_freshness",
    {
        "source_file": "string",
        "n_rows": "bigint",
        "n_flawed": "bigint",
        "last_loaded_at": "timestamp_ntz",
        "last_bar_time": "timestamp_ntz",
        "last_close": NUMBER_TYPE,
    },
)


def start_silver_stream(
    warehouse: Warehouse, bronze: DataFrame, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a stream that merges each batch into the silver bars and quarantines invalid rows."""
    return _merge_batches(warehouse, bronze, poll_seconds)


def start_rollup_stream(
    warehouse: Warehouse,
    bronze: DataFrame,
    poll_seconds: float | None = POLL_SECONDS,
    rollup: Rollup = FIVE_MINUTES,
) -> StreamingQuery:
    """Update silver like `start_silver_stream`, and refresh the gold bars each batch affects."""
    return _merge_batches(
        warehouse,
        bronze,
        poll_seconds,
        lambda _version: refresh_gold(warehouse, rollup),
    )


def _merge_batches(
    warehouse: Warehouse,
    bronze: DataFrame,
    poll_seconds: float | None,
    after_commit: Callable[[int], None] | None = None,
) -> StreamingQuery:
    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        merge_into_silver(commit, batch_df, warehouse.layout)

    return commit_batches(
        bronze, warehouse.silver, "bronze", merge_batch, poll_seconds, after_commit
    )


def start_sessions_stream(
    warehouse: Warehouse, bronze: DataFrame, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a stream that updates `SESSIONS`. A late row can merge two existing sessions.

    A session can last as long as its contract, so it is partitioned by the delivery month.
    """
    sink = Fold(
        SESSIONS, join_stretches, key="contract", day=delivery_month("contract")
    )

    def merge_batch(commit: Commit, batch_df: DataFrame) -> None:
        sink.apply(
            commit,
            aggregate_session_buckets(get_valid_rows(batch_df)),
            warehouse.layout,
        )

    return commit_batches(
        bronze, warehouse.live(SESSIONS), "bronze", merge_batch, poll_seconds
    )


def start_freshness_stream(
    warehouse: Warehouse, bronze: DataFrame, poll_seconds: float | None = POLL_SECONDS
) -> StreamingQuery:
    """Start a stream that updates `FRESHNESS`. The state is one small row per source file."""
    # A source file's row count only increases, so the row with the highest count is the latest.
    deduplicate = partial(first_per, keys="source_file", order="n_rows DESC")
    sink = Fold(
        FRESHNESS, deduplicate, key="source_file", day=delivery_month("source_file")
    )
    upsert_batch = partial(sink.apply, layout=warehouse.layout)
    updates = contract_freshness(bronze)
    return commit_batches(
        updates, warehouse.live(FRESHNESS), "bronze", upsert_batch, poll_seconds
    )
