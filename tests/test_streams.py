"""Test that streaming results match batch results across any batching, restart and replay."""

import codecs
import os
import random
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from barwright.schemas import LOG_COLUMNS, to_ddl
from barwright.sources.layer import Layer
from barwright.streaming import alerts, bars
from tests.builders import (
    make_arrow_table,
    make_log_rows,
    rows_of,
    read_last_commit_rows,
    stopped_at,
)


def run_stream_to_completion(start_stream, *args, **options) -> None:
    start_stream(*args, poll_seconds=None, **options).awaitTermination()


def run_stream_with_batch_replay(start_stream, *args) -> None:
    """Stop the stream after a batch is committed but before Spark checkpoints it, then restart."""
    with stopped_at(Layer, "show_in_catalog"):
        run_stream_to_completion(start_stream, *args)
    run_stream_to_completion(start_stream, *args)


def test_late_failures_raise_and_update_alerts(spark, warehouse, tmp_path):
    def make_failure_lines(time: str, count: int) -> list[str]:
        return [
            f"2025-03-09 {time},000 ERROR Contract validation failed for x: made up"
        ] * count

    log_dir = tmp_path / "log"
    log_dir.mkdir()
    stream_df = spark.readStream.schema(to_ddl(LOG_COLUMNS)).parquet(str(log_dir))
    batches = [
        make_failure_lines("02:05:00", 4) + make_failure_lines("02:10:00", 1),
        make_failure_lines("02:09:59", 1) + ["x"],
    ]
    for batch_index, lines in enumerate(batches):
        pq.write_table(
            make_arrow_table("ingest_log", make_log_rows(lines, batch_index)),
            log_dir / f"{batch_index}",
        )
        run_stream_to_completion(alerts.keep_rejection_alerts, warehouse, stream_df)

    assert rows_of(warehouse.live(alerts.ALERTS).read(alerts.ALERTS)) == [
        ("x", datetime(2025, 3, 9, 2, 0), 5, datetime(2025, 3, 9, 2, 9, 59)),
        ("x", datetime(2025, 3, 9, 2, 5), 6, datetime(2025, 3, 9, 2, 10)),
    ]


def test_single_failure_rewrites_only_affected_alert_period_and_bucket(
    spark, warehouse, tmp_path
):
    lines = [
        f"{year}-03-09 12:00:00,000 ERROR Contract validation failed for {source_file}: made up"
        for source_file in ("ESH25", "NQH25")
        for year in (2025, 2026)
    ]
    (tmp_path / "log").mkdir()
    stream_df = spark.readStream.schema(to_ddl(LOG_COLUMNS)).parquet(f"{tmp_path}/log")
    for batch_index, batch in enumerate((lines * 5, lines[:1])):
        pq.write_table(
            make_arrow_table("ingest_log", make_log_rows(batch)),
            f"{tmp_path}/log/{batch_index}",
        )
        run_stream_to_completion(alerts.keep_rejection_alerts, warehouse, stream_df)
    rewritten_df = read_last_commit_rows(warehouse.live(alerts.ALERTS), alerts.ALERTS)
    assert rows_of(rewritten_df, "source_file", "n_failures") == [("ESH25", 6)] * 2
