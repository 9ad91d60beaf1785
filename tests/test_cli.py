"""End-to-end tests for the command-line interface."""

from pathlib import Path

import pyarrow.parquet as pq

from barwright.cli import main


def test_query_command_writes_parquet_output(spark, data_dir, tmp_path):
    main(["query", "contract_windows", data_dir, "--output", str(tmp_path / "out")])
    assert "ESH25" in pq.read_table(tmp_path / "out")["contract"].to_pylist()
