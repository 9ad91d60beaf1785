"""Tests for the relational database and file export sinks."""

import itertools
import threading
from pathlib import Path

import pytest

from barwright.operators.cleaning import clean_bars
from barwright.operators.parsing import parse_lines
from barwright.schemas import OHLCV_FIELDS
from barwright.sources.export import export_contract_files
from barwright.sources.folders import Folder
from barwright.sources.landing import read_contract_lines
from tests.builders import (
    make_bar,
    make_bronze_df,
    list_files_recursively,
    rows_of,
    stopped_at,
)


def test_bars_round_trip_through_file_export(spark, tmp_path):
    rows = [
        make_bar("ESH25", "20250310 000001", "5100.5", low_price="0.25", volume=0),
        make_bar("ESH25", "20250309 023000", 5100, volume="0.000001"),
        make_bar("NQH25", "20250115 143000"),
    ]
    bars = clean_bars(make_bronze_df(spark, *rows))
    export_dir = str(tmp_path / "export")

    with stopped_at(Folder, "publish"):
        export_contract_files(bars, export_dir)
    assert list(tmp_path.iterdir()) == []
    export_contract_files(bars, export_dir)

    assert list_files_recursively(export_dir) == ["ESH25.txt", "NQH25.txt"]
    assert Path(export_dir, "ESH25.txt").read_bytes() == (
        b"20250309 023000;5100;5100;5100;5100;0.000001\n"
        b"20250310 000001;5100.5;5100.5;0.25;5100.5;0\n"
    )
    parsed_df = parse_lines(read_contract_lines(spark, export_dir))
    assert rows_of(parsed_df, "source_file", *OHLCV_FIELDS) == rows_of(
        bars, "contract", *OHLCV_FIELDS
    )
    with pytest.raises(FileExistsError):
        export_contract_files(bars, export_dir)
