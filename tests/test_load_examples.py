"""Example-based tests on synthetic files and log lines with hand-computed expected rows."""

from datetime import datetime

import pytest

from tests.builders import A, B, C, make_bar, make_landing_rows, with_ids

LOADED = "INFO Successfully Ingested {}"
CONTRACT_ERROR_MESSAGE = "ERROR Contract validation failed for {}: made up"
DATE_RANGE_ERROR_MESSAGE = "ERROR Date range validation failed for {}: made up"


def make_raw_line(timestamp: str, ohlcv: str = "1;1;1;1;1") -> bytes:
    return f"{timestamp};{ohlcv}".encode()


def make_log_line(minute: int, template: str, contract: str = "ESH25") -> str:
    return f"2025-01-06 12:{minute:02d}:00,000 {template.format(contract)}"


def at(minute: int) -> datetime:
    return datetime(2025, 1, 6, 12, minute)


@pytest.fixture
def run(run_query):
    def run_on_files(query_name: str, contents: dict, overrides=(), **tables):
        file_rows, line_rows = make_landing_rows(contents)
        for file_row, override in zip(file_rows, overrides, strict=False):
            file_row |= override
        tables["listings"] = [{"root": "ES", "month_code": month} for month in "HMUZ"]
        return run_query(
            query_name, landing_files=file_rows, landing_lines=line_rows, **tables
        )

    return run_on_files


def test_misnamed_file_suggestion_breaks_ties_by_earliest_contract_window(run):
    contents = {
        "tie/ESZ25.txt": [
            make_raw_line("20250321 235959"),
            b"undated",
            make_raw_line("20250322 000000"),
        ],
        "most/ESZ25.txt": [
            make_raw_line("20250321 235959"),
            *[make_raw_line("20250322 000000")] * 2,
        ],
        "none/ESZ25.txt": [make_raw_line("19990101 000000")] * 2,
        "fine/ESH25.txt": [A, C],
    }
    assert run("misnamed_file_contracts", contents) == [
        ("most", "ESZ25", "ESM25", 3, 2),
        ("none", "ESZ25", None, 2, 0),
        ("tie", "ESZ25", "ESH25", 2, 1),
    ]


def test_delivery_rollup_sums_subtotals_and_counts_distinct_names(run):
    contents = {"a/ESH25.txt": [A, C], "b/ESH25.txt": [A, B, C], "b/esh25.txt": [A]}
    overrides = [
        {"arrived_at": datetime(2026, 1, 31, 23, 59, 59), "file_size": 7},
        {"arrived_at": datetime(2026, 2, 1), "file_size": 10},
        {"arrived_at": datetime(2026, 2, 1), "file_size": None},
    ]
    assert run("delivery_rollup", contents, overrides) == [
        ("2026-01", "ALL", 1, 1, 2, 7),
        ("2026-01", "LOADED", 1, 1, 2, 7),
        ("2026-02", "ALL", 2, 2, 4, 10),
        ("2026-02", "LOADED", 1, 1, 3, 10),
        ("2026-02", "NAME_FORMAT", 1, 1, 1, 0),
        ("ALL", "ALL", 3, 2, 6, 17),
        ("ALL", "LOADED", 2, 1, 5, 17),
        ("ALL", "NAME_FORMAT", 1, 1, 1, 0),
    ]


def test_time_audit_compares_each_timestamp_with_previous_valid_timestamp(run):
    lines = [A, B, make_raw_line("junk"), A, A, make_raw_line("20250322 000000"), C]
    assert run(
        "accepted_file_time_audit", {"x/ESH25.txt": lines, "x/ESM25.txt": lines}
    ) == [("x", "ESH25", 7, 1, 1, 2, 2)]


def test_duplicate_deliveries_select_original_by_arrival_time_then_path(run):
    contents = {"a/late.txt": [A, B], "c/x.txt": [A, B], "b/y.txt": [A, B]}
    contents |= {
        "a/reordered.txt": [B, A],
        "a/empty.txt": [],
        "b/empty.txt": [],
        "a/x.csv": [A, B],
    }
    assert run(
        "duplicate_deliveries", contents, [{"arrived_at": datetime(2027, 1, 1)}]
    ) == [
        ("a", "late.txt", "b", "y.txt", 3, 2),
        ("b", "y.txt", "b", "y.txt", 3, 2),
        ("c", "x.txt", "b", "y.txt", 3, 2),
    ]


def test_redelivery_diff_compares_last_line_per_timestamp_with_latest_stored_row(run):
    first = "20250106 120000"
    second = "20250106 120100"
    third = "20250106 120200"
    bronze_rows = [
        make_bar("ESH25", first, 1, "2025-02-02", volume=None),
        make_bar("ESH25", second, 1),
    ]
    bronze_rows += [
        make_bar("ESH25", first, 2, "2025-02-01"),
        make_bar("NQH25", third, 1),
    ]
    lines = [
        make_raw_line(first, "1.0;1;1;1;"),
        make_raw_line(second),
        make_raw_line(second, "1;1;1;1;2"),
        make_raw_line(third),
    ]
    assert run(
        "redelivery_diff", {"x/ESH25.txt": lines}, bronze_bars=with_ids(bronze_rows)
    ) == [("x", "ESH25", 1, 1, 1)]
