"""Tests for file-level validation and the ids of accepted lines."""

from barwright.operators import admission
from barwright.operators.deliveries import audit_accepted_times
from barwright.operators.naming import default_listings
from barwright.queries.sql import statement
from barwright.sources.datasets import read_recorded_delivery, read_table
from barwright.sources.scratch import materialize
from tests.awkward import FILE_CASES, NAME_CASES
from tests.builders import A, B, C, make_delivery, rows_of
from tests.compare import assert_matches_sql


def test_each_file_gets_first_matching_status(spark):
    contents = {f"{case}/ESH25.txt": lines for case, (_, lines) in FILE_CASES.items()}
    statuses = admission.validate_files(
        *make_delivery(spark, contents), default_listings(spark)
    )
    assert rows_of(statuses, "folder", "status", "n_lines") == sorted(
        (case, status, len(lines)) for case, (status, lines) in FILE_CASES.items()
    )


def test_file_names_are_validated_by_format_then_root_then_month(spark):
    delivery = make_delivery(spark, {f"x/{stem}.txt": [A, B, C] for stem in NAME_CASES})
    statuses = admission.validate_files(*delivery, default_listings(spark))
    assert dict(rows_of(statuses, "source_file", "status")) == NAME_CASES


def test_join_preserves_all_lines_of_multi_block_files(spark):
    contents = {f"{n_lines}/ESH25.txt": [A] * n_lines for n_lines in (3, 4, 5, 8, 9)}
    delivery = make_delivery(spark, contents)
    statuses = admission.validate_files(*delivery, default_listings(spark))
    joined = admission.join_file_lines(statuses, delivery.lines, block_lines=4)
    assert rows_of(joined, "file_id", "line_no") == rows_of(
        delivery.lines, "file_id", "line_no"
    )


def test_one_invalid_line_rejects_file_spanning_many_partitions(spark):
    valid_lines = [A] * 131_072
    files, lines = make_delivery(
        spark, {"x/ESH25.txt": valid_lines, "x/NQH25.txt": [*valid_lines, b"", C]}
    )
    lines = lines.repartition(16)
    accepted = admission.accepted_bars(
        admission.validate_files(files, lines, default_listings(spark)), lines
    )
    assert rows_of(accepted.groupBy("source_file").count()) == [
        ("ESH25", len(valid_lines))
    ]


def test_detects_out_of_order_timestamps_across_line_blocks(spark, data_dir):
    files, lines = read_recorded_delivery(spark, data_dir)
    statuses = admission.validate_files(
        files, lines, read_table(spark, data_dir, "listings")
    )
    audit = audit_accepted_times(materialize(statuses), lines, block_lines=3)
    assert_matches_sql(audit, statement("accepted_file_time_audit"), data_dir)
