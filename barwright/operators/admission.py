"""File-level validation: accept or reject whole files whose lines span many tasks."""

from pyspark.sql import DataFrame

from barwright.functions.expressions import first_matching_label, alias_exprs
from barwright.functions.fields import parse_line_date
from barwright.operators.naming import check_names, with_contract_window
from barwright.operators.parsing import parse_lines
from barwright.sizing import fits_broadcast
from barwright.sources.scratch import materialize

LOADED = "LOADED"
IS_LOADED = f"status = '{LOADED}'"
UNREADABLE = "UNREADABLE"

# Lines join their file's validation result in blocks of this size, so no file is a hot join key.
BLOCK_LINES = 1_000_000

# Parsing a line's date needs only this many leading bytes: the timestamp and its delimiter.
_TIMESTAMP_PREFIX_BYTES = len("yyyyMMdd HHmmss;")

_BOUNDARY_LINE_AGGS = {
    "first_line": f"min_by(substr(raw_line, 1, {_TIMESTAMP_PREFIX_BYTES}), line_no)",
    "last_line": f"max_by(substr(raw_line, 1, {_TIMESTAMP_PREFIX_BYTES}), line_no)",
}

_ERROR_AGGS = {
    "n_faulty": "count(fault)",
    "first_faulty_line": "min(line_no) FILTER (WHERE fault IS NOT NULL)",
    "first_undecodable_line": "min(line_no) FILTER (WHERE fault = 'ENCODING')",
}


def with_line_date(lines: DataFrame) -> DataFrame:
    """Add `line_date`, the date used to check a line against its contract's window."""
    return lines.select("*", *alias_exprs(line_date=parse_line_date("raw_line")))


def summarize_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add each file's line count, first and last dates, error count and first error lines.

    Runs in one pass that aggregates before the shuffle. The dates come from the first and last
    physical lines, not the min and max, and are null for a file with fewer than two lines.
    """
    date_exprs = {
        "first_date": f"if(n_lines > 1, {parse_line_date('first_line')}, NULL)",
        "last_date": f"if(n_lines > 1, {parse_line_date('last_line')}, NULL)",
    }
    summaries = (
        parse_lines(lines)
        .groupBy("file_id")
        .agg(*alias_exprs(n_lines="count(*)", **_BOUNDARY_LINE_AGGS, **_ERROR_AGGS))
        .select("file_id", "n_lines", *alias_exprs(**date_exprs), *_ERROR_AGGS)
    )
    return files.join(summaries, "file_id", "left").fillna(0, ["n_lines", "n_faulty"])


def check_date_range(summaries: DataFrame) -> DataFrame:
    """Add the contract's window and `in_range`, which is null if a date or the window is null.

    Only the first date is compared with the window start and only the last with the expiry, so a
    file in descending order can pass with both dates outside the window.
    """
    # `&` propagates a null from either side, whereas NULL AND false evaluates to false.
    in_range = "boolean(int(first_date >= window_start) & int(last_date <= expiry))"
    return with_contract_window(summaries).select("*", *alias_exprs(in_range=in_range))


def validate_files(
    files: DataFrame, lines: DataFrame, listings: DataFrame
) -> DataFrame:
    """Validate each file independently and add `status`: LOADED, or the first rejection reason.

    Files read from a folder have an `is_unreadable` column; it is optional for files in tables.
    """
    content_status = first_matching_label(
        {
            UNREADABLE: (
                "is_unreadable" if "is_unreadable" in files.columns else "false"
            ),
            "ENCODING": "first_undecodable_line IS NOT NULL",
            "TOO_FEW_LINES": "n_lines < 2",
            "ENDPOINT_TIMESTAMP": "first_date IS NULL OR last_date IS NULL",
            "DATE_RANGE": "NOT in_range",
            "BAD_ROW": "n_faulty > 0",
        },
        otherwise=LOADED,
    )
    checked_files = check_names(
        check_date_range(summarize_files(files, lines)), listings
    )
    return checked_files.select(
        "*",
        *alias_exprs(status=f"if(name_status = 'OK', {content_status}, name_status)"),
    )


def join_file_lines(
    files: DataFrame, lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Join the given files to their lines, adding the file's columns to each line.

    Materialize `files` first (`scratch.materialize`) so that Spark knows its size and can
    broadcast it when it is small enough, avoiding a shuffle of the lines.
    """
    file_blocks = files.select(
        "*", *alias_exprs(_block=f"explode(sequence(0, n_lines div {block_lines}))")
    )
    keyed_lines = lines.select("*", *alias_exprs(_block=f"line_no div {block_lines}"))
    return keyed_lines.join(file_blocks, ["file_id", "_block"]).drop("_block")


def tag_lines(
    files: DataFrame, lines: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Like `join_file_lines`, for files whose lines have not been counted.

    Broadcasts `files` if it fits. Otherwise, scans only the line numbers to find each file's blocks.
    """
    if fits_broadcast(files):
        return lines.join(files.hint("broadcast"), "file_id")
    line_counts = lines.groupBy("file_id").agg(*alias_exprs(n_lines="max(line_no)"))
    return join_file_lines(
        materialize(files.join(line_counts, "file_id")), lines, block_lines
    )


def accepted_bars(validated_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse all lines of accepted files into typed bars, keeping duplicates and invalid values."""
    return parse_lines(join_file_lines(validated_files.filter(IS_LOADED), lines)).drop(
        "raw_line", "fault"
    )


def rejected_lines(validated_files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return all lines of rejected files; `offending` flags those that caused the rejection."""
    offending_expr = """coalesce(CASE status
        WHEN 'ENCODING' THEN fault = 'ENCODING'
        WHEN 'ENDPOINT_TIMESTAMP' THEN line_no IN (1, n_lines) AND line_date IS NULL
        WHEN 'DATE_RANGE' THEN line_no = 1 AND first_date < window_start
            OR line_no = n_lines AND last_date > expiry
        WHEN 'BAD_ROW' THEN fault IS NOT NULL
    END, false)"""
    rejected_df = join_file_lines(validated_files.filter(f"NOT {IS_LOADED}"), lines)
    return with_line_date(parse_lines(rejected_df)).select(
        "folder",
        "source_file",
        "line_no",
        "status",
        "raw_line",
        *alias_exprs(offending=offending_expr),
    )
