"""Parse the loader's text logs (`log_id`, `line_no`, `log_line`) into structured tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barwright.functions.expressions import (
    first_matching_label,
    alias_exprs,
    alias_exprs_once,
)
from barwright.operators.audit import MESSAGE_STARTS
from barwright.operators.chunked import (
    CHUNK_LINES,
    RUNNING_FRAME,
    UNBOUNDED_FRAME,
    prepare_for_self_join,
)

# An entry starts with `yyyy-MM-dd HH:mm:ss,SSS LEVEL `. Year 0000 is not accepted.
_ENTRY_START = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} [A-Z]++ "
_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss,SSS")

_HEADER_COLUMNS = ("logged_at", "level", "outcome", "source_file")

_FAILED = "outcome <> 'LOADED'"


def parse_entry_headers(log: DataFrame) -> DataFrame:
    """Add `text` and, for lines that start an entry, the parsed header fields. Supports streaming.

    On other lines, `logged_at`, `level` and `outcome` are null and `text` is the whole line.
    `source_file` is null where the outcome is OTHER.
    """
    timestamp = (
        f"try_cast(replace(left(log_line, {_TIME_WIDTH}), ',', '.') AS timestamp_ntz)"
    )
    level = f"substring_index(substr(log_line, {_TIME_WIDTH + 2}), ' ', 1)"
    matched_outcome = first_matching_label(
        {
            outcome: f"startswith(text, '{prefix}')"
            for outcome, prefix in MESSAGE_STARTS.items()
        }
    )
    prefix_lengths = " ".join(
        f"WHEN '{key}' THEN {len(prefix)}" for key, prefix in MESSAGE_STARTS.items()
    )
    file_name = "if(_claimed = 'LOADED', _rest, left(_rest, instr(_rest, ': ') - 1))"
    steps = [
        {"logged_at": f"if(log_line RLIKE r'{_ENTRY_START}', {timestamp}, NULL)"},
        {"level": f"if(logged_at IS NULL, NULL, {level})"},
        {
            "text": f"coalesce(substr(log_line, {_TIME_WIDTH + 3} + length(level)), log_line)"
        },
        {"_claimed": f"if(logged_at IS NULL, NULL, {matched_outcome})"},
        {"_rest": f"substr(text, CASE _claimed {prefix_lengths} END + 1)"},
        {"source_file": f"nullif({file_name}, '')"},
        {"outcome": "nvl2(source_file, _claimed, nvl2(logged_at, 'OTHER', NULL))"},
    ]
    for step in steps:
        log = log.select("*", alias_exprs_once(**step))
    return log.drop("_claimed", "_rest")


def parse_log(log: DataFrame, block_lines: int = CHUNK_LINES) -> DataFrame:
    """Return one row per log entry, with continuation lines appended to its `message`.

    Logs are processed in blocks of lines. Only the two fragments that can cross a block boundary
    (the block's leading lines and its last entry) are then merged across each log.
    """
    block_window = "PARTITION BY log_id, block ORDER BY line_no"
    header_line_no = "nvl2(logged_at, line_no, NULL)"
    entry_aggs = {
        "head": "max(head)",
        "text": r"array_join(sort_array(collect_list(struct(line_no, text))).text, '\n')",
    }
    fragments = (
        parse_entry_headers(log)
        .select(
            "log_id",
            "line_no",
            "logged_at",
            "text",
            *alias_exprs(
                block=f"line_no div {block_lines}",
                head=f"nvl2(logged_at, struct({', '.join(_HEADER_COLUMNS)}), NULL)",
            ),
        )
        .select(
            "*",
            *alias_exprs(
                entry=f"max({header_line_no}) OVER ({block_window} {RUNNING_FRAME})",
                last_entry=f"max({header_line_no}) OVER ({block_window} {UNBOUNDED_FRAME})",
            ),
        )
        .groupBy("log_id", "block", "entry", "last_entry")
        .agg(*alias_exprs(**entry_aggs, line_no="min(line_no)"))
    )
    is_complete = "coalesce(entry < last_entry, false)"
    boundary_entries = (
        fragments.filter(f"NOT {is_complete}")
        .withColumn(
            "entry", expr("max(entry) OVER (PARTITION BY log_id ORDER BY line_no)")
        )
        .filter("entry IS NOT NULL")
        .groupBy("log_id", "entry")
        .agg(*alias_exprs(**entry_aggs))
    )
    entries = (
        fragments.filter(is_complete)
        .select(*boundary_entries.columns)
        .unionByName(boundary_entries)
    )
    return entries.selectExpr("log_id", "entry AS line_no", "head.*", "text AS message")


def file_outcomes(log: DataFrame) -> DataFrame:
    """Return the entries that report a file outcome, without the cost of assembling messages."""
    headers = parse_entry_headers(log).filter("source_file IS NOT NULL")
    return headers.select("log_id", "line_no", *_HEADER_COLUMNS)


def rejection_streaks(log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per file name, and the load that ended it.

    Streaks are detected within each hour. Hourly summaries then identify which streaks continue
    from the previous hour and how many came earlier. This avoids sorting the full history of a
    file name that fails constantly.
    """
    hour_keys = ["source_file", "hour"]
    hour_window = "PARTITION BY source_file, hour ORDER BY logged_at, log_id, line_no"
    file_window = "PARTITION BY source_file ORDER BY hour"
    hour = alias_exprs(hour="unix_date(date(logged_at)) * 24 + hour(logged_at)")
    hourly_streaks = (
        prepare_for_self_join(
            _collapse_repeated_outcomes(file_outcomes(log)).select("*", *hour),
            hour_keys,
        )
        .select(
            "*",
            *alias_exprs(
                opens=f"failed AND NOT lag(failed, 1, false) OVER ({hour_window})"
            ),
        )
        .select(
            "*",
            *alias_exprs(
                run_no=f"count_if(opens) OVER ({hour_window} {RUNNING_FRAME})"
            ),
        )
        .groupBy(*hour_keys, "run_no")
        .agg(
            *alias_exprs(
                first_at="min(logged_at) FILTER (WHERE failed)",
                last="max(struct(logged_at, log_id, line_no, outcome)) FILTER (WHERE failed)",
                n_failures="sum(if(failed, n_entries, 0))",
                fixed_at="min(logged_at) FILTER (WHERE NOT failed)",
            )
        )
    )
    hourly_offsets = (
        hourly_streaks.groupBy(*hour_keys)
        .agg(
            *alias_exprs(
                n_runs="max(run_no)",
                starts_failing="min_by(last, run_no) IS NOT NULL",
                ends_failing="max_by(fixed_at IS NULL, run_no)",
            )
        )
        .select(
            "*",
            *alias_exprs(
                goes_on=f"starts_failing AND lag(ends_failing, 1, false) OVER ({file_window})"
            ),
        )
        .select(
            *hour_keys,
            *alias_exprs(
                earlier=f"sum(n_runs - int(goes_on)) OVER ({file_window} {RUNNING_FRAME}) - n_runs"
            ),
        )
    )
    return (
        hourly_streaks.join(hourly_offsets, hour_keys)
        .groupBy("source_file", *alias_exprs(streak_no="earlier + run_no"))
        .agg(
            *alias_exprs(
                first_at="min(first_at)",
                last_at="max(last).logged_at",
                n_failures="sum(n_failures)",
                last_outcome="max(last).outcome",
                fixed_at="min(fixed_at)",
            )
        )
        .filter("n_failures > 0")
    )


def _collapse_repeated_outcomes(outcomes: DataFrame) -> DataFrame:
    """Collapse consecutive failures or successes per file name and timestamp, keeping the last.

    This keeps hourly partitions small even when a log repeats the same line very many times.
    """
    group_keys = ["source_file", "logged_at", "log_id", "block"]
    window = (
        f"OVER (PARTITION BY {', '.join(group_keys)} ORDER BY line_no {RUNNING_FRAME})"
    )
    opposite_count = (
        f"if(failed, count_if(NOT failed) {window}, count_if(failed) {window})"
    )
    aggs = alias_exprs(
        n_entries="count(*)", line_no="max(line_no)", outcome="max_by(outcome, line_no)"
    )
    return (
        outcomes.select(
            "*", *alias_exprs(block=f"line_no div {CHUNK_LINES}", failed=_FAILED)
        )
        .select("*", *alias_exprs(others_before=opposite_count))
        .groupBy(*group_keys, "failed", "others_before")
        .agg(*aggs)
    )


def rejection_alerts(
    log: DataFrame,
    min_failures: int = 5,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataFrame:
    """Return the sliding windows in which a file name failed at least `min_failures` times.

    Supports streaming.
    """
    failures = parse_entry_headers(log).filter(f"source_file IS NOT NULL AND {_FAILED}")
    return (
        failures.groupBy(
            "source_file",
            *alias_exprs(
                span=f"window(logged_at, '{window_duration}', '{slide_duration}')"
            ),
        )
        .agg(*alias_exprs(n_failures="count(*)", last_at="max(logged_at)"))
        .filter(f"n_failures >= {min_failures}")
        .selectExpr(
            "source_file", "span.start AS window_start", "n_failures", "last_at"
        )
    )
