"""Diagnostic reports on files in the landing folder, supplementing the accept/reject checks."""

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs, alias_exprs_once
from barwright.functions.fields import parse_line_date
from barwright.functions.prices import OHLCV_STRUCT
from barwright.functions.times import format_month, parse_bar_time
from barwright.operators.admission import accepted_bars, join_file_lines
from barwright.operators.chunked import CHUNK_LINES, first_per, apply_chunked_windows
from barwright.operators.naming import listed_contracts

_FILE_ID_COLUMNS = ("file_id", "folder", "source_file")

# Each group of duplicate files is salted across this many join keys.
_SALT_BUCKETS = 256


def audit_accepted_times(
    validation_results: DataFrame, lines: DataFrame, block_lines: int = CHUNK_LINES
) -> DataFrame:
    """Count invalid, out-of-window, out-of-order and duplicate timestamps per accepted file."""
    parsed_bars = (
        accepted_bars(validation_results, lines)
        .select("*", alias_exprs_once(bar_time=parse_bar_time("bar_timestamp")))
        .filter("bar_time IS NOT NULL")
        .select(
            *_FILE_ID_COLUMNS,
            "n_lines",
            "line_no",
            "bar_time",
            *alias_exprs(
                line_block=f"line_no div {block_lines}",
                outside="date(bar_time) NOT BETWEEN window_start AND expiry",
            ),
        )
    )
    flagged_bars = apply_chunked_windows(
        parsed_bars,
        lambda window: {"backward": f"bar_time < lag(bar_time) OVER ({window})"},
        series="file_id",
        chunk="line_block",
        order="line_no",
        before=1,
    )
    counts = alias_exprs(
        n_invalid="n_lines - count(*)",
        n_outside="count_if(outside)",
        n_backward="count_if(backward)",
        n_repeated="count(*) - count(DISTINCT bar_time)",
    )
    return (
        flagged_bars.groupBy(*_FILE_ID_COLUMNS, "n_lines").agg(*counts).drop("file_id")
    )


def suggest_contracts(
    validation_results: DataFrame, lines: DataFrame, listings: DataFrame
) -> DataFrame:
    """For each DATE_RANGE rejection, suggest the listed contract whose window covers most lines.

    Lines are pre-aggregated by date, and each date falls in at most three contract windows.
    """
    daily_counts = (
        join_file_lines(validation_results.filter("status = 'DATE_RANGE'"), lines)
        .select(
            *_FILE_ID_COLUMNS, "root", alias_exprs_once(day=parse_line_date("raw_line"))
        )
        .filter("day IS NOT NULL")
        .groupBy(*_FILE_ID_COLUMNS, "root", "day")
        .count()
    )
    candidates = (
        listed_contracts(
            daily_counts.select("*", *alias_exprs(span_start="day", span_end="day")),
            listings,
        )
        .groupBy("file_id", "contract", "expiry")
        .agg(*alias_exprs(n_inside="sum(count)"))
    )
    return (
        daily_counts.groupBy(*_FILE_ID_COLUMNS)
        .agg(*alias_exprs(n_dated="sum(count)"))
        .join(
            first_per(candidates, "file_id", "n_inside DESC, expiry"), "file_id", "left"
        )
        .selectExpr(
            "folder",
            "source_file",
            "contract AS suggested_contract",
            "n_dated",
            "coalesce(n_inside, 0) AS n_inside",
        )
    )


def duplicate_deliveries(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return files with identical lines, each with a reference to the copy that arrived first.

    A file's fingerprint is the XOR of the SHA-256 hashes of its numbered lines, truncated to
    240 bits. XOR is order-independent, which allows partial aggregation before the shuffle.
    Files are never compared pairwise.
    """
    digests = lines.select(
        "file_id",
        *alias_exprs(digest="sha2(concat(binary(line_no || ':'), raw_line), 256)"),
    )
    xor_exprs = (
        f"bit_xor(bigint(conv(substr(digest, {pos}, 15), 16, 10)))"
        for pos in (1, 16, 31, 46)
    )
    fingerprints = digests.groupBy("file_id").agg(
        *alias_exprs(n_lines="count(*)", fingerprint=f"array({', '.join(xor_exprs)})")
    )
    salt = alias_exprs(salt=f"pmod(hash(file_id), {_SALT_BUCKETS})")
    salted_files = files.join(fingerprints, "file_id").select("*", *salt)
    join_keys = ["n_lines", "fingerprint", "salt"]
    group_window = "OVER (PARTITION BY n_lines, fingerprint)"
    duplicate_groups = (
        salted_files.groupBy(*join_keys)
        .agg(
            *alias_exprs(
                earliest="min(struct(arrived_at, folder, file_name))", n="count(*)"
            )
        )
        .select(
            *join_keys,
            *alias_exprs(
                original=f"min(earliest) {group_window}",
                n_copies=f"sum(n) {group_window}",
            ),
        )
        .filter("n_copies > 1")
    )
    return salted_files.join(duplicate_groups, join_keys).selectExpr(
        "folder",
        "file_name",
        "original.folder AS original_folder",
        "original.file_name AS original_name",
        "n_copies",
        "n_lines",
    )


def redelivery_diff(
    validation_results: DataFrame, lines: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Count the new, unchanged and changed bars in each accepted file relative to bronze."""
    incoming = first_per(
        accepted_bars(validation_results, lines),
        "file_id, bar_timestamp",
        "line_no DESC",
    )
    existing = first_per(
        bronze, "bar_timestamp, source_file", "loaded_at DESC, id DESC"
    ).select("bar_timestamp", "source_file", *alias_exprs(stored=OHLCV_STRUCT))
    counts = alias_exprs(
        n_new="count_if(stored IS NULL)",
        n_same=f"count_if(stored = {OHLCV_STRUCT})",
        n_changed=f"count_if(stored <> {OHLCV_STRUCT})",
    )
    joined = incoming.join(existing, ["bar_timestamp", "source_file"], "left")
    return joined.groupBy(*_FILE_ID_COLUMNS).agg(*counts).drop("file_id")


def delivery_rollup(validation_results: DataFrame) -> DataFrame:
    """Count files, names, lines and bytes by arrival month and status, labelling totals ALL."""
    totals = alias_exprs(
        n_files="count(*)",
        n_names="count(DISTINCT source_file)",
        n_lines="sum(n_lines)",
        n_bytes="sum(coalesce(file_size, 0))",
    )
    return (
        validation_results.select(
            "*", *alias_exprs(arrival_month=format_month("arrived_at"))
        )
        .cube("arrival_month", "status")
        .agg(*totals)
        .fillna("ALL", ["arrival_month", "status"])
    )
