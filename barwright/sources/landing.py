"""Read listed files into DataFrames of numbered lines.

Reading is driven by a DataFrame of files, which tasks read in byte-range blocks. Spark's text
source cannot take such a listing, and it omits what a load must account for: hidden and
empty files, byte-order marks and line numbers.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from barwright.functions.contracts import is_contract_code
from barwright.functions.expressions import alias_exprs
from barwright.operators.chunked import RUNNING_FRAME
from barwright.schemas import FILE_COLUMNS, to_ddl
from barwright.sizing import estimate_task_count
from barwright.sources.folders import Folder
from barwright.sources.listing import (
    is_unchanged,
    list_candidates,
    list_entries,
    path_of,
)
from barwright.sources.scratch import Scratch, materialize
from barwright.sources.task_files import map_rows, open_folder

BLOCK_BYTES = 8 * 2**20

# Opening a file takes about as long as reading and splitting this many bytes.
_FILE_OPEN_COST_BYTES = 64 * 2**10

_LINE_END = re.compile(rb"\r\n?|\n")
_SEARCH_BYTES = 4_096

# Failure reasons reported when a block of a listed file cannot be read.
_FILE_CHANGED_REASON = "changed while it was read"
_ACCESS_DENIED_REASON = "may not be read"


class Delivery(NamedTuple):
    """Candidate files and their lines, with the schemas that the operators expect."""

    files: DataFrame
    lines: DataFrame


def with_file_id(files: DataFrame) -> DataFrame:
    """Add a unique `file_id`. The IDs are stable only once the DataFrame is materialized."""
    return files.withColumn("file_id", monotonically_increasing_id())


def stage_delivery(files: DataFrame, landing_dir: str, scratch: Scratch) -> Delivery:
    """Stage the files of a materialized listing with file IDs. Only contract files are opened.

    The lines are copied to `scratch` once, so validation and loading see the same data, even if
    a file changes or an executor is lost in between. Files modified between listing and reading
    are skipped until the next run. Files without read permission have `is_unreadable` set.
    """
    contract_files = files.filter(is_contract_code("source_file"))
    lines = scratch.keep(read_lines(contract_files, landing_dir, ["file_id"]))
    errors_by_file = lines.filter("line_no IS NULL").groupBy("file_id")
    failed_files = errors_by_file.agg(
        *alias_exprs(is_unreadable=f"any(raw_line = binary('{_ACCESS_DENIED_REASON}'))")
    )
    unchanged_files = files.join(failed_files, "file_id", "left").filter(
        "is_unreadable IS NOT FALSE"
    )
    return Delivery(
        files=unchanged_files.select(
            "file_id", *FILE_COLUMNS, "source_file", "is_unreadable"
        ),
        lines=lines.filter("line_no IS NOT NULL"),
    )


def read_lines(
    files: DataFrame,
    landing_dir: str,
    metadata_cols: list[str],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Read listed files as rows of `line_no`, `raw_line` and the file's `metadata_cols`.

    Lines end with LF, CRLF or CR. A file that has changed since listing, or lacks read permission,
    yields a row with a null `line_no` and the reason in `raw_line`. Any other error fails the
    task, which Spark then retries.

    Lines are never shuffled: in a multi-block file, the lines of all but the last block are
    counted first, so each task knows its starting line number. The task count is derived from
    the total file size in a separate action, so `files` should be materialized.
    """
    landing_uri = Folder(files.sparkSession, landing_dir).uri
    files = files.select(*dict.fromkeys([*metadata_cols, *FILE_COLUMNS]))
    dtypes = dict(files.dtypes)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = open_folder(landing_uri)
        for batch in batches:
            for row_index, block in enumerate(batch.to_pylist()):
                has_line_offset = block["lines_before"] is not None
                lines = (
                    _read_block_lines(filesystem, base_path, block, block_bytes)
                    if has_line_offset
                    else _FILE_CHANGED_REASON
                )
                if isinstance(lines, str):
                    lines, line_numbers = [lines.encode()], pa.nulls(1, pa.int64())
                else:
                    line_numbers = pa.array(
                        block["lines_before"] + np.arange(1, len(lines) + 1)
                    )
                metadata_arrays = [
                    pa.repeat(batch[name][row_index], len(lines))
                    for name in metadata_cols
                ]
                columns = [*metadata_arrays, line_numbers, pa.array(lines, pa.binary())]
                yield pa.record_batch(columns, [*metadata_cols, "line_no", "raw_line"])

    n_tasks, max_file_size = _plan_tasks(files)
    blocks = files.selectExpr("*", "0L AS block_start", "0L AS lines_before")
    if max_file_size > block_bytes:
        file_window = (
            f"PARTITION BY folder, file_name ORDER BY block_start {RUNNING_FRAME}"
        )
        non_final_blocks = _split_into_blocks(files, block_bytes).filter(
            f"block_start + {block_bytes} < file_size"
        )
        line_counts = _with_line_count(
            _repartition_blocks(non_final_blocks, n_tasks), landing_uri, block_bytes
        )
        # If a block cannot be counted, later line numbers are unknown even if the file is restored.
        all_counted = f"every(n_lines IS NOT NULL) OVER ({file_window})"
        lines_before = f"if({all_counted}, sum(n_lines) OVER ({file_window}), NULL)"
        next_block_exprs = f"block_start + {block_bytes}", lines_before
        blocks = blocks.union(line_counts.selectExpr(*files.columns, *next_block_exprs))
    output_columns = {name: dtypes[name] for name in metadata_cols} | {
        "line_no": "bigint",
        "raw_line": "binary",
    }
    return _repartition_blocks(blocks, n_tasks).mapInArrow(
        read_partition, to_ddl(output_columns)
    )


def count_lines(
    files: DataFrame, landing_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the listed files with `n_lines`, excluding empty, unreadable and changed files."""
    landing_uri = Folder(files.sparkSession, landing_dir).uri
    n_tasks, _ = _plan_tasks(files)
    blocks = _repartition_blocks(
        _split_into_blocks(files.select(*FILE_COLUMNS), block_bytes), n_tasks
    )
    blocks_by_file = _with_line_count(blocks, landing_uri, block_bytes).groupBy(
        *FILE_COLUMNS
    )
    file_totals = blocks_by_file.agg(
        *alias_exprs(intact="every(n_lines IS NOT NULL)", n_lines="sum(n_lines)")
    )
    return file_totals.filter("intact").drop("intact")


def _split_into_blocks(files: DataFrame, block_bytes: int) -> DataFrame:
    block_start_expr = (
        f"explode(sequence(0L, file_size - 1, {block_bytes})) AS block_start"
    )
    return files.filter("file_size > 0").selectExpr("*", block_start_expr)


def _plan_tasks(files: DataFrame) -> tuple[int, int]:
    """Return the number of read tasks and the size of the largest file."""
    cost_bytes, max_file_size = files.selectExpr(
        f"sum(file_size + {_FILE_OPEN_COST_BYTES})", "max(file_size)"
    ).first()
    return estimate_task_count(files.sparkSession, cost_bytes or 0), max_file_size or 0


def _repartition_blocks(blocks: DataFrame, n_tasks: int) -> DataFrame:
    return blocks.repartition(n_tasks, "folder", "file_name", "block_start")


def _with_line_count(
    blocks: DataFrame, landing_uri: str, block_bytes: int
) -> DataFrame:
    def count_block_lines(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = open_folder(landing_uri)
        for block in rows:
            lines = _read_block_lines(filesystem, base_path, block, block_bytes)
            yield block | {"n_lines": None if isinstance(lines, str) else len(lines)}

    return map_rows(
        blocks, count_block_lines, dict(blocks.dtypes) | {"n_lines": "bigint"}
    )


def _read_block_lines(
    filesystem: fs.FileSystem, base_path: str, block: dict, block_bytes: int
) -> list[bytes] | str:
    """Return the lines that start in a block, or the reason the read failed."""
    try:
        with filesystem.open_input_file(path_of(base_path, block)) as file:
            start = _find_next_line_start(file, block["block_start"])
            end = _find_next_line_start(file, block["block_start"] + block_bytes)
            content = file.read_at(max(end - start, 0), start)
    except FileNotFoundError:
        return _FILE_CHANGED_REASON
    except PermissionError:
        return _ACCESS_DENIED_REASON
    return (
        content.splitlines()
        if is_unchanged(filesystem, base_path, block)
        else _FILE_CHANGED_REASON
    )


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after `offset`, or the file size if there is none."""
    if offset == 0:
        return 0
    for start in range(offset - 1, file.size(), _SEARCH_BYTES):
        # Read one extra byte so that a CRLF on the boundary is not treated as two line endings.
        line_end = _LINE_END.search(file.read_at(_SEARCH_BYTES + 1, start))
        if line_end and line_end.start() < _SEARCH_BYTES:
            return start + line_end.end()
    return file.size()


def read_delivery(spark: SparkSession, landing_dir: str) -> Delivery:
    """List all candidate files in a landing folder and read those named after a contract."""
    scratch = Scratch(spark)
    files = scratch.keep(with_file_id(list_candidates(spark, landing_dir)))
    return stage_delivery(files, landing_dir, scratch)


def read_contract_lines(
    spark: SparkSession, folder: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a folder's contract files as numbered lines, with each file's folder, name and stem."""
    files = materialize(
        list_candidates(spark, folder).filter(is_contract_code("source_file"))
    )
    metadata_cols = ["folder", "file_name", "source_file"]
    return _fail_on_read_errors(read_lines(files, folder, metadata_cols, block_bytes))


def read_log_files(spark: SparkSession, folder: str, suffix: str = ".log") -> DataFrame:
    """Read a folder's closed logs as `log_id`, `line_no` and `log_line`, for `operators.logs`."""
    entries = list_entries(spark, folder)
    files = entries.filter(~col("is_folder") & col("file_name").endswith(suffix))
    lines = _fail_on_read_errors(
        read_lines(materialize(with_file_id(files)), folder, ["file_id"])
    )
    text_expr = "make_valid_utf8(string(raw_line))"
    return lines.select(
        *alias_exprs(log_id="file_id", line_no="line_no", log_line=text_expr)
    )


def _fail_on_read_errors(lines: DataFrame) -> DataFrame:
    return lines.filter("nvl(line_no, raise_error('a file ' || string(raw_line))) > 0")
