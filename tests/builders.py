"""Test data builders. All prices, names and corrupted lines are synthetic."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from barwright.operators.naming import candidate_files
from barwright.plans.warehouse import Warehouse
from barwright.schemas import OHLCV_FIELDS, to_ddl
from barwright.sources.datasets import TABLE_SCHEMAS
from barwright.sources.landing import Delivery
from barwright.sources.layer import Layer, Table

# Three valid lines for an H25 contract, in chronological order.
A = b"20241223 060100;6001.25;6002.00;6000.75;6001.50;120"
B = b"20250115 143000;5950.00;5951.25;5949.50;5951.00;2045"
C = b"20250321 133000;5660.50;5661.00;5659.75;5660.00;310"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "decimal(18,6)": pa.decimal128(18, 6),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class LoadContext(NamedTuple):
    """The first three arguments of the load jobs."""

    warehouse: Warehouse
    landing: str
    archive: str

    def deliver(self, path: str, *lines: bytes, end: bytes = b"\n") -> Path:
        file = Path(self.landing, path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(b"".join(line + end for line in lines))
        return file


@contextmanager
def stopped_at(target: object, attr_name: str) -> Iterator[None]:
    """Simulate a job crash by patching a callable to raise, and expect the block to fail there."""

    def inject_failure(*_args, **_kwargs):
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by"
    ):
        patch.setattr(target, attr_name, inject_failure)
        yield


def list_files_recursively(directory: str) -> list[str]:
    return sorted(
        str(p.relative_to(directory)) for p in Path(directory).rglob("*") if p.is_file()
    )


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in TABLE_SCHEMAS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_SCHEMAS[table_name])
    )


def make_bar(
    contract: str, time: datetime | str, close=100, loaded="2026-01-01", **numbers
) -> dict:
    """Build a bronze row without an ID. Unspecified prices default to the close."""
    values = dict.fromkeys(OHLCV_FIELDS, close) | {"volume": 1} | numbers
    return {
        "source_file": contract,
        "bar_timestamp": time if isinstance(time, str) else f"{time:%Y%m%d %H%M%S}",
        "loaded_at": datetime.fromisoformat(loaded),
        **{name: None if v is None else Decimal(str(v)) for name, v in values.items()},
    }


def with_ids(rows: Iterable[dict], first_id: int = 1) -> list[dict]:
    return [row | {"id": row_id} for row_id, row in enumerate(rows, first_id)]


def make_bronze_df(spark: SparkSession, *rows: dict, first_id: int = 1) -> DataFrame:
    return make_df(spark, "bronze_bars", with_ids(rows, first_id))


def make_landing_rows(
    lines_by_path: dict[str, list[bytes]], first_id: int = 1
) -> tuple[list, list]:
    """Build `landing_files` and `landing_lines` rows from a mapping of `folder/name` to lines."""
    file_rows, line_rows = [], []
    for file_id, (path, lines) in enumerate(lines_by_path.items(), first_id):
        folder, _, name = path.rpartition("/")
        file_rows.append(
            {
                "file_id": file_id,
                "folder": folder,
                "file_name": name,
                "is_folder": False,
                "file_size": sum(len(line) + 1 for line in lines),
                "modified_at": datetime(2026, 3, 8, 2, 30),
                "arrived_at": datetime(2026, 3, 31, 23, 59),
            }
        )
        line_rows += [
            {"file_id": file_id, "line_no": line_no, "raw_line": line, "line_end": "\n"}
            for line_no, line in enumerate(lines, 1)
        ]
    return file_rows, line_rows


def make_delivery(
    spark: SparkSession, lines_by_path: dict[str, list[bytes]]
) -> Delivery:
    file_rows, line_rows = make_landing_rows(lines_by_path)
    files_df = candidate_files(make_df(spark, "landing_files", file_rows))
    return Delivery(
        files_df, make_df(spark, "landing_lines", line_rows).drop("line_end")
    )


def make_log_rows(lines: Iterable[str], log_id: int = 1) -> list[dict]:
    return [
        {"log_id": log_id, "line_no": n, "log_line": line}
        for n, line in enumerate(lines, 1)
    ]


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def read_last_commit_rows(layer: Layer, table: Table) -> DataFrame:
    """Read the table parts written by the layer's latest commit."""
    snapshot = layer.snapshot()
    return snapshot.read(
        table, snapshot.parts_written_after(table, snapshot.version - 1)
    )
