"""Helpers for comparing DataFrames with DuckDB query results and inspecting query plans."""

import os
import re
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sample_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> int:
    """Assert that the schema and rows match DuckDB's, ignoring row order. Return the row count."""
    return assert_same_table(df.toArrow(), run_sql(statement, data_dir))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> int:
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    actual, expected = (
        t.sort_by([(n, "ascending") for n in non_float_columns])
        for t in (actual, expected)
    )
    for name in actual.schema.names:
        if name not in non_float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            for actual_row, expected_row in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            ):
                assert (
                    actual_row[name] == expected_row[name]
                ), f"{actual_row} is not {expected_row}"
    return actual.num_rows


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the executed plan has no non-scalable operators or repeated large-table scans."""
    plan = get_query_plan(df).partition("== Initial Plan ==")[0]
    for operator in (
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
        "BatchEvalPython",
    ):
        assert operator not in plan
    for column in ("bar_timestamp", "raw_line", "log_line"):
        assert len(re.findall(rf"FileScan parquet \[[^\]]*{column}", plan)) <= 1, column
