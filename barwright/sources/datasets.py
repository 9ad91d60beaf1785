"""Readers for a data folder, which stores a deployment's state as `<name>.parquet` tables."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators.cleaning import clean_bars
from barwright.operators.naming import candidate_files
from barwright.schemas import BRONZE_COLUMNS, FILE_COLUMNS, LOG_COLUMNS, to_ddl
from barwright.sources.landing import Delivery

TABLE_SCHEMAS = {
    "landing_files": {
        "file_id": "bigint",
        **FILE_COLUMNS,
        "is_folder": "boolean",
        "arrived_at": "timestamp_ntz",
    },
    "landing_lines": {
        "file_id": "bigint",
        "line_no": "bigint",
        "raw_line": "binary",
        "line_end": "string",
    },
    "listings": {"root": "string", "month_code": "string"},
    "bronze_bars": BRONZE_COLUMNS,
    "load_commits": {
        "commit_id": "bigint",
        **FILE_COLUMNS,
        "loaded_at": "timestamp_ntz",
    },
    "ingest_log": LOG_COLUMNS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data folder using its predefined schema."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_recorded_delivery(spark: SparkSession, data_dir: str) -> Delivery:
    """Read the candidate landing files and the lines recorded in the data folder."""
    return Delivery(
        files=candidate_files(read_table(spark, data_dir, "landing_files")),
        lines=read_table(spark, data_dir, "landing_lines").drop("line_end"),
    )


def read_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data folder's bronze table and return the cleaned bars."""
    return clean_bars(read_table(spark, data_dir, "bronze_bars"))
