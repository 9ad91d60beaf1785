"""Silver layer build jobs and data quality reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.expressions import alias_exprs
from barwright.operators import quality
from barwright.operators.cleaning import get_valid_rows
from barwright.plans.silver import build_silver, merge_new_loads
from barwright.plans.warehouse import SILVER_BARS, Warehouse, create_scratch_warehouse
from barwright.schemas import OHLCV_FIELDS
from barwright.sources.datasets import read_clean_bars, read_table
from barwright.sources.export import export_contract_files
from barwright.sources.landing import read_contract_lines
from barwright.sources.scratch import Scratch


def silver_bars(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build silver with one validated bar per contract and timestamp, quarantining invalid rows."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    build_silver(warehouse, read_table(spark, data_dir, "bronze_bars"))
    bars = warehouse.silver.read(SILVER_BARS)
    return bars.select(
        "contract", "root", "bar_time", "trade_date", *OHLCV_FIELDS, "bronze_id"
    )


def silver_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    built_at: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Build silver as of `built_at`, upsert later loads and return bars with their change type."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    bronze = read_table(spark, data_dir, "bronze_bars")
    build_silver(warehouse, bronze.filter(f"loaded_at < TIMESTAMP_NTZ'{built_at}'"))
    initial_version = warehouse.silver.snapshot().version
    merge_new_loads(warehouse, bronze)
    change = alias_exprs(change=f"if(merged_in > {initial_version}, change, 'KEPT')")
    bars = warehouse.silver.read(SILVER_BARS)
    return bars.select("contract", "bar_time", *OHLCV_FIELDS, "bronze_id", *change)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report invalid, duplicate and conflicting bronze rows per source file."""
    return quality.quality_report(read_table(spark, data_dir, "bronze_bars"))


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each corrected bar with its validity period."""
    return quality.revision_history(read_table(spark, data_dir, "bronze_bars"))


def contract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report listed contracts and trading days that are missing bars and need re-exporting."""
    valid_rows = get_valid_rows(read_table(spark, data_dir, "bronze_bars"))
    return quality.contract_coverage(
        valid_rows, read_table(spark, data_dir, "listings")
    )


def bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes between bars within a trading day."""
    return quality.bar_gaps(read_clean_bars(spark, data_dir))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely bad prints: closes more than 2% from the centered 11-bar rolling median."""
    return quality.price_spikes(read_clean_bars(spark, data_dir))


def contract_file_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Write the clean bars as one loadable text file per contract, and return the files' lines."""
    export_dir = export_dir or f"{Scratch(spark).uri}/export"
    export_contract_files(read_clean_bars(spark, data_dir), export_dir)
    lines = read_contract_lines(spark, export_dir)
    return lines.selectExpr("file_name", "line_no", "string(raw_line) AS line")
