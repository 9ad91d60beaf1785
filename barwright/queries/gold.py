"""Gold layer queries for resampled bars and continuous series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.functions.times import format_month
from barwright.operators import resampling, rolls, volume_clock
from barwright.plans.bronze import import_history
from barwright.plans.gold import build_gold, refresh_gold
from barwright.plans.rollback import roll_back_loads
from barwright.plans.silver import build_silver
from barwright.plans.warehouse import DAILY_BARS, Warehouse, create_scratch_warehouse
from barwright.sources.datasets import read_clean_bars, read_table

CUTOFF_DATES = (date(2024, 7, 1), date(2025, 1, 1), date(2025, 7, 1), date(2026, 1, 1))


def daily_bars(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build and read back the gold table with one bar per contract and trading day."""
    warehouse = warehouse or create_scratch_warehouse(spark)
    build_gold(warehouse, read_clean_bars(spark, data_dir))
    return warehouse.gold.read(DAILY_BARS)


def load_rollback(
    spark: SparkSession, data_dir: str, month: date = date(2025, 3, 1)
) -> DataFrame:
    """Populate all three layers, roll back one month's loads and return the repaired gold data."""
    warehouse = create_scratch_warehouse(spark)
    bronze = read_table(spark, data_dir, "bronze_bars")
    import_history(warehouse, bronze, by_month=True)
    build_silver(warehouse)
    refresh_gold(warehouse)
    bad_loads = bronze.filter(f"{format_month('loaded_at')} = '{month:%Y-%m}'")
    return roll_back_loads(warehouse, bad_loads)


def daily_bars_as_known(
    spark: SparkSession, data_dir: str, cutoff_dates: Sequence[date] = CUTOFF_DATES
) -> DataFrame:
    """Return point-in-time daily bars per cutoff date, excluding later loads and corrections."""
    return resampling.daily_bars_as_known(
        read_table(spark, data_dir, "bronze_bars"), cutoff_dates
    )


def resampled_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample bars to five-minute, fifteen-minute, hourly and weekly intervals."""
    return resampling.resample(read_clean_bars(spark, data_dir))


def minute_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each contract to a one-minute grid, forward-filling gaps with the last close."""
    return resampling.fill_minute_grid(read_clean_bars(spark, data_dir))


def volume_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build volume bars, each with a traded volume of at least 10,000."""
    return volume_clock.volume_bars(read_clean_bars(spark, data_dir))


def roll_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each root's front-contract periods and the price gap at each roll."""
    return rolls.roll_schedule(read_clean_bars(spark, data_dir))


def continuous_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one continuous series per root, back-adjusted to remove roll gaps."""
    return rolls.continuous_series(read_clean_bars(spark, data_dir))
