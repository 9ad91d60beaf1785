"""Roll back bad loads across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs
from barwright.operators.chunked import DAY_KEY
from barwright.plans.bronze import withdraw_loads
from barwright.plans.gold import DAILY, FIVE_MINUTES, refresh_gold
from barwright.plans.silver import refresh_silver, require_bronze_checkpoint
from barwright.plans.warehouse import DAILY_BARS, REPAIRED_BARS, Warehouse


def roll_back_loads(warehouse: Warehouse, loads: DataFrame) -> DataFrame:
    """Remove the loads identified by `source_file` and `loaded_at` from bronze, silver and gold.

    Silver must be populated from this warehouse's bronze layer by `refresh_silver`. If a stream
    or another table feeds it, a ValueError is raised and nothing changes. After the rollback,
    silver and gold are as if the loads had never been ingested. Each layer checkpoints its
    progress, so the operation is idempotent and an interrupted run can be resumed by rerunning it.

    Returns the current state of each contract day previously in gold, with counts of the bars
    this run restored from an earlier load or deleted. Fully deleted days have null prices.
    """
    require_bronze_checkpoint(warehouse)
    initial_days = warehouse.gold.read(DAILY_BARS).select(*DAY_KEY)
    initial_silver_version = warehouse.silver.snapshot().version

    withdraw_loads(warehouse, loads)
    refresh_silver(warehouse)
    refresh_gold(warehouse, DAILY)
    if FIVE_MINUTES.table.name in warehouse.gold.snapshot().folders:
        refresh_gold(warehouse, FIVE_MINUTES)

    new_versions = range(
        initial_silver_version + 1, warehouse.silver.snapshot().version + 1
    )
    repairs_by_day = warehouse.silver.appended_by(REPAIRED_BARS, new_versions).groupBy(
        *DAY_KEY
    )
    count_aggs = alias_exprs(
        n_restored="count_if(NOT is_deleted)", n_deleted="count_if(is_deleted)"
    )
    return (
        initial_days.join(warehouse.gold.read(DAILY_BARS), DAY_KEY, "left")
        .join(repairs_by_day.agg(*count_aggs), DAY_KEY, "left")
        .fillna(0, ["n_bars", "n_restored", "n_deleted"])
    )
