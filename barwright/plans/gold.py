"""Gold layer rollups of silver bars, and the end-to-end pipeline from landing to gold."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barwright.functions.expressions import alias_exprs
from barwright.functions.prices import ohlcv_aggregates
from barwright.functions.times import bucket_start, trade_date
from barwright.operators.chunked import DAY_KEY
from barwright.operators.resampling import compare_daily_bars
from barwright.plans.ingest import ingest_landing
from barwright.plans.silver import BUILT_IN, refresh_silver
from barwright.plans.warehouse import (
    DAILY_BARS,
    FIVE_MINUTE_BARS,
    LAYOUT,
    MERGED_DAYS,
    REPAIRED_BARS,
    SILVER_BARS,
    Layout,
    Warehouse,
)
from barwright.sources.layer import Table
from barwright.sources.scratch import Scratch


@dataclass(frozen=True)
class Rollup:
    """A gold table with one bar per contract and `period`, derived by the SQL in `period_of_bar`."""

    table: Table
    period: str
    period_of_bar: str

    @property
    def keys(self) -> list[str]:
        """The table's primary key columns."""
        return ["contract", self.period]

    def with_period(self, bars: DataFrame) -> DataFrame:
        """Add the period that each clean bar belongs to."""
        return bars.withColumn(self.period, expr(self.period_of_bar))

    def with_day(self, rows: DataFrame) -> DataFrame:
        """Add the trading day that each rollup row belongs to."""
        return rows.withColumn("trade_date", expr(trade_date(self.period)))

    def compute(self, bars: DataFrame) -> DataFrame:
        """Aggregate clean bars into one OHLCV row per contract and period."""
        return (
            self.with_period(bars)
            .groupBy(*self.keys)
            .agg(*alias_exprs(**ohlcv_aggregates()))
        )

    def arrange(self, rows: DataFrame, layout: Layout) -> DataFrame:
        """Partition rollup rows using the same layout as their source bars in silver."""
        return layout.arrange(self.with_day(rows), self.period)


DAILY = Rollup(DAILY_BARS, "trade_date", "trade_date")
FIVE_MINUTES = Rollup(FIVE_MINUTE_BARS, "bucket_start", bucket_start("bar_time", 300))


def build_gold(warehouse: Warehouse, bars: DataFrame, rollup: Rollup = DAILY) -> None:
    """Overwrite a gold table with the rollup of `bars`, in files range-partitioned by contract.

    The result does not track silver, so it does not need silver's partition layout. A later
    `refresh_gold` rebuilds it in full.
    """
    rows = (
        rollup.compute(bars)
        .repartitionByRange(*rollup.keys)
        .sortWithinPartitions(*rollup.keys)
    )
    with warehouse.gold.commit() as commit:
        commit.replace(rollup.table, rows)
        commit.progress.pop(rollup.table.name, None)


def refresh_gold(warehouse: Warehouse, rollup: Rollup = DAILY) -> None:
    """Recompute the contract days merged or repaired in silver since the last refresh.

    Each affected day is re-aggregated from all its clean bars, so a correction can also lower
    a high. The layer's `progress` checkpoints the last processed silver version for each table.
    """
    silver = warehouse.silver.snapshot()
    gold = warehouse.gold.snapshot()
    checkpoint_version = gold.progress.get(rollup.table.name, 0)
    if checkpoint_version == silver.version or LAYOUT not in silver.progress:
        return
    layout = Layout.stored_in(silver.progress)
    with (
        Scratch(warehouse.spark, warehouse.gold.folder.uri, "_scratch") as scratch,
        warehouse.gold.commit(gold) as commit,
    ):
        if (
            checkpoint_version < silver.progress[BUILT_IN]
            or MERGED_DAYS.name not in silver.folders
        ):
            partitions, rows = None, rollup.compute(silver.read(SILVER_BARS))
        else:
            new_versions = range(checkpoint_version + 1, silver.version + 1)
            repaired = warehouse.silver.appended_by(REPAIRED_BARS, new_versions)
            partitions = silver.parts_written_after(
                SILVER_BARS, checkpoint_version
            ) | layout.parts_of(repaired)
            merged = warehouse.silver.appended_by(MERGED_DAYS, new_versions)
            # Materialize the keys so Spark knows their size and can broadcast them if small,
            # which avoids shuffling the bars.
            changed_days = scratch.keep(
                merged.select(*DAY_KEY).union(repaired.select(*DAY_KEY)).distinct()
            )
            recomputed = rollup.compute(
                silver.read(SILVER_BARS, partitions).join(
                    changed_days, DAY_KEY, "left_semi"
                )
            )
            unchanged = rollup.with_day(gold.read(rollup.table, partitions)).join(
                changed_days, DAY_KEY, "left_anti"
            )
            rows = unchanged.select(*recomputed.columns).unionByName(recomputed)
        commit.replace_parts(rollup.table, rollup.arrange(rows, layout), partitions)
        commit.progress[rollup.table.name] = silver.version


def landing_to_gold(
    warehouse: Warehouse,
    landing_dir: str,
    archive_dir: str,
    listings: DataFrame | None = None,
) -> DataFrame:
    """Ingest new files, refresh silver and gold, and return daily bars marked NEW, CHANGED or SAME.

    Each layer checkpoints its position in the upstream layer, so if a run is interrupted between
    layers, the next run processes only the remaining work.
    """
    previous_daily_bars = warehouse.gold.read(DAILY_BARS)
    ingest_landing(warehouse, landing_dir, archive_dir, listings)
    refresh_silver(warehouse)
    refresh_gold(warehouse)
    return compare_daily_bars(previous_daily_bars, warehouse.gold.read(DAILY_BARS))
