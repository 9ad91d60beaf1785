"""Table definitions and setup for the bronze, silver and gold layers."""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.functions.expressions import alias_exprs
from barwright.schemas import (
    BRONZE_COLUMNS,
    FILE_COLUMNS,
    LOAD_COLUMNS,
    OHLCV_COLUMNS,
    ROLLUP_COLUMNS,
)
from barwright.sources.layer import Layer, Table
from barwright.sources.scratch import Scratch

# Key for the table layout in a layer's progress metadata.
LAYOUT = "layout"

BRONZE_BARS = Table(
    "bars",
    {**BRONZE_COLUMNS, "folder": "string", "line_no": "bigint"},
    required=("id", "bar_timestamp", "source_file", "loaded_at"),
    lineage=("folder", "line_no"),
)

COMMITTED_FILES = Table(
    "committed_files", {**FILE_COLUMNS, "loaded_at": "timestamp_ntz"}
)

# Rejected files present in the landing folder as of the last load.
REJECTED_FILES = Table("rejected_files", FILE_COLUMNS)

WITHDRAWN_ROWS = Table("withdrawn_rows", BRONZE_COLUMNS)

# Replica of a database's bar table, and the boundary ids where a copied range or a gap starts.
DATABASE_BARS = Table("database_bars", {**BRONZE_COLUMNS, "sync_run": "int"})
DATABASE_ID_EDGES = Table("database_id_edges", {"edge": "bigint"})

AUDIT = Table(
    "audit",
    {
        "load_no": "bigint",
        **FILE_COLUMNS,
        "source_file": "string",
        "status": "string",
        "level": "string",
        "message": "string",
        "detail": "string",
        "logged_at": "timestamp_ntz",
    },
)

REJECTED_LINES = Table(
    "rejected_lines",
    {
        "folder": "string",
        "source_file": "string",
        "line_no": "bigint",
        "status": "string",
        "raw_line": "binary",
        "offending": "boolean",
    },
)

SILVER_BARS = Table(
    "bars",
    {
        "contract": "string",
        "root": "string",
        "bar_time": "timestamp_ntz",
        "trade_date": "date",
        **OHLCV_COLUMNS,
        "bronze_id": "bigint",
        "loaded_at": "timestamp_ntz",
        "n_seen": "bigint",
        "change": "string",
        "merged_in": "bigint",
    },
)

FLAWED_ROWS = Table("flawed_rows", {**BRONZE_COLUMNS, "flaw": "string"})

MERGED_LOADS = Table(
    "merged_loads", {**LOAD_COLUMNS, "first_id": "bigint", "last_id": "bigint"}
)

# Days whose bars may have been changed by a merge, as returned by `get_candidate_days`.
MERGED_DAYS = Table(
    "merged_days", {"contract": "string", "trade_date": "date", "n_rows": "bigint"}
)

# Bars from a withdrawn load that were either restored from another load or deleted.
REPAIRED_BARS = Table(
    "repaired_bars",
    {
        "contract": "string",
        "bar_time": "timestamp_ntz",
        "trade_date": "date",
        "is_deleted": "boolean",
    },
)

DAILY_BARS = Table(
    "daily_bars", {"contract": "string", "trade_date": "date", **ROLLUP_COLUMNS}
)

FIVE_MINUTE_BARS = Table(
    "five_minute_bars",
    {"contract": "string", "bucket_start": "timestamp_ntz", **ROLLUP_COLUMNS},
)


@dataclass(frozen=True)
class Layout:
    """Partitioning scheme for mutable tables: periods of `days`, hashed by contract into `buckets`.

    A merge rewrites only the affected partitions, so larger tables should use smaller partitions.
    """

    days: int = 91
    buckets: int = 8

    def __post_init__(self):
        if min(self.days, self.buckets) < 1:
            raise ValueError("days and buckets must be at least 1")

    @classmethod
    def stored_in(cls, progress: dict) -> "Layout":
        """Return the layout recorded in a layer's progress metadata, or the default layout."""
        return cls(**progress.get(LAYOUT, {}))

    def part(self, key_col: str, date_col: str) -> str:
        """Return the SQL expression for a row's partition. Rows with a null date share one period."""
        period = (
            f"int(floor(nvl(unix_date({date_col}), 0) / {self.days}) * {self.days})"
        )
        return f"concat(date_from_unix_date({period}), '_', pmod(xxhash64({key_col}), {self.buckets}))"

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the partition column `part`, derived from `contract` and `trade_date`."""
        return df.select("*", *alias_exprs(part=self.part("contract", "trade_date")))

    def parts_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values. The 100-year contract range bounds their count."""
        return {
            row.part for row in self.with_part(df).select("part").distinct().collect()
        }

    def arrange(self, df: DataFrame, order: str) -> DataFrame:
        """Rebalance and sort for writing. Spark coalesces small partitions and splits large ones.

        Range partitioning would evaluate the DataFrame twice because it needs a sampling pass.
        """
        rebalanced = self.with_part(df).hint("rebalance", "part")
        return rebalanced.sortWithinPartitions("part", "contract", order)

    def deal_out(
        self, df: DataFrame, sizes: dict[str, int], rows_per_task: int
    ) -> DataFrame:
        """Add `part` and `task`, then repartition by `task`. `sizes` estimates rows per partition.

        Tasks cover equal ranges of the cumulative row count, so small partitions share a task and
        large ones are split by day. Unlike `arrange`, this keeps each contract-day in one task.
        """
        spark = df.sparkSession
        *offsets, total_rows = accumulate(sizes.values(), initial=0)
        n_tasks = max(
            spark.sparkContext.defaultParallelism, math.ceil(total_rows / rows_per_task)
        )
        partition_ranges = spark.createDataFrame(
            pa.table(
                {"part": list(sizes), "start": offsets, "size": list(sizes.values())}
            ),
            "part string, start bigint, size bigint",
        )
        position = "nvl(start + pmod(xxhash64(trade_date, contract), size), 0)"
        task = alias_exprs(task=f"int({position} div {total_rows // n_tasks + 1})")
        joined = self.with_part(df).join(
            partition_ranges.hint("broadcast"), "part", "left"
        )
        return joined.select(*df.columns, "part", *task).repartitionById(
            n_tasks, "task"
        )


class Warehouse:
    """The bronze, silver and gold layers under one storage location.

    If `catalog_prefix` is set (it may be empty), each commit also refreshes the views in the
    catalog schemas that `set_up_warehouse` created with that prefix. If `layout` is set, tables
    with a different layout are repartitioned on their next write. Otherwise, each keeps its own.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog_prefix: str | None = None,
        layout: Layout | None = None,
    ):
        self.spark = spark
        self.location = location
        self.catalog_prefix = catalog_prefix
        self.layout = layout
        self.bronze = self._layer("bronze", schema="bronze")
        self.silver = self._layer("silver", schema="silver")
        self.gold = self._layer("gold", schema="gold")

    def live(self, table: Table) -> Layer:
        """Return a dedicated layer for a streaming gold table, so streams can run concurrently."""
        return self._layer(f"live/{table.name}", schema="gold")

    def _layer(self, folder: str, schema: str) -> Layer:
        catalog_schema = (
            None if self.catalog_prefix is None else self.catalog_prefix + schema
        )
        return Layer(self.spark, f"{self.location}/{folder}", catalog_schema)


def set_up_warehouse(
    spark: SparkSession,
    location: str,
    catalog_prefix: str = "",
    layout: Layout | None = None,
) -> Warehouse:
    """Create the three layers and the bronze bar table if missing, preserving existing data."""
    warehouse = Warehouse(spark, location, catalog_prefix, layout)
    tables_by_layer = {
        warehouse.bronze: (
            BRONZE_BARS,
            COMMITTED_FILES,
            REJECTED_FILES,
            AUDIT,
            REJECTED_LINES,
            WITHDRAWN_ROWS,
            DATABASE_BARS,
        ),
        warehouse.silver: (SILVER_BARS, FLAWED_ROWS, REPAIRED_BARS),
        warehouse.gold: (DAILY_BARS, FIVE_MINUTE_BARS),
    }
    for layer, tables in tables_by_layer.items():
        create_schema_sql = (
            f"CREATE SCHEMA IF NOT EXISTS `{layer.schema}` LOCATION :folder"
        )
        spark.sql(create_schema_sql, args={"folder": layer.folder.uri})
        layer.show_in_catalog(tables)
    if BRONZE_BARS.name not in warehouse.bronze.snapshot().folders:
        with warehouse.bronze.commit() as commit:
            commit.create(BRONZE_BARS)
    return warehouse


def describe_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the column names and row count of each layer's bar table in the catalog."""
    spark = warehouse.spark
    summaries = []
    for name in ("bronze", "silver", "gold"):
        table = f"`{warehouse.catalog_prefix}{name}`.{BRONZE_BARS.name}"
        df, columns = spark.range(0), None
        if spark.catalog.tableExists(table):
            df = spark.table(table)
            columns = ",".join(df.columns)
        metadata_cols = lit(name).alias("layer"), lit(columns).cast("string").alias(
            "column_names"
        )
        summaries.append(df.select(*metadata_cols, *alias_exprs(n_rows="count(*)")))
    return reduce(DataFrame.union, summaries)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty temporary warehouse scoped to the Spark session."""
    return Warehouse(spark, Scratch(spark).uri)
