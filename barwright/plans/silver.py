"""Build the silver layer from bronze and update it incrementally.

Use only one update method per silver layer: `refresh_silver`, `merge_new_loads` or a stream.
Each tracks its own progress, so combining them would double-count rows. Mixing `refresh_silver`
with another method raises an error; `build_silver` does a full rebuild in either mode.
"""

from collections import Counter
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barwright.functions.expressions import alias_exprs
from barwright.functions.times import format_bar_time
from barwright.operators.chunked import DAY_KEY
from barwright.operators.cleaning import (
    get_invalid_rows,
    merge_bars,
    get_candidate_days,
    deduplicate_bars,
    get_valid_rows,
)
from barwright.operators.pruning import build_scan_filter
from barwright.plans.bronze import LAST_WITHDRAWAL
from barwright.plans.warehouse import (
    BRONZE_BARS,
    FLAWED_ROWS,
    LAYOUT,
    MERGED_DAYS,
    MERGED_LOADS,
    REPAIRED_BARS,
    SILVER_BARS,
    WITHDRAWN_ROWS,
    Layout,
    Warehouse,
)
from barwright.schemas import LOAD_KEY
from barwright.sizing import run_concurrently
from barwright.sources.layer import Commit, Snapshot
from barwright.sources.scratch import Scratch

# Keys in the layer's progress metadata. The last two hold bronze versions.
BUILT_IN = "built_in"
BRONZE_VERSION = "bronze_version"
REPAIRED_THROUGH = "repaired_through"

# Approximate number of rows that one merge task can sort in memory.
ROWS_PER_TASK = 1_000_000

_MERGE_KEY = ["contract", "bar_time"]


def build_silver(warehouse: Warehouse, bronze: DataFrame | None = None) -> None:
    """Rebuild the clean bars and invalid rows from `bronze`, defaulting to the bronze layer.

    `bronze` is read more than once. If it may grow during the build, use `merge_new_loads`.
    """
    with warehouse.silver.commit() as commit:
        layout = warehouse.layout or Layout.stored_in(commit.progress)
        commit.progress.clear()
        writes = []
        if bronze is None:
            snapshot = warehouse.bronze.snapshot()
            bronze = snapshot.read(BRONZE_BARS)
            commit.progress |= dict.fromkeys(
                (BRONZE_VERSION, REPAIRED_THROUGH), snapshot.version
            )
        else:
            writes.append(
                partial(commit.replace, MERGED_LOADS, _summarize_loads(bronze))
            )
        run_concurrently(
            warehouse.spark, partial(_rebuild_tables, commit, bronze, layout), *writes
        )


def refresh_silver(warehouse: Warehouse) -> None:
    """Sync silver with the bronze layer by merging new loads and rolling back withdrawn ones.

    Silver is repartitioned if the warehouse specifies a different layout from the stored one.
    """
    require_bronze_checkpoint(warehouse)
    bronze = warehouse.bronze.snapshot()
    silver = warehouse.silver.snapshot()
    merged_version = silver.progress.get(BRONZE_VERSION, 0)
    if merged_version < bronze.version or (
        merged_version and _needs_layout_change(warehouse, silver)
    ):
        with warehouse.silver.commit(silver) as commit:
            if merged_version:
                pending_versions = range(merged_version + 1, bronze.version + 1)
                new_rows = warehouse.bronze.appended_by(BRONZE_BARS, pending_versions)
            else:
                new_rows = bronze.read(BRONZE_BARS)
                commit.progress[REPAIRED_THROUGH] = bronze.version
            if (
                not new_rows.isEmpty()
                or not merged_version
                or _needs_layout_change(warehouse, silver)
            ):
                _merge(commit, new_rows, warehouse.layout)
            commit.progress[BRONZE_VERSION] = bronze.version

    silver = warehouse.silver.snapshot()
    repaired_version = silver.progress.get(REPAIRED_THROUGH, 0)
    if repaired_version < bronze.progress.get(LAST_WITHDRAWAL, 0):
        pending_versions = range(repaired_version + 1, bronze.version + 1)
        withdrawn_rows = warehouse.bronze.appended_by(WITHDRAWN_ROWS, pending_versions)
        with Scratch(warehouse.spark) as scratch, warehouse.silver.commit(
            silver
        ) as commit:
            _repair_bars(commit, withdrawn_rows, bronze.read(BRONZE_BARS), scratch)
            commit.progress[REPAIRED_THROUGH] = bronze.version


def require_bronze_checkpoint(warehouse: Warehouse) -> None:
    """Raise a ValueError unless silver is new or has a checkpointed bronze version."""
    progress = warehouse.silver.snapshot().progress
    if progress and BRONZE_VERSION not in progress:
        raise ValueError(
            "silver is fed by a stream or another table: stop that, and build it anew"
        )


def merge_new_loads(warehouse: Warehouse, bronze: DataFrame) -> None:
    """Merge unprocessed rows from an external bronze table into silver.

    Loads are timestamped when they start, so they can arrive out of time and id order. Silver
    therefore records each merged load and its id range in the same commit as its bars.
    """
    silver = warehouse.silver.snapshot()
    merged_loads = silver.read(MERGED_LOADS)
    is_merged = [bronze[name] == merged_loads[name] for name in LOAD_KEY]
    is_merged.append(
        bronze["id"].between(merged_loads["first_id"], merged_loads["last_id"])
    )
    with Scratch(warehouse.spark) as scratch:
        new_rows = scratch.keep(bronze.join(merged_loads, is_merged, "left_anti"))
        if not new_rows.isEmpty() or _needs_layout_change(warehouse, silver):
            with warehouse.silver.commit(silver) as commit:
                merge_into_silver(commit, new_rows, warehouse.layout)
                commit.append(MERGED_LOADS, _summarize_loads(new_rows))


def merge_into_silver(commit: Commit, bronze: DataFrame, layout: Layout | None) -> None:
    """Merge bronze rows into a silver commit, reading and rewriting only affected partitions.

    If `layout` differs from the stored layout, all partitions are rewritten once.
    """
    if BRONZE_VERSION in commit.progress:
        raise ValueError(
            "silver follows the warehouse's bronze, and takes rows from nowhere else"
        )
    _merge(commit, bronze, layout)


def find_source_rows(bronze: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the bronze rows matching the `contract` and `bar_time` of the given stored bars.

    Join keys are compared as strings to avoid parsing unrelated rows, and the scan skips files
    for other contracts and periods.
    """
    keys = bars.select(
        *alias_exprs(source_file="contract", bar_timestamp=format_bar_time("bar_time"))
    )
    return bronze.filter(build_scan_filter(keys, listed="source_file")).join(
        keys, keys.columns, "semi"
    )


def _merge(commit: Commit, bronze: DataFrame, layout: Layout | None) -> None:
    stored_layout = Layout.stored_in(commit.progress)
    layout = layout or stored_layout
    if LAYOUT not in commit.progress:
        _rebuild_tables(commit, bronze, layout)
        return

    def upsert_bars() -> None:
        days = commit.append(MERGED_DAYS, get_candidate_days(bronze))
        incoming, sizes = _prepare_incoming_rows(bronze, days, layout)
        partitions = set(sizes) if layout == stored_layout else None
        existing = commit.base.read(SILVER_BARS, partitions)
        existing_sizes, _ = _estimate_partition_sizes(
            existing.groupBy(*DAY_KEY).agg(*alias_exprs(n_rows="count(*)")), layout
        )
        bars = _merge_and_partition(
            existing, incoming, commit.version, layout, sizes + existing_sizes
        )
        commit.replace_parts(SILVER_BARS, bars, partitions)

    quarantine_invalid_rows = partial(
        commit.append, FLAWED_ROWS, get_invalid_rows(bronze)
    )
    run_concurrently(bronze.sparkSession, upsert_bars, quarantine_invalid_rows)
    # Gold needs a full rebuild after a layout change or after merges that did not record their days.
    if layout != stored_layout or MERGED_DAYS.name not in commit.base.folders:
        commit.progress |= {LAYOUT: asdict(layout), BUILT_IN: commit.version}


def _prepare_incoming_rows(
    bronze: DataFrame, days: DataFrame, layout: Layout
) -> tuple[DataFrame, Counter[str]]:
    """Return the valid rows and their count per partition, estimated from the candidate `days`.

    A contract has at most one bar per second. If a contract-day exceeds `ROWS_PER_TASK`, its
    rows are mostly duplicates, so deduplicating first is worth the extra shuffle.
    """
    sizes, max_daily_rows = _estimate_partition_sizes(days, layout)
    valid_rows = get_valid_rows(bronze)
    return (
        deduplicate_bars(valid_rows) if max_daily_rows > ROWS_PER_TASK else valid_rows
    ), sizes


def _estimate_partition_sizes(
    days: DataFrame, layout: Layout
) -> tuple[Counter[str], int]:
    """Return the estimated rows to merge per partition and the largest `n_rows` in `days`."""
    aggregations = alias_exprs(
        size=f"sum(least(n_rows, {ROWS_PER_TASK}))", fullest_day="max(n_rows)"
    )
    partition_stats = sorted(
        layout.with_part(days).groupBy("part").agg(*aggregations).collect()
    )
    sizes = Counter({row.part: row.size for row in partition_stats})
    return sizes, max((row.fullest_day for row in partition_stats), default=0)


def _merge_and_partition(
    existing: DataFrame,
    incoming: DataFrame,
    version: int,
    layout: Layout,
    sizes: Counter[str],
) -> DataFrame:
    """Merge bars and partition them for writing, using one shuffle and one sort for both steps."""
    rows = existing.unionByName(incoming, allowMissingColumns=True)
    return merge_bars(
        layout.deal_out(rows, sizes, ROWS_PER_TASK), version, ["part", "task"]
    )


def _needs_layout_change(warehouse: Warehouse, silver: Snapshot) -> bool:
    return warehouse.layout not in (None, Layout.stored_in(silver.progress))


def _rebuild_tables(commit: Commit, bronze: DataFrame, layout: Layout) -> None:
    def rebuild_bars() -> None:
        incoming, sizes = _prepare_incoming_rows(
            bronze, get_candidate_days(bronze), layout
        )
        empty_bars = commit.base.read(SILVER_BARS, parts=())
        bars = _merge_and_partition(empty_bars, incoming, commit.version, layout, sizes)
        commit.replace_parts(SILVER_BARS, bars, None)

    quarantine_invalid_rows = partial(
        commit.replace, FLAWED_ROWS, get_invalid_rows(bronze)
    )
    run_concurrently(bronze.sparkSession, rebuild_bars, quarantine_invalid_rows)
    commit.create(MERGED_DAYS)
    commit.progress |= {LAYOUT: asdict(layout), BUILT_IN: commit.version}


def _summarize_loads(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy(*LOAD_KEY).agg(
        *alias_exprs(first_id="min(id)", last_id="max(id)")
    )


def _repair_bars(
    commit: Commit, withdrawn_rows: DataFrame, bronze: DataFrame, scratch: Scratch
) -> None:
    """Recompute the bars affected by withdrawn rows from the rows remaining in `bronze`."""
    commit.remove(
        FLAWED_ROWS,
        withdrawn_rows.select("id"),
        build_scan_filter(withdrawn_rows.select(*LOAD_KEY)),
    )
    affected_keys = scratch.keep(
        get_valid_rows(withdrawn_rows).select(*_MERGE_KEY, "trade_date").distinct()
    )
    layout = Layout.stored_in(commit.progress)
    partitions = layout.parts_of(affected_keys)
    if not partitions:
        return
    existing = commit.base.read(SILVER_BARS, partitions)
    remaining = deduplicate_bars(
        get_valid_rows(find_source_rows(bronze, affected_keys))
    )
    rows = existing.limit(0).unionByName(remaining, allowMissingColumns=True)
    recomputed = scratch.keep(merge_bars(rows, commit.version))

    before = existing.join(affected_keys, _MERGE_KEY, "left_semi").selectExpr(
        *_MERGE_KEY, "trade_date", "struct(bronze_id, change, merged_in) AS before"
    )
    comparison = before.join(
        recomputed, [*_MERGE_KEY, "trade_date"], "left"
    ).selectExpr(
        "*",
        "bronze_id <=> before.bronze_id AS is_same",
        "bronze_id IS NULL AS is_deleted",
    )
    # Materialize the comparison so the two writes don't each re-read the existing partitions.
    comparison = scratch.keep(comparison)
    repaired = comparison.filter("NOT is_deleted").withColumns(
        {
            "change": expr("if(is_same, before.change, 'RESTORED')"),
            "merged_in": expr("if(is_same, before.merged_in, merged_in)"),
        }
    )
    bars = existing.join(affected_keys, _MERGE_KEY, "left_anti").unionByName(
        repaired.select(*existing.columns)
    )
    run_concurrently(
        bronze.sparkSession,
        partial(
            commit.replace_parts,
            SILVER_BARS,
            layout.arrange(bars, "bar_time"),
            partitions,
        ),
        partial(commit.append, REPAIRED_BARS, comparison.filter("NOT is_same")),
    )
