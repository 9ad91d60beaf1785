"""Exact ordered computations over a series that is too long for one task.

A series (a contract, a file, a log) is partitioned into consecutive chunks in sort order. Rows
are processed per chunk; only boundary rows or chunk summaries are combined per series.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs

RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# Chunk key for a contract's bars, and the matching window specification.
DAY_KEY = ["contract", "trade_date"]
DAY_WINDOW = "PARTITION BY contract, trade_date ORDER BY bar_time"

# Chunk size for a file or a log, in lines.
CHUNK_LINES = 16_384


def first_per(df: DataFrame, keys: str, order: str) -> DataFrame:
    """Return the first row of each group.

    Spark applies this limit on both sides of the shuffle, so even a heavily duplicated key
    shuffles only one row per input partition.
    """
    ranked_df = df.select(
        "*",
        *alias_exprs(_rank=f"row_number() OVER (PARTITION BY {keys} ORDER BY {order})"),
    )
    return ranked_df.filter("_rank = 1").drop("_rank")


def apply_chunked_windows(
    df: DataFrame,
    *steps: Callable[[str], dict[str, str]],
    series: str,
    chunk: str,
    order: str,
    before: int,
    after: int = 0,
) -> DataFrame:
    """Add window expressions that look at most `before` rows back and `after` rows ahead.

    Each step maps a window specification to named expressions, which later steps may use. Rows
    whose window frame fits inside their chunk are computed per chunk. The rest are computed over
    the first and last `before + after` rows of every chunk, which cover their frames without gaps.
    """

    def apply_steps(rows: DataFrame, window: str) -> DataFrame:
        for step in steps:
            rows = rows.select("*", *alias_exprs(**step(window)))
        return rows

    chunk_window = f"PARTITION BY {series}, {chunk} ORDER BY {order}"
    indexed_df = df.select(
        "*",
        *alias_exprs(
            _behind=f"row_number() OVER ({chunk_window}) - 1",
            _ahead=f"count(*) OVER ({chunk_window} {UNBOUNDED_FRAME}) - row_number() OVER ({chunk_window})",
        ),
    )
    is_interior = f"_behind >= {before} AND _ahead >= {after}"
    interior_df = apply_steps(indexed_df, chunk_window).filter(is_interior)
    near_boundary_df = indexed_df.filter(f"least(_behind, _ahead) < {before + after}")
    boundary_df = apply_steps(
        near_boundary_df, f"PARTITION BY {series} ORDER BY {order}"
    ).filter(f"NOT ({is_interior})")
    return interior_df.unionByName(boundary_df).drop("_behind", "_ahead")


def propagate_chunk_state(
    summaries: DataFrame, *, series: str, chunk: Sequence[str], initial: str, step: str
) -> DataFrame:
    """Compute each chunk's starting `state`, given one summary row per chunk.

    `step` is a SQL expression for the state after a chunk, over `state` and the struct `chunk`.
    `initial` is the state before the first chunk; it may reference the sorted array `chunks`.
    """
    value_cols = [
        name for name in summaries.columns if name != series and name not in chunk
    ]
    series_chunks = summaries.groupBy(series).agg(
        *alias_exprs(
            chunks=f"sort_array(collect_list(struct({', '.join([*chunk, *value_cols])})))"
        )
    )
    states_expr = f"""aggregate(
        chunks,
        array({initial}),
        (states, chunk) -> concat(states, transform(slice(states, -1, 1), state -> {step})),
        states -> slice(states, 1, size(states) - 1)
    )"""
    return (
        series_chunks.select(series, "chunks", *alias_exprs(state=states_expr))
        .selectExpr(series, "inline(arrays_zip(chunks, state))")
        .select(series, *[f"chunks.{name}" for name in chunk], "state")
    )


def prepare_for_self_join(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add explicit not-null filters on the join keys before joining `df` to its own summary.

    The keys are never null, but Spark would infer the filter on only one side of the join.
    Applying it to both sides lets them share one scan and one shuffle.
    """
    return df.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))


def repartition_by_day(bars: DataFrame) -> DataFrame:
    """Repartition bars by contract and trading day, so all branches of a plan share one shuffle."""
    return prepare_for_self_join(bars, DAY_KEY).repartition(*DAY_KEY)


def pack_days(bars: DataFrame, *fields: str) -> DataFrame:
    """Collect `bar_time` and `fields` into a time-sorted `bars` array per contract and trading day."""
    sorted_bars_expr = (
        f"sort_array(collect_list(struct(bar_time, {', '.join(fields)})))"
    )
    return (
        repartition_by_day(bars)
        .groupBy(*DAY_KEY)
        .agg(*alias_exprs(bars=sorted_bars_expr))
    )
