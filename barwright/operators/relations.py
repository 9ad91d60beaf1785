"""Price ratios, return correlations and correlation groups across roots."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.functions import contracts
from barwright.functions.expressions import alias_exprs, alias_exprs_once
from barwright.functions.prices import log_ratio
from barwright.functions.times import SECONDS_PER_DAY, epoch_seconds
from barwright.operators.components import connected_components
from barwright.sources.scratch import materialize

_DELIVERY_MONTH = contracts.delivery_month("contract")

# Time bucket size for the as-of join. Each bar is compared with at most this many base bars.
_CELL_SECONDS = 30

_PAIR_SCHEMA = pa.schema(
    {
        "root_a": pa.string(),
        "root_b": pa.string(),
        "n_days": pa.int64(),
        "correlation": pa.float64(),
        "beta": pa.float64(),
    }
)


def ratio_to_base(
    bars: DataFrame, base_root: str = "ES", max_age: int = 300
) -> DataFrame:
    """Compute the ratio of each non-base bar's close to the base root's latest close at that time.

    The base bar may be at most `max_age` seconds old; timestamp ties go to the earliest expiry.
    The as-of join is implemented as an equi-join on short time buckets.
    """
    # Together the two join sides need every bar. Keeping their filters here lets them share a scan.
    keyed_bars = bars.select(
        "*", alias_exprs_once(second=epoch_seconds("bar_time"), own_root="root")
    )
    is_base = col("own_root") == base_root
    base_bars = _build_validity_intervals(
        keyed_bars.where(is_base), max_age
    ).selectExpr(
        "contract AS base_contract",
        "bar_time AS base_time",
        "close_price AS base_close",
        "since",
        "until",
        f"explode(sequence(since div {_CELL_SECONDS}, until div {_CELL_SECONDS})) AS cell",
    )
    join_condition = expr(
        f"second div {_CELL_SECONDS} = cell AND second BETWEEN since AND until"
    )
    return (
        keyed_bars.where(~is_base)
        .join(base_bars, join_condition, "left")
        .select(
            "contract",
            "bar_time",
            "base_contract",
            "base_time",
            "base_close",
            *alias_exprs(ratio="double(close_price) / double(base_close)"),
        )
    )


def _build_validity_intervals(bars: DataFrame, max_age: int) -> DataFrame:
    """Add the epoch seconds [`since`, `until`] in which each bar is the latest, split at midnight."""
    days = f"sequence(second div {SECONDS_PER_DAY}, (second + {max_age}) div {SECONDS_PER_DAY})"
    next_start = (
        f"lead(second) OVER (PARTITION BY day ORDER BY second, {_DELIVERY_MONTH} DESC)"
    )
    interval_bounds = alias_exprs(
        since=f"greatest(second, day * {SECONDS_PER_DAY})",
        until=f"least({next_start} - 1, second + {max_age}, (day + 1) * {SECONDS_PER_DAY} - 1)",
    )
    bars_by_day = bars.select("*", *alias_exprs(day=f"explode({days})"))
    return bars_by_day.select("*", *interval_bounds).where("since <= until")


def build_return_series(daily_bars: DataFrame) -> DataFrame:
    """Build one row per root with date-ordered `days` (since the Unix epoch) and `returns` arrays.

    A root's daily log return comes from its earliest-expiring contract that has one, so no
    return spans two contracts. Contract years cover one century, which bounds the array size.
    """
    prev_close = (
        "lag(close_price) OVER (PARTITION BY root, contract ORDER BY trade_date)"
    )
    return (
        daily_bars.select("*", *alias_exprs(root=contracts.extract_root("contract")))
        .repartition("root")
        .select("*", *alias_exprs(value=log_ratio("close_price", prev_close)))
        .where("value IS NOT NULL")
        .groupBy("root", *alias_exprs(day="unix_date(trade_date)"))
        .agg(*alias_exprs(value=f"min_by(value, {_DELIVERY_MONTH})"))
        .groupBy("root")
        .agg(*alias_exprs(series="sort_array(collect_list(struct(day, value)))"))
        .selectExpr("root", "series.day AS days", "series.value AS returns")
    )


def root_correlations(
    daily_bars: DataFrame, min_days: int = 20, min_correlation: float | None = None
) -> DataFrame:
    """Compute daily return correlation and hedge ratio for roots sharing at least `min_days` days.

    The result is a matrix over at most 18,278 roots, computed in tiles keyed by first letter.
    Each root's series is replicated to 26 tiles, which avoids materializing a row per pair and
    day. If `min_correlation` is set, each tile emits only the pairs that meet it.
    """

    def correlate_tile(key: tuple, tile: pa.Table) -> pa.Table:
        pairs = _correlate_tile(tile, key[0].as_py(), key[1].as_py(), min_days)
        if min_correlation is None:
            return pairs
        return pairs.filter(pc.greater_equal(pairs["correlation"], min_correlation))

    letters = ", ".join(f"'{letter}'" for letter in string.ascii_uppercase)
    tiles = (
        build_return_series(daily_bars)
        .where(f"size(days) >= {min_days}")
        .select("*", *alias_exprs(letter=f"explode(array({letters}))"))
        .select(
            "root",
            "days",
            "returns",
            *alias_exprs(
                letter_a="least(left(root, 1), letter)",
                letter_b="greatest(left(root, 1), letter)",
            ),
        )
    )
    by_tile = tiles.groupBy("letter_a", "letter_b")
    return by_tile.applyInArrow(correlate_tile, from_arrow_schema(_PAIR_SCHEMA))


def _correlate_tile(
    tile: pa.Table, letter_a: str, letter_b: str, min_days: int
) -> pa.Table:
    """Compute correlation and beta for the root pairs starting with `letter_a` and `letter_b`."""
    tile = tile.sort_by("root").combine_chunks()
    roots = np.array(tile["root"].to_pylist())
    days = tile["days"].chunk(0)
    returns = tile["returns"].chunk(0)
    unique_days, day_indices = np.unique(days.flatten(), return_inverse=True)
    matrix = np.full((len(roots), len(unique_days)), np.nan)
    matrix[days.value_parent_indices(), day_indices] = returns.flatten()

    pair_tables = [_PAIR_SCHEMA.empty_table()]
    for row_a in np.flatnonzero(np.char.startswith(roots, letter_a)):
        rows_b = np.flatnonzero(
            np.char.startswith(roots, letter_b) & (roots > roots[row_a])
        )
        overlap_mask = ~np.isnan(matrix[rows_b] + matrix[row_a])
        has_min_days = overlap_mask.sum(axis=1) >= min_days
        rows_b = rows_b[has_min_days]
        overlap_mask = overlap_mask[has_min_days]
        a = _center_returns(matrix[row_a], overlap_mask)
        b = _center_returns(matrix[rows_b], overlap_mask)
        sum_aa = (a * a).sum(axis=1)
        sum_bb = (b * b).sum(axis=1)
        sum_ab = (a * b).sum(axis=1)
        zero_variance = (sum_aa == 0) | (sum_bb == 0)
        sum_aa[zero_variance] = sum_bb[zero_variance] = 1
        columns = [
            np.repeat(roots[row_a], len(rows_b)),
            roots[rows_b],
            overlap_mask.sum(axis=1),
            pa.array(
                np.clip(sum_ab / np.sqrt(sum_aa * sum_bb), -1, 1), mask=zero_variance
            ),
            pa.array(sum_ab / sum_aa, mask=zero_variance),
        ]
        pair_tables.append(pa.table(columns, schema=_PAIR_SCHEMA))
    return pa.concat_tables(pair_tables)


def _center_returns(returns: np.ndarray, overlap_mask: np.ndarray) -> np.ndarray:
    """Mean-center the returns over the days in each row of `overlap_mask`, with zeros elsewhere.

    Subtracting the maximum first ensures that a constant series centers to exactly zero.
    """
    masked_returns = np.where(overlap_mask, returns, np.nan)
    shifted = masked_returns - np.nanmax(masked_returns, axis=1, keepdims=True)
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))


def correlated_groups(daily_bars: DataFrame, min_correlation: float = 0.5) -> DataFrame:
    """Group roots into connected components, with an edge per pair that meets `min_correlation`."""
    daily_bars = materialize(daily_bars.select("contract", "trade_date", "close_price"))
    symmetric_edges_expr = (
        "stack(2, root_a, root_b, root_b, root_a) AS (node, neighbour)"
    )
    edges = materialize(
        root_correlations(daily_bars, min_correlation=min_correlation).selectExpr(
            symmetric_edges_expr
        )
    )
    members = (
        daily_bars.select(*alias_exprs(node=contracts.extract_root("contract")))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(edges.groupBy("node").count(), "node", "left")
        .select(
            *alias_exprs(
                root="node", group_root="nvl(component, node)", n_links="nvl(count, 0)"
            )
        )
    )
    group_size = "count(*) OVER (PARTITION BY group_root)"
    return members.select(
        "root", "group_root", *alias_exprs(group_size=group_size), "n_links"
    )
