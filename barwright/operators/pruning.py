"""Build a filter from the small side of a join to push down to the large side's Parquet scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

MAX_LISTED = 2_000


def build_scan_filter(
    keys: DataFrame, listed: str | None = None, max_listed: int = MAX_LISTED
) -> Column:
    """Build a predicate that keeps every row matching `keys`. It does not replace the join.

    Each column is restricted to its min/max range in `keys`. The string column `listed` also gets
    an IN filter, unless it has more than `max_listed` distinct values.
    """
    min_max_exprs = (
        f"array(string(min({name})), string(max({name}))) AS {name}"
        for name in keys.columns
    )
    ranges = keys.selectExpr(*min_max_exprs).first()
    condition = lit(True)
    for name, dtype in keys.dtypes:
        condition &= col(name).between(
            *(lit(bound).cast(dtype) for bound in ranges[name])
        )
    if listed:
        values = [row[0] for row in keys.select(listed).distinct().take(max_listed + 1)]
        if len(values) <= max_listed:
            condition &= col(listed).isin(values)
    return condition
