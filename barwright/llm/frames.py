"""DataFrame helpers that keep partitions balanced under heavy key skew."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    nvl,
    regexp_extract,
    shiftleft,
    spark_partition_id,
    struct,
    xxhash64,
)

from barwright.sources.scratch import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name, appending underscores to `name` until it is unused."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_key(*content_cols: str) -> Column:
    """Build a join key that identifies a document even if its `doc_id` is null or duplicated."""
    # Match the type that a stored key is read back with. A join on mismatched types would shuffle
    # by a cast of the key, and the next step could not reuse that partitioning.
    return struct("doc_id", xxhash64(*content_cols)).cast(
        "struct<doc_id: bigint, digest: bigint>"
    )


def stored_position(df: DataFrame) -> Column:
    """Return a row position that increases in the write order of a Parquet table.

    Spark scans files in order of size, so this uses the task number in the file name. Rows that
    are not read from files fall back to `monotonically_increasing_id`.
    """
    try:
        metadata = df.metadataColumn("_metadata")
    except AnalysisException:
        return monotonically_increasing_id()
    task_id = regexp_extract(metadata.file_name, r"^part-(\d{1,6})", 1).try_cast(
        "bigint"
    )
    return shiftleft(nvl(task_id, lit(0)), 40) + metadata.row_index


def join_decisions(
    df: DataFrame, decisions: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Hash join narrow decisions, one per key, to wide rows, with one shuffle and no sort."""
    return df.join(decisions.hint("shuffle_hash"), key, how)


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows with the same key.

    Null keys form their own group. Rows are range-partitioned evenly, summed in parallel and
    materialized. Only a partition's first key can continue from an earlier partition, so the
    broadcast offsets that complete the sums have at most one row per shuffle partition. `df` is
    evaluated twice, so it should be cheap to compute.
    """

    def sum_preceding(window) -> Column:
        cumulative_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum("_amount").over(cumulative_window) - col("_amount")

    partial_sums = materialize(
        df.repartitionByRange(*keys, *order)
        .withColumns({"_slice": spark_partition_id(), "_amount": amount.cast("bigint")})
        .withColumn(
            output_col,
            sum_preceding(Window.partitionBy("_slice", *keys).orderBy(*order)),
        )
    )
    join_key = struct("_slice", *keys).alias("_place")
    offsets = (
        partial_sums.groupBy("_slice", *keys)
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            join_key,
            sum_preceding(Window.partitionBy(*keys).orderBy("_slice")).alias(
                "_carried"
            ),
        )
        .filter("_carried <> 0")
    )
    return (
        partial_sums.select("*", join_key)
        .join(broadcast(offsets), "_place", "left")
        .withColumn(output_col, col(output_col) + coalesce("_carried", lit(0)))
        .drop("_place", "_slice", "_amount", "_carried")
    )
