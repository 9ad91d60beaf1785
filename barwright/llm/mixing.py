"""Mix sources by target weight, interleaved so that the proportions hold throughout the output.

Each source's documents are shuffled, concatenated and split into fixed-size blocks. Output slots
are mapped to points of the van der Corput sequence, and each point falls in one source's interval
of the cumulative weights. A source's n-th slot is assigned its n-th block.

The first 2^m points of the sequence form a uniform grid. With intervals measured in blocks, every
source therefore gets exactly its share overall, and its deviation over any range of slots is a
number of blocks that grows only with m. No per-source data is collected to the driver, so there
can be as many sources as documents.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from barwright.functions.expressions import alias_exprs
from barwright.llm.frames import (
    WORD_PATTERN,
    join_decisions,
    row_key,
    with_running_total,
    unique_column_name,
)
from barwright.sizing import salt, get_shuffle_partitions
from barwright.sources.scratch import materialize

BLOCK_SIZE = 1_024
MAX_REPEATS = 3


class MixPlan(NamedTuple):
    """The sampling plan for a data mix.

    `documents` has one row per input row: `row` (a unique row id), `key`, `doc_id`, `source`,
    `size`, and the `source_size` and `target` of its source.

    `schedule` defines the mix and should be read in `slot`, `offset` order. Each row selects
    `length` units from `start` in document `row`, during the zero-based `epoch` of its source.
    A slot holds one block; only a source's last block can be partial. Slot numbers have gaps.
    """

    documents: DataFrame
    schedule: DataFrame
    block_size: int

    def usage(self) -> DataFrame:
        """Return `documents` with the units sampled (`taken`, including repeats) and `slots`."""
        usage_df = self.schedule.groupBy("row").agg(
            *alias_exprs(taken="sum(length)", slots="sort_array(collect_set(slot))")
        )
        joined_df = self.documents.join(usage_df, "row", "left").fillna(0, "taken")
        return joined_df.withColumn("slots", expr("nvl(slots, array())"))

    def whole_documents(self) -> DataFrame:
        """Return a `key` and `position` for each epoch that samples at least half of a document.

        Positions are unique and increase in schedule order.
        """
        epoch_usage_df = self.schedule.groupBy("row", "epoch").agg(
            *alias_exprs(
                taken="sum(length)", position=f"min(slot * {self.block_size} + offset)"
            )
        )
        selected_df = epoch_usage_df.join(self.documents, "row").filter(
            "2 * taken >= size"
        )
        return selected_df.select("key", "position")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` round-robin from `cycle`, in code point order, nulls last."""
    sources_df = materialize(docs.select("source").distinct())
    numbered_df = with_running_total(
        sources_df, "number", lit(1), [isnull("source"), "source"]
    )
    weight = lit([float(value) for value in cycle])[
        (col("number") % len(cycle)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size: Column | None = None,
    total: int | None = None,
    max_repeats: float = MAX_REPEATS,
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
) -> MixPlan:
    """Allocate `total` units (by default, the corpus size) across sources by weight.

    `weights` has `source` and `weight` columns. Sources without a positive weight are not sampled.
    `size` gives the units per document, such as a token count, and defaults to the word count.
    Targets are capped at `max_repeats` times the source size, with the excess redistributed by
    weight. Each source contributes its target, rounded to a whole unit. The mix is deterministic
    for a given input and `seed`.

    A null source is treated as a regular source. Null or empty text has size 0 and is not sampled.
    Duplicate rows and rows with a null id are separate documents, and long documents span
    multiple blocks. Other columns are ignored.
    """
    size = regexp_count("text", lit(WORD_PATTERN)) if size is None else size
    doc_sizes_df = materialize(
        docs.select(
            row_key("text", "source").alias("key"),
            struct(col("source").alias("source")).alias("origin"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    ).withColumn("salt", salt(docs, "row"))
    sources_df = _with_targets(
        _aggregate_weighted_sources(doc_sizes_df, weights), total, max_repeats
    ).withColumn("n_blocks", expr(f"(quota + {block_size - 1}) div {block_size}"))
    sources_df = materialize(
        with_running_total(sources_df, "first_block", col("n_blocks"), ["origin"])
    )

    random_order = xxhash64("key", lit(seed)), "key", "row"
    doc_offsets_df = with_running_total(
        doc_sizes_df, "place", col("size"), random_order, keys=["origin"]
    ).join(
        sources_df.withColumn("salt", explode("salts")).drop("salts"),
        ["origin", "salt"],
    )
    doc_offsets_df = materialize(doc_offsets_df).selectExpr(
        "*", "key.doc_id", "origin.source"
    )
    schedule_df = _split_into_blocks(doc_offsets_df, block_size).join(
        _assign_block_slots(sources_df), "block"
    )
    return MixPlan(
        doc_offsets_df.select(
            "row", "key", "doc_id", "source", "size", "source_size", "target"
        ),
        schedule_df.select(
            "slot", "offset", "row", "doc_id", "source", "epoch", "start", "length"
        ),
        block_size,
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, position_as: str | None = None, **options
) -> DataFrame:
    """Return each row of `docs`, with all its columns, as many times as `plan_mix` samples it.

    Documents are never split: one that crosses the end of its source's quota is included if at
    least half of it is sampled. The `position_as` column holds each copy's start position in the
    schedule; in that order, the target proportions hold throughout. Null and empty texts are
    dropped. A null source is treated as a regular source, and duplicate rows and rows with a null
    id are separate documents.
    """
    key_col = unique_column_name(docs, "key")
    sampled_df = plan_mix(docs, weights, **options).whole_documents()
    sampled_df = (
        sampled_df.toDF(key_col, position_as)
        if position_as
        else sampled_df.select(sampled_df.key.alias(key_col))
    )
    keyed_df = docs.withColumn(key_col, row_key("text", "source")).repartition(key_col)
    return join_decisions(keyed_df.dropDuplicates([key_col]), sampled_df, key_col).drop(
        key_col
    )


def _aggregate_weighted_sources(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights_df = weights.groupBy(
        *alias_exprs(origin="struct(source AS source)")
    ).agg(*alias_exprs(weight="double(sum(weight))"))
    return materialize(
        doc_sizes.groupBy("origin")
        .agg(*alias_exprs(source_size="sum(size)", salts="collect_set(salt)"))
        .join(source_weights_df, "origin", "left")
        .withColumn("weight", expr("greatest(weight, 0)"))
    )


def _with_targets(
    sources: DataFrame, total: int | None, max_repeats: float
) -> DataFrame:
    """Add `target` and integer `quota`, redistributing units until no more sources are capped."""
    cap = col("source_size") * float(max_repeats)
    units_per_weight, n_capped = 0.0, None
    while True:
        is_capped = cap < col("weight") * units_per_weight
        stats = sources.select(
            count_if(is_capped).alias("n_capped"),
            F.sum("source_size").alias("all_units"),
            F.sum(when(is_capped, cap).otherwise(0)).alias("capped_units"),
            F.sum(when(~is_capped, col("weight"))).alias("free_weight"),
        ).first()
        if stats.n_capped == n_capped or not stats.free_weight:
            break
        remaining_units = (
            stats.all_units if total is None else total
        ) - stats.capped_units
        units_per_weight = max(units_per_weight, remaining_units / stats.free_weight)
        n_capped = stats.n_capped
    target = least(col("weight") * units_per_weight, cap)
    return sources.withColumns(
        {"target": target, "quota": least(F.round(target).cast("bigint"), floor(cap))}
    )


def _split_into_blocks(doc_offsets: DataFrame, block_size: int) -> DataFrame:
    """Explode to one row per document, epoch and block, up to each source's quota."""
    block_start = f"number * {block_size}"
    return (
        doc_offsets.filter("size > 0 AND place < quota")
        .selectExpr(
            "*", "explode(sequence(0, (quota - 1 - place) div source_size)) AS epoch"
        )
        .selectExpr("*", "place + epoch * source_size AS first")
        .selectExpr("*", "least(first + size, quota) - 1 AS last")
        .selectExpr(
            "*",
            f"explode(sequence(first div {block_size}, last div {block_size})) AS number",
        )
        .select(
            "*",
            *alias_exprs(
                block="first_block + number",
                offset=f"greatest(first - {block_start}, 0)",
                start=f"greatest({block_start} - first, 0)",
                length=f"least(last + 1, {block_start} + {block_size})"
                f" - greatest(first, {block_start})",
            ),
        )
    )


def _assign_block_slots(sources: DataFrame) -> DataFrame:
    """Assign a `slot` to each `block`. Points beyond the last source's interval are unused."""
    n_blocks = sources.agg(F.sum("n_blocks")).first()[0] or 0
    n_bits = max(n_blocks - 1, 1).bit_length()
    reversed_bits = (
        f"shiftleft(slot >> {bit} & 1, {n_bits - 1 - bit})" for bit in range(n_bits)
    )
    # Explode each interval into the cells it overlaps to turn the range join into an equi-join.
    cell_bits = n_bits // 2
    intervals_df = sources.filter("n_blocks > 0").selectExpr(
        "first_block",
        "first_block + n_blocks AS end_block",
        f"explode(sequence(first_block >> {cell_bits},"
        f" (first_block + n_blocks - 1) >> {cell_bits})) AS cell",
    )
    slots_df = (
        sources.sparkSession.range(0, 2**n_bits, 1, get_shuffle_partitions(sources))
        .selectExpr("id AS slot")
        .selectExpr("slot", f"{' | '.join(reversed_bits)} AS point")
        .selectExpr("*", f"point >> {cell_bits} AS cell")
        .join(intervals_df, "cell")
        .filter("point >= first_block AND point < end_block")
        .select("first_block", "slot")
    )
    ranked_df = with_running_total(
        slots_df, "rank", lit(1), ["slot"], keys=["first_block"]
    )
    return ranked_df.selectExpr("slot", "first_block + rank AS block")
