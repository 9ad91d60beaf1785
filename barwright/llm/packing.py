"""Pack documents into fixed-capacity training sequences, splitting as few as possible.

Spark builds a histogram of piece lengths, and `bin_patterns` uses it to solve bin packing for the
whole corpus. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.functions.expressions import alias_exprs
from barwright.llm.bin_patterns import BinPattern, plan_bins
from barwright.llm.frames import join_decisions, with_running_total, unique_column_name
from barwright.llm.tokenizing import ID_TYPE, make_encoder_loader
from barwright.sources.scratch import materialize

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "token_ids": pa.binary(),
        "position": pa.int64(),
    }
)
_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "length",
            "first_rank",
            "end_rank",
            "copies",
            "first_sequence",
            "first_offset",
        ),
        pa.int64(),
    )
)
_TOKENS_PER_BATCH = 2**20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    position: Column | None = None,
) -> DataFrame:
    """Split documents with `split_documents` and assign them to sequences with `pack_pieces`."""
    pieces = split_documents(docs, tokenizer_path, capacity, end_id, position)
    return pack_pieces(pieces, capacity, by_position=position is not None)


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    position: Column | None = None,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split the result only if it exceeds `capacity`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset within the document), `length`
    and `token_ids` (little-endian uint32). Only a document's first piece can be under capacity.
    Null or empty text yields one piece containing the end id. Duplicate rows and null ids are
    processed too. Other columns are ignored, but `position` is added to each piece if provided.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    get_encoder = make_encoder_loader(docs.sparkSession, tokenizer_path)
    id_size = ID_TYPE.itemsize

    def iter_pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoded = get_encoder().encode(batch["text"], end_id)
        metadata = (batch[name].to_pylist() for name in ("doc_id", "position"))
        for doc_id, doc_pos, ids in zip(*metadata, encoded, strict=True):
            ends = reversed(range(len(ids) // id_size, 0, -capacity))
            for piece, (start, end) in enumerate(itertools.pairwise([0, *ends])):
                yield doc_id, piece, start, end - start, ids[
                    start * id_size : end * id_size
                ], doc_pos

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = itertools.chain.from_iterable(map(iter_pieces, batches))
        for rows in itertools.batched(
            pieces, _TOKENS_PER_BATCH // max(capacity, 64) + 1
        ):
            yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)

    texts = docs.select(
        *alias_exprs(doc_id="bigint(doc_id)", text="string(text)"),
        lit(position).cast("bigint").alias("position"),
    )
    pieces = texts.mapInArrow(split_batches, from_arrow_schema(_PIECE_SCHEMA))
    return pieces.drop("position") if position is None else pieces


def pack_pieces(
    pieces: DataFrame, capacity: int, by_position: bool = False
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `doc_id` and a `length` of 1 to `capacity`.

    Null or out-of-range lengths raise ValueError. Offsets are contiguous from 0; sequence ids have
    gaps. Pieces of equal length are assigned in `doc_id` order, nulls first, and each duplicate
    row gets its own slot. Other columns are preserved unless an output column replaces them.

    With `by_position`, pieces are ordered by `position` instead of `doc_id`, and each sequence gets
    its first piece's position as `sequence_position`. Sorting by that column and `sequence_id`
    makes the sequences follow the document order, such as a data mixing schedule.

    Only the length histogram is collected, and the broadcast plan is also bounded by `capacity`.
    Each full-length piece forms its own sequence and is never shuffled.
    """
    row_id_col = unique_column_name(pieces, "row")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(materialized.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    counts.pop(capacity, None)
    patterns = plan_bins(counts, capacity)
    slots = pieces.sparkSession.createDataFrame(
        pa.Table.from_pylist([*_generate_slots(patterns)], _SLOT_SCHEMA)
    )

    short_pieces = materialized.where(col("length") < capacity)
    order_col = "position" if by_position else "doc_id"
    lengths = short_pieces.select("length", order_col, row_id_col)
    assignments = (
        with_running_total(
            lengths, "rank", lit(1), [order_col, row_id_col], keys=["length"]
        )
        .join(broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .select(
            row_id_col,
            order_col,
            *alias_exprs(
                sequence_id="first_sequence + (rank - first_rank) div copies",
                offset="first_offset + (rank - first_rank) % copies * length",
            ),
        )
    )
    n_planned_sequences = sum(pattern.repeats for pattern in patterns)
    full_pieces = materialized.where(col("length") == capacity).withColumns(
        {
            "sequence_id": col(row_id_col) + n_planned_sequences,
            "offset": lit(0).cast("bigint"),
        }
    )
    if by_position:
        first_position = expr(
            "first(position) OVER (PARTITION BY sequence_id ORDER BY offset)"
        )
        assignments = assignments.withColumn("sequence_position", first_position)
        short_pieces = short_pieces.drop("sequence_position")
        full_pieces = full_pieces.withColumn("sequence_position", col("position"))
    return (
        join_decisions(short_pieces, assignments.drop(order_col), row_id_col)
        .drop(row_id_col)
        .unionByName(full_pieces.drop(row_id_col))
    )


def _generate_slots(patterns: list[BinPattern]) -> Iterator[dict]:
    """Yield the piece rank range, first sequence and first offset for each run of each pattern."""
    next_rank: Counter[int] = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            yield {
                "length": length,
                "first_rank": next_rank[length],
                "end_rank": next_rank[length] + copies * pattern.repeats,
                "copies": copies,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            next_rank[length] += copies * pattern.repeats
            offset += copies * length
        sequence_id += pattern.repeats


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `offsets`.

    `doc_ids` has one entry per piece, including null and duplicate ids. Other columns are
    dropped, except for `sequence_position`.
    """
    keys = [
        name for name in ("sequence_id", "sequence_position") if name in packed.columns
    ]
    agg_exprs = alias_exprs(
        pieces="array_sort(collect_list(struct(offset, doc_id, token_ids)))"
    )
    return (
        packed.groupBy(*keys)
        .agg(*agg_exprs)
        .select(
            *keys,
            *alias_exprs(
                doc_ids="pieces.doc_id",
                offsets="pieces.offset",
                token_ids="aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids))",
            ),
        )
    )
