"""An inverted index from trigrams to documents, built and queried using only SQL functions.

Posting lists are stored as bitmaps: one row per `trigram` and `block` of 64 document ids, whose
`bits` mark the documents containing the trigram. This keeps frequent trigrams from becoming hot
keys and lets lists be intersected with a bitwise AND. Rows with the same id share a bit, and null
ids are treated as -1. This can cause false positives but never false negatives.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from barwright.functions.expressions import alias_exprs
from barwright.llm.trigram_query import AllOf, Query, trigrams_in

BLOCK_EXPR = "shiftright(coalesce(bigint(doc_id), -1), 6)"
BIT_EXPR = "int(coalesce(bigint(doc_id), -1) & 63)"

# Texts are first split into overlapping windows to bound the size of the trigram position arrays.
_WINDOW_BYTES = 4_096


def build_index(docs: DataFrame, only: Collection[str] | None = None) -> DataFrame:
    """Build postings for the byte trigrams of the lowercased texts, limited to `only` if given.

    A full index is worth persisting if the rules to be queried are not known in advance.
    """
    window_starts = f"sequence(1, greatest(length(bytes), 1), {_WINDOW_BYTES})"
    trigrams = (
        docs.select(
            *alias_exprs(block=BLOCK_EXPR, bit=BIT_EXPR, bytes="binary(lower(text))")
        )
        .selectExpr(
            "block",
            "bit",
            f"explode(transform({window_starts}, n -> substr(bytes, n, {_WINDOW_BYTES + 2}))) AS bytes",
        )
        .filter("length(bytes) >= 3")
        .selectExpr("*", "explode(sequence(1, length(bytes) - 2)) AS place")
        .selectExpr("block", "bit", "string(substr(bytes, place, 3)) AS trigram")
    )
    if only is not None:
        trigrams = trigrams.filter(col("trigram").isin(sorted(only)))
    else:
        trigrams = trigrams.filter("is_valid_utf8(trigram)")
    return trigrams.groupBy("trigram", "block").agg(
        *alias_exprs(bits="bit_or(shiftleft(1L, bit))")
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each `block` with its `candidates`: one bitmap of candidate documents per query.

    Blocks without candidates are omitted. Every query must contain at least one trigram.
    """
    trigrams = sorted(set().union(*map(trigrams_in, queries)))
    column_by_trigram = {trigram: f"postings_{n}" for n, trigram in enumerate(trigrams)}

    def build_bitmap_expr(query: Query) -> str:
        if isinstance(query, str):
            return column_by_trigram[query]
        operator = " & " if isinstance(query, AllOf) else " | "
        return f"({operator.join(sorted(map(build_bitmap_expr, query.parts)))})"

    postings = map_from_entries(collect_list(struct("trigram", "bits"))).alias(
        "postings"
    )
    bitmap_columns = {
        name: coalesce(try_element_at("postings", lit(trigram)), lit(0))
        for trigram, name in column_by_trigram.items()
    }
    return (
        index.filter(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(postings)
        .withColumns(bitmap_columns)
        .selectExpr(
            "block",
            f"array({', '.join(map(build_bitmap_expr, queries))}) AS candidates",
        )
        .filter("exists(candidates, bits -> bits <> 0)")
    )
