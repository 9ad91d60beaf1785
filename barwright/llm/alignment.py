"""Align two tokenizations of a corpus to transfer labels, logits or embeddings between them.

Each text is encoded once, and `merge_path` partitions the merge of its token end offsets into
pieces of bounded size. Each piece is materialized as its own row, so downstream steps can process
pieces in any order on any executor. Only texts with multiple pieces need to be reassembled.
"""

import functools
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from barwright.functions.expressions import alias_exprs
from barwright.llm import ragged
from barwright.llm.merge_path import Overlaps, Tokenization, numeral_table, split_path
from barwright.llm.tasks import cache_per_worker
from barwright.llm.tokenizer_pair import TokenizerPair, Vocabularies
from barwright.sources.scratch import materialize

PIECE_STEPS = 2**15
BROADCAST_PAIRS = 2**20

_BYTES_PER_SLICE = 2**18
_BYTES_PER_BATCH = 2**22
_LINKS_PER_AGGREGATION = 2**22

_POSITION_COLUMNS = (
    "row",
    "doc_id",
    "piece",
    "n_pieces",
    "a_first",
    "b_first",
    "a_start",
    "b_start",
)
_PIECE_SCHEMA = pa.schema(
    dict.fromkeys(_POSITION_COLUMNS, pa.int64())
    | dict.fromkeys(("a", "b"), pa.binary())
)
_FRAGMENT_COLUMNS = ("head", "body", "a_open", "b_open")
_PAIR_KEY_EXPR = "shiftleft(bigint(a_id), 32) | b_id"

# When a piece closes a group, prepend the ids carried over from earlier pieces to its first ids.
_CONCAT_FRAGMENTS_EXPR = """aggregate(
    pieces,
    struct(cast(array() AS array<string>) AS closed, '' AS a, '' AS b),
    (open, piece) -> if(
        piece.head = '',
        struct(open.closed AS closed, open.a || piece.a_open AS a, open.b || piece.b_open AS b),
        struct(
            array_append(open.closed, open.a || piece.head || open.b || piece.body) AS closed,
            piece.a_open AS a,
            piece.b_open AS b)),
    open -> array_join(open.closed, ''))"""

_MergedBatches = Iterator[tuple[pa.RecordBatch, Overlaps]]


class _TokenByteTables(NamedTuple):
    """Byte length of each token id in A and B, the only state needed to split and merge."""

    a_widths: np.ndarray
    b_widths: np.ndarray

    @property
    def n_ids(self) -> int:
        return max(map(len, self))

    def cut(
        self, a_ids: np.ndarray, b_ids: np.ndarray, max_steps: int
    ) -> Iterator[tuple]:
        """Yield a text's pieces (columns `piece` onward), or one empty piece if it has no ids."""
        a_offsets = ragged.sizes_to_offsets(self.a_widths.take(a_ids))
        b_offsets = ragged.sizes_to_offsets(self.b_widths.take(b_ids))
        split_points = split_path(a_offsets[1:], b_offsets[1:], max_steps)
        dtype = np.min_scalar_type(self.n_ids)
        a_ids = np.append(a_ids, 0).astype(dtype)
        b_ids = np.append(b_ids, 0).astype(dtype)
        for piece_index, ((a, b), (a_end, b_end)) in enumerate(
            itertools.pairwise(split_points)
        ):
            id_bytes = a_ids[a : a_end + 1].tobytes(), b_ids[b : b_end + 1].tobytes()
            yield piece_index, len(split_points) - 1, a, b, a_offsets[a], b_offsets[
                b
            ], *id_bytes

    def merge(self, batches: Iterator[pa.RecordBatch]) -> _MergedBatches:
        """Yield stored pieces and their overlaps in slices small enough to fit in the CPU cache."""
        for batch in batches:
            for rows in ragged.slice_by_size(
                pc.binary_length(batch["a"]).to_numpy(), _BYTES_PER_SLICE
            ):
                a_tokens = self._side(batch[rows], "a", self.a_widths)
                b_tokens = self._side(batch[rows], "b", self.b_widths)
                yield batch[rows], Overlaps(a_tokens, b_tokens)

    def _side(
        self, pieces: pa.RecordBatch, side: str, widths: np.ndarray
    ) -> Tokenization:
        ids, offsets = ragged.flatten(pieces[side], np.min_scalar_type(self.n_ids))
        return Tokenization(ids, offsets, pieces[f"{side}_start"].to_numpy(), widths)


class Alignment:
    """Token alignment of `docs` between a byte-level tokenizer A and a SentencePiece BPE model B.

    Both encode the text with a leading space and no special tokens. A link is an (A, B) token pair
    whose byte ranges overlap. A group is the span between two consecutive shared token boundaries.

    A text has no tokens if it is null or empty, or if it does not round-trip byte for byte through
    both tokenizers. Long texts are aligned in full, in pieces of at most `piece_steps` token ends.
    Duplicate rows and rows with a null id are treated as separate documents, identified by the
    surrogate key `row`. Other columns are ignored. Executors do not need the tokenizer files.
    """

    def __init__(
        self, docs: DataFrame, a_path: str, b_path: str, piece_steps: int = PIECE_STEPS
    ):
        if piece_steps < 1:
            raise ValueError("piece_steps must be at least 1")
        self._spark = docs.sparkSession
        vocabularies = Vocabularies.read(a_path, b_path)
        self._format = byte_tables = _TokenByteTables(*vocabularies.widths())
        get_tokenizers = cache_per_worker(
            self._spark, TokenizerPair, tuple(vocabularies)
        )

        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces = (
                (row_id, doc_id, *piece)
                for batch in batches
                for row_id, doc_id, token_ids in zip(
                    batch["row"].to_pylist(),
                    batch["doc_id"].to_pylist(),
                    get_tokenizers().encode(batch["text"]),
                    strict=True,
                )
                for piece in byte_tables.cut(*token_ids, piece_steps)
            )
            for rows in _batch_by_size(
                pieces, lambda piece: len(piece[-1]), _BYTES_PER_BATCH
            ):
                yield pa.record_batch(list(zip(*rows, strict=True)), _PIECE_SCHEMA)

        texts_df = docs.select(
            *alias_exprs(doc_id="bigint(doc_id)", text="string(text)")
        )
        texts_df = texts_df.withColumn("row", monotonically_increasing_id())
        self._pieces = materialize(
            texts_df.mapInArrow(split_texts, from_arrow_schema(_PIECE_SCHEMA)), "zstd"
        )

    def links(self) -> DataFrame:
        """Return each link's `row`, `doc_id`, token ids, 0-based positions and `closes_group`."""

        def emit_links(merged: _MergedBatches) -> Iterator[pa.RecordBatch]:
            for pieces, links in merged:
                piece_indices, (a_ids, b_ids) = links.pieces(), links.ids()
                a_shift = pieces["a_first"].to_numpy() - links.a.own_bounds()[:-1]
                b_shift = pieces["b_first"].to_numpy() - links.b.own_bounds()[:-1]
                yield _append_columns(
                    pieces.select(["row", "doc_id"]).take(piece_indices),
                    a_id=a_ids.astype(np.int32),
                    b_id=b_ids.astype(np.int32),
                    a_place=links.a_done + a_shift[piece_indices],
                    b_place=links.b_done + b_shift[piece_indices],
                    closes_group=links.closes_group,
                )

        columns = (
            "a_id int, b_id int, a_place bigint, b_place bigint, closes_group boolean"
        )
        return self._map(
            self._pieces, emit_links, f"row bigint, doc_id bigint, {columns}"
        )

    def groups(self) -> DataFrame:
        """Return each document's `row`, `doc_id`, `n_a`, `n_b`, `n_groups` and serialized `groups`.

        In `1,2|7;3|8,9`, A ids 1 and 2 cover the same bytes as B id 7, and so on.
        """
        get_numerals = cache_per_worker(self._spark, numeral_table, self._format.n_ids)
        count_cols = ("n_a", "n_b", "n_groups")

        def serialize_groups(merged: _MergedBatches) -> Iterator[pa.RecordBatch]:
            for pieces, links in merged:
                parts = (
                    part.cast(pa.string(), safe=False)
                    for part in links.fragments(get_numerals())
                )
                yield _append_columns(
                    pieces.select(["row", "doc_id", "piece"]),
                    n_a=np.diff(links.a.own_bounds()),
                    n_b=np.diff(links.b.own_bounds()),
                    n_groups=ragged.segment_sums(links.closes_group, links.bounds),
                    **dict(zip(_FRAGMENT_COLUMNS, parts, strict=True)),
                )

        def build_fragments(condition: str) -> DataFrame:
            int_fields = (
                f"{name} bigint" for name in ("row", "doc_id", "piece", *count_cols)
            )
            columns = ", ".join(
                [*int_fields, *(f"{name} string" for name in _FRAGMENT_COLUMNS)]
            )
            return self._map(self._pieces.where(condition), serialize_groups, columns)

        def select_output(df: DataFrame, text_col: str) -> DataFrame:
            groups_expr = (
                f"string(substr(binary({text_col}), 1, octet_length({text_col}) - 1))"
            )
            return df.select(
                "row", "doc_id", *count_cols, *alias_exprs(groups=groups_expr)
            )

        sorted_pieces = (
            f"sort_array(collect_list(struct(piece, {', '.join(_FRAGMENT_COLUMNS)})))"
        )
        multi_piece_df = (
            build_fragments("n_pieces > 1")
            .repartition("row")
            .groupBy("row", "doc_id")
            .agg(
                *alias_exprs(
                    **{name: f"sum({name})" for name in count_cols},
                    pieces=sorted_pieces,
                )
            )
            .withColumn("stitched", expr(_CONCAT_FRAGMENTS_EXPR))
        )
        single_piece_df = build_fragments("n_pieces = 1").withColumn(
            "joined", concat("head", "body")
        )
        return select_output(single_piece_df, "joined").union(
            select_output(multi_piece_df, "stitched")
        )

    @functools.cached_property
    def pair_counts(self) -> DataFrame:
        """Materialized corpus-wide link count (`n_links`) for each linked (`a_id`, `b_id`) pair.

        `is_best` flags the most frequent pair for each B id, including ties. These pairs map B's
        vocabulary to A's.
        """

        def count_pairs(merged: _MergedBatches) -> Iterator[pa.RecordBatch]:
            keys = (_pair_keys(links) for _, links in merged)
            for batch in _batch_by_size(keys, len, _LINKS_PER_AGGREGATION):
                yield pa.record_batch(
                    list(np.unique_counts(np.concatenate(batch))), ["pair", "n"]
                )

        by_pair = self._map(self._pieces, count_pairs, "pair bigint, n bigint").groupBy(
            "pair"
        )
        return materialize(
            by_pair.agg(*alias_exprs(n_links="sum(n)"))
            .select(
                *alias_exprs(a_id="int(pair >> 32)", b_id=f"int(pair % {2**32})"),
                "n_links",
            )
            .select(
                "*",
                *alias_exprs(is_best="n_links = max(n_links) OVER (PARTITION BY b_id)"),
            )
        )

    def agreement(self, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
        """Score each document's links against the corpus-wide pair counts.

        Returns `row`, `doc_id`, `n_links`, `n_best` (the number of links whose pair `is_best`) and
        `count_sum` (the sum of the pair counts over all of the document's links).

        Up to `broadcast_pairs` of the most frequent pairs are broadcast for a map-side lookup. The
        remaining links are joined to the counts; their pairs are rare, so the join has no hot keys.
        """
        get_pair_index = cache_per_worker(
            self._spark, _build_pair_index, self._frequent_pairs(broadcast_pairs)
        )

        def score_links(merged: _MergedBatches) -> Iterator[pa.RecordBatch]:
            index, n_links, is_best = get_pair_index()
            for pieces, links in merged:
                keys = _pair_keys(links)
                positions = index.get_indexer(keys)
                misses = np.flatnonzero(positions < 0)
                yield _append_columns(
                    pieces.select(["row", "doc_id"]),
                    n_links=np.diff(links.bounds),
                    n_best=ragged.segment_sums(is_best.take(positions), links.bounds),
                    count_sum=ragged.segment_sums(
                        n_links.take(positions), links.bounds
                    ),
                    rare=pa.ListArray.from_arrays(
                        misses.searchsorted(links.bounds), keys[misses]
                    ),
                )

        sum_cols = ("n_links", "n_best", "count_sum")
        columns = "".join(f"{name} bigint, " for name in ("row", "doc_id", *sum_cols))
        partial_df = materialize(
            self._map(self._pieces, score_links, f"{columns}rare array<bigint>")
        )
        rare_scores_df = (
            partial_df.selectExpr("row", "doc_id", "explode(rare) AS pair")
            .join(
                self.pair_counts.select(
                    *alias_exprs(pair=_PAIR_KEY_EXPR), "n_links", "is_best"
                ),
                "pair",
            )
            .selectExpr("row", "doc_id", "0L", "bigint(is_best)", "n_links")
        )
        by_doc = partial_df.drop("rare").union(rare_scores_df).groupBy("row", "doc_id")
        return by_doc.agg(*alias_exprs(**{name: f"sum({name})" for name in sum_cols}))

    def _frequent_pairs(self, limit: int) -> pa.Table:
        """Collect the most frequent pairs to the driver.

        The count threshold is the smallest power of two that selects at most `limit` pairs.
        """
        pairs_df = self.pair_counts.select(
            "*", *alias_exprs(pair=_PAIR_KEY_EXPR, digits="length(bin(n_links))")
        )
        cutoff_bits = 0
        for n_bits, n_pairs in sorted(
            pairs_df.groupBy("digits").count().collect(), reverse=True
        ):
            if (limit := limit - n_pairs) < 0:
                cutoff_bits = n_bits
                break
        frequent_df = pairs_df.where(pairs_df.digits > cutoff_bits)
        return frequent_df.select("pair", "n_links", "is_best").toArrow()

    def _map(
        self,
        pieces_df: DataFrame,
        func: Callable[[_MergedBatches], Iterator[pa.RecordBatch]],
        columns: str,
    ) -> DataFrame:
        byte_tables = self._format
        return pieces_df.mapInArrow(
            lambda batches: func(byte_tables.merge(batches)), columns
        )


def _pair_keys(links: Overlaps) -> np.ndarray:
    a_ids, b_ids = links.ids()
    return a_ids.astype(np.int64) << 32 | b_ids


def _build_pair_index(pairs: pa.Table) -> tuple[pd.Index, np.ndarray, np.ndarray]:
    """Build a hash index of pair keys with the matching `n_links` and `is_best` arrays.

    Both arrays end with a zero sentinel, so a lookup miss (position -1) returns zero.
    """
    index = pd.Index(pairs["pair"].to_numpy())
    return index, np.append(pairs["n_links"], 0), np.append(pairs["is_best"], False)


def _append_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    return pa.record_batch(
        dict(zip(batch.column_names, batch.columns, strict=True)) | columns
    )


def _batch_by_size[Item](
    items: Iterator[Item], size_of: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_of(item)) >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
