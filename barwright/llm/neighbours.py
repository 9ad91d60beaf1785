"""Approximate nearest neighbours by inner product, over inverted lists of rotated vectors.

Vectors are shuffled once, sorted by cell and materialized. Queries are broadcast in bounded
batches, and `dimension_scan` searches each cell for the queries that probe it. A query first
probes its nearest lists to get a score threshold, then every cell whose upper bound meets that
threshold. Only the resulting neighbours are shuffled again.
"""

import bisect
import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64

from barwright.functions.expressions import alias_exprs
from barwright.llm import ragged
from barwright.llm.dimension_scan import TopKSearch, VectorBlocks
from barwright.llm.frames import with_running_total
from barwright.llm.inverted_lists import CellBounds, Quantizer, cells_to_list_ids
from barwright.sizing import estimate_task_count
from barwright.sources.scratch import Scratch, materialize

# Default size limits, in vector components, for the training sample and for a query batch.
SAMPLE_VALUES = 2**24
QUERY_BATCH_VALUES = 2**21

TARGET_RECALL = 0.97
Z_SCORE = 2.6
TRIAL_QUERIES = 128

_SAMPLE_ROWS_PER_LIST = 64
_MIN_SAMPLE_ROWS_PER_LIST = 4
_INITIAL_PROBE_LISTS = 8
_SIMILARITY_GRID = np.linspace(0, 1, 201)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


class VectorIndex:
    """An inverted file (IVF) index over the valid rows of a `vec_id`, `embedding` table.

    A row is excluded if its id is null, or its vector is null, zero or contains a null or
    non-finite component. The inner product is undefined for vectors of different dimensions, so
    each dimension is indexed separately. Duplicate rows are separate candidates. Other columns are
    ignored.

    The number of lists is about the square root of the row count. Only centroid fitting uses a
    sample, of at most `sample_rows` vectors selected by id hash. Each file holds about
    `segment_rows` vectors, so a skewed list is spread across many tasks.
    """

    def __init__(
        self,
        vectors: DataFrame,
        sample_rows: int | None = None,
        segment_rows: int | None = None,
        seed: int = 0,
    ):
        valid_df = _filter_valid_vectors(vectors)
        self._by_length = {
            length: _InvertedLists(
                valid_df, length, n_rows, sample_rows, segment_rows, seed
            )
            for length, n_rows in valid_df.groupBy(F.size("vector")).count().collect()
        }

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = TARGET_RECALL,
        z_score: float = Z_SCORE,
        wave_rows: int | None = None,
    ) -> DataFrame:
        """Find the approximate `k` nearest neighbours of each valid query, excluding its own id.

        Returns `query_id`, `rank` (from 1), `vec_id` and `score`, the double-precision inner
        product of the original vectors. Ties are broken by lowest id. A query gets fewer than `k`
        rows only if no more exist. Queries are deduplicated by id, keeping the minimum vector.

        Queries are broadcast in batches of at most `wave_rows`. `TRIAL_QUERIES` per batch are also
        searched against all rows, and the cell bounds are tightened only as far as those queries
        still meet `target_recall`. A `target_recall` of 1 keeps the bounds exact, and an infinite
        `z_score` disables early pruning of candidates.
        """
        valid_df = (
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(*alias_exprs(vector="min(vector)"))
        )
        result_dfs = [
            _rank_top_k(
                queries.sparkSession.createDataFrame([], _RESULT_SCHEMA).limit(0), k
            )
        ]
        with Scratch(queries.sparkSession) as scratch:
            distinct_df = scratch.keep(valid_df)
            for length, index in self._by_length.items():
                same_dim_df, id_hash = distinct_df.where(
                    F.size("vector") == length
                ), xxhash64("vec_id")
                numbered_df = with_running_total(
                    same_dim_df, "number", lit(1), [id_hash, "vec_id"]
                )
                batch_cols = alias_exprs(
                    wave=f"number div {wave_rows or QUERY_BATCH_VALUES // length + 1}"
                )
                for _, batch_df in scratch.keep_by(
                    numbered_df.select("*", *batch_cols), "wave"
                ):
                    table = batch_df.toArrow().sort_by("number")
                    result_dfs.append(index.search(table, k, target_recall, z_score))
        return reduce(DataFrame.union, result_dfs)

    def recall(self, queries: DataFrame, results: DataFrame, k: int) -> float:
        """Compute recall@k of `results` against an exact search."""
        exact_df = self.search(queries, k, target_recall=1, z_score=math.inf)
        hits_df = results.selectExpr("query_id", "vec_id", "1 AS hit").distinct()
        recall_df = exact_df.join(hits_df, ["query_id", "vec_id"], "left").selectExpr(
            "avg(nvl(hit, 0)) AS r"
        )
        return recall_df.fillna(1.0).first()[0]


class _QueryBatch:
    """Randomly ordered queries, with three strategies for selecting those that probe a cell."""

    def __init__(
        self, queries: pa.Table, quantizer: Quantizer, cell_bounds: CellBounds
    ):
        self.quantizer = quantizer
        self._cells = cell_bounds
        vectors = _to_matrix(queries["vector"])
        self._rotated = quantizer.rotate(vectors)
        self.queries = VectorBlocks(
            queries["vec_id"].to_numpy(), vectors, self._rotated
        )
        n_probes = min(
            _INITIAL_PROBE_LISTS, len(quantizer.centroids) // _INITIAL_PROBE_LISTS + 1
        )
        self._first_lists = quantizer.nearest_lists(self._rotated, n_probes)
        self.to_beat = np.full(len(queries), -np.inf)
        self.kinship = 1.0

    def on_trial(self, _cell: np.int64) -> np.ndarray:
        return np.arange(min(len(self.to_beat), TRIAL_QUERIES))

    def near_to(self, cell: np.int64) -> np.ndarray:
        return np.flatnonzero(self._is_near(slice(None), cell))

    def in_reach_of(self, cell: np.int64) -> np.ndarray:
        already_probed = self._is_near(slice(None), cell)
        return np.flatnonzero(
            self._reaches(slice(None), cell, self.kinship) & ~already_probed
        )

    def rows_of(self, query_ids: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(query_ids, pa.array(self.queries.ids)).to_numpy()

    def tighten(self, neighbours: pa.Table, target_recall: float) -> None:
        """Set `kinship` to the lowest residual similarity bound that meets `target_recall`."""
        rows = self.rows_of(neighbours["query_id"])
        cells = neighbours["cell"].to_numpy()

        def meets_target_recall(max_similarity: float) -> bool:
            is_probed = self._is_near(rows, cells) | self._reaches(
                rows, cells, max_similarity
            )
            return is_probed.sum() >= target_recall * len(rows)

        self.kinship = _SIMILARITY_GRID[
            bisect.bisect_left(_SIMILARITY_GRID[:-1], True, key=meets_target_recall)
        ]

    def _is_near(self, rows: np.ndarray | slice, cells: np.ndarray) -> np.ndarray:
        return (self._first_lists[rows] == cells_to_list_ids(cells)[..., None]).any(
            axis=1
        )

    def _reaches(
        self, rows: np.ndarray | slice, cells: np.ndarray, max_similarity: float
    ) -> np.ndarray:
        cosines = np.vecdot(
            self._rotated[rows], self.quantizer.centroids[cells_to_list_ids(cells)]
        )
        upper_bounds = (
            self._cells.reach(cells, cosines, max_similarity) * self.queries.norms[rows]
        )
        return ~(upper_bounds < self.to_beat[rows])


class _InvertedLists:
    """The materialized index for vectors of the same dimension."""

    def __init__(
        self,
        vectors: DataFrame,
        length: int,
        n_rows: int,
        sample_rows: int | None,
        segment_rows: int | None,
        seed: int,
    ):
        same_dim_df = vectors.where(F.size("vector") == length)
        sample_rows = sample_rows or SAMPLE_VALUES // length + 1
        self._quantizer = quantizer = _fit_quantizer(
            same_dim_df, n_rows, sample_rows, seed
        )

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                input_cols = {"vec_id": batch["vec_id"], "vector": batch["vector"]}
                yield pa.record_batch(
                    input_cols | quantizer.place(_to_matrix(batch["vector"]))
                )

        vector_type = dict(same_dim_df.dtypes)["vector"]
        schema = f"vec_id bigint, vector {vector_type}, cell bigint, norm double, angle double"
        n_files = estimate_task_count(same_dim_df.sparkSession, n_rows * length * 8)
        if segment_rows:
            n_files = math.ceil(n_rows / segment_rows)
        assigned_df = same_dim_df.mapInArrow(assign_cells, schema).repartitionByRange(
            n_files, "cell", "vec_id"
        )
        self._rows = materialize(assigned_df.sortWithinPartitions("cell", "vec_id"))
        min_max_exprs = [
            agg_fn(name) for name in ("norm", "angle") for agg_fn in (F.min, F.max)
        ]
        cell_stats = (
            self._rows.groupBy("cell").agg(*min_max_exprs).toArrow().sort_by("cell")
        )
        self._cells = CellBounds(*(column.to_numpy() for column in cell_stats.columns))

    def search(
        self, queries: pa.Table, k: int, target_recall: float, z_score: float
    ) -> DataFrame:
        """Search one query batch and return its ranked neighbours, materialized."""
        query_batch = _QueryBatch(queries, self._quantizer, self._cells)
        with Scratch(self._rows.sparkSession) as scratch:
            initial_df = self._scan(
                query_batch, _QueryBatch.near_to, k, z_score, scratch
            )
            kth_results = initial_df.where(initial_df["rank"] == k).toArrow()
            query_batch.to_beat[query_batch.rows_of(kth_results["query_id"])] = (
                kth_results["score"].to_numpy()
            )
            if target_recall < 1:
                calibration_df = broadcast(
                    self._scan(query_batch, _QueryBatch.on_trial, k, z_score, scratch)
                )
                neighbour_cells_df = self._rows.join(calibration_df, "vec_id").select(
                    "query_id", "rank", "cell"
                )
                query_batch.tighten(
                    neighbour_cells_df.distinct().toArrow(), target_recall
                )
            additional_df = self._scan(
                query_batch, _QueryBatch.in_reach_of, k, z_score, scratch
            )
            return materialize(_rank_top_k(initial_df.union(additional_df), k))

    def _scan(
        self,
        query_batch: _QueryBatch,
        select_queries: Callable[[_QueryBatch, np.int64], np.ndarray],
        k: int,
        z_score: float,
        scratch: Scratch,
    ) -> DataFrame:
        """Return each query's top `k` in the cells it probes. Tasks emit only their local top k."""
        # A plain broadcast pickles classes by reference, and executors may fail to import them.
        batch_broadcast = self._rows.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(query_batch)
        )

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_batch = cloudpickle.loads(batch_broadcast.value)
            search = TopKSearch(
                query_batch.queries,
                query_batch.queries,
                k,
                z_score,
                query_batch.to_beat,
            )
            for batch in batches:
                batch = _prune_duplicate_vectors(batch, k).sort_by("cell")
                ids = batch["vec_id"].to_numpy()
                vectors = _to_matrix(batch["vector"])
                search.turn_to(
                    VectorBlocks(ids, vectors, query_batch.quantizer.rotate(vectors))
                )
                cell_runs = np.unique(
                    batch["cell"], return_index=True, return_counts=True
                )
                for cell, start, size in zip(*cell_runs, strict=True):
                    search.scan(
                        select_queries(query_batch, cell),
                        np.arange(start, start + size),
                    )
            yield pa.record_batch(search.results(), ["query_id", "vec_id", "score"])

        candidates_df = self._rows.select("vec_id", "vector", "cell").mapInArrow(
            scan_partition, _RESULT_SCHEMA
        )
        try:
            return scratch.keep(_rank_top_k(candidates_df, k))
        finally:
            batch_broadcast.destroy()


def _fit_quantizer(
    vectors: DataFrame, n_rows: int, sample_rows: int, seed: int
) -> Quantizer:
    sample_size = min(math.isqrt(n_rows) * _SAMPLE_ROWS_PER_LIST, sample_rows)
    hash_bucket = pmod(xxhash64("vec_id", lit(seed)), lit(n_rows))
    sample_table = (
        vectors.where(hash_bucket < sample_size)
        .orderBy(hash_bucket, "vec_id")
        .limit(sample_size)
        .toArrow()
    )
    # Hash sampling can return no rows when there are only a few distinct ids.
    sample = _to_matrix(
        (sample_table if len(sample_table) else vectors.limit(sample_size).toArrow())[
            "vector"
        ]
    )
    n_lists = min(math.isqrt(n_rows), len(sample) // _MIN_SAMPLE_ROWS_PER_LIST + 1)
    return Quantizer.fit(sample, n_lists, seed)


def _prune_duplicate_vectors(batch: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """Keep the `k + 1` lowest ids per distinct vector: duplicates tie, and one may be the query."""
    vectors = _to_matrix(batch["vector"])
    vector_keys = ragged.cut(
        vectors.ravel(), np.arange(len(batch) + 1) * vectors.shape[1]
    )
    group_ids = vector_keys.dictionary_encode().indices.to_numpy()
    ids_by_vector = pd.Series(batch["vec_id"].to_numpy()).groupby(group_ids)
    return batch.filter(ids_by_vector.rank("dense").to_numpy() <= k + 1)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    rank = row_number().over(score_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").where(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows. Single precision is kept for storage; it widens to double losslessly."""
    is_float32 = ("embedding", "array<float>") in vectors.dtypes
    vector_expr = "embedding" if is_float32 else "cast(embedding AS array<double>)"
    return vectors.select(
        *alias_exprs(vec_id="bigint(vec_id)", vector=vector_expr)
    ).where(
        "vec_id IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )


def _to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(arrays).to_numpy().astype(np.float64).reshape(len(arrays), -1)
    )
