"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright.llm.dimension_scan import TopKSearch, VectorBlocks
from barwright.llm.inverted_lists import CellBounds, Quantizer, cells_to_list_ids
from barwright.llm.neighbours import VectorIndex
from barwright.llm.queries import nearest_neighbours
from tests.builders import rows_of
from tests.compare import sample_dir

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def make_embeddings_df(spark, rows: list[tuple]):
    records = [dict(zip(SCHEMA.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).coalesce(3)


def reference_neighbours(rows: list[tuple], query_ids, k: int) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*rows, strict=True))
    expected = []
    for query_id in query_ids:
        scores = (vectors * vectors[ids == query_id][0]).cumsum(axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores)) if ids[row] != query_id][:k]
        expected += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return expected


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    assert len(scores) == len(expected)
    return np.mean(
        [scores.get((query, vec_id)) == score for query, _, vec_id, score in expected]
    )


def test_early_termination_skips_most_blocks_with_high_recall():
    vectors = np.random.default_rng(1).normal(size=(3_000, 128))
    vectors += np.repeat(np.random.default_rng(2).normal(size=(30, 128)), 100, axis=0)
    vectors = np.random.default_rng(3).permutation(vectors)
    blocks = VectorBlocks(
        np.arange(3_000), vectors, Quantizer.fit(vectors, 1, seed=0).rotate(vectors)
    )

    exact, adaptive = (
        TopKSearch(blocks, blocks, 10, z_score, np.full(50, -np.inf)).scan(
            np.arange(50), blocks.ids
        )
        for z_score in (math.inf, 2.6)
    )

    expected = reference_neighbours(list(enumerate(vectors)), range(50), 10)
    assert exact.results()[1].tolist() == [row[2] for row in expected]
    assert np.mean(adaptive.results()[1] == exact.results()[1]) > 0.95
    assert adaptive.blocks_read < 0.4 * exact.blocks_read


def test_recall_with_skewed_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(1_500, 40)) * rng.lognormal(0, 0.5, size=(1_500, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, rows)
    queries = df.filter("vec_id % 5 = 0")
    index = VectorIndex(df, 900, segment_rows=200)

    result = index.search(queries, 10)

    measured_recall = recall(
        rows_of(result), reference_neighbours(rows, range(0, 1_500, 5), 10)
    )
    assert measured_recall >= 0.9
    assert index.recall(queries, result, 10) == pytest.approx(measured_recall)


def generate_clustered_vectors(rng, n_rows: int) -> np.ndarray:
    vectors = rng.normal(size=(40, 32))[rng.integers(40, size=n_rows)]
    vectors += 0.4 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_cell_upper_bounds_are_valid_and_prune_most_rows():
    rng = np.random.default_rng(5)
    vectors = generate_clustered_vectors(rng, 2_000) * rng.lognormal(0, 1, (2_000, 1))
    queries = generate_clustered_vectors(rng, 20)
    quantizer = Quantizer.fit(vectors[:500], 60, seed=0)
    assignments = quantizer.place(vectors)
    aggregations = [(name, agg) for name in ("norm", "angle") for agg in ("min", "max")]
    cell_stats = (
        pa.table(assignments).group_by("cell").aggregate(aggregations).sort_by("cell")
    )
    cells = CellBounds(*(column.to_numpy() for column in cell_stats.columns))
    for query, rotated in zip(queries, quantizer.rotate(queries), strict=True):
        cosines = quantizer.centroids[cells_to_list_ids(assignments["cell"])] @ rotated
        bounds = cells.reach(assignments["cell"], cosines, kinship=1)
        scores = vectors @ query
        assert (scores <= bounds).all() and np.mean(bounds < scores.max()) > 0.8


def test_unsampled_high_norm_vectors_are_found_across_query_batches(spark):
    vectors = generate_clustered_vectors(np.random.default_rng(6), 6_000)
    unsampled = spark.range(6_000).filter("pmod(xxhash64(id, 0), 6000) >= 300").take(40)
    vectors[[row.id for row in unsampled]] *= 20
    rows = list(enumerate(vectors.tolist()))
    df = make_embeddings_df(spark, rows)

    result = VectorIndex(df, 300).search(
        df.filter("vec_id % 10 = 0"), 20, wave_rows=400
    )

    assert (
        recall(rows_of(result), reference_neighbours(rows, range(0, 6_000, 10), 20))
        >= 0.9
    )


def test_search_only_compares_vectors_of_the_same_dimension(spark):
    rows_2d = [(n, [1.0, n]) for n in range(3)]
    rows_3d = [(7, [1.0, 2, 3]), (8, [-1.0, 0, 0])]
    df = make_embeddings_df(spark, rows_2d + rows_3d)
    expected = reference_neighbours(rows_2d, range(3), 5) + reference_neighbours(
        rows_3d, (7, 8), 5
    )
    assert rows_of(VectorIndex(df).search(df, 5)) == expected


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (4, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (1, [-1e-30, 1e30]),
    ]
    valid_rows += [(5, [-3.0, 0.0]), (5, [-3.0, 0.0])]
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 3,
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *enumerate(vectors, 10), (None, [1.0, 1.0])]
    )
    df = df.selectExpr("*", "'mine' AS vector", "'mine' AS score", "'mine' AS segment")

    result = VectorIndex(df).search(df, 20)

    assert rows_of(result) == reference_neighbours(valid_rows, range(1, 6), 20)


def test_null_or_empty_input_returns_no_neighbours(spark):
    df = make_embeddings_df(spark, [(1, None)])
    assert VectorIndex(df).search(df, 3).collect() == []
    df = make_embeddings_df(spark, [])
    assert VectorIndex(df).search(df, 3).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]


def test_recall_on_sample_dataset(spark):
    table = pq.read_table(f"{sample_dir('sf0.1')}/embeddings.parquet")
    rows = list(
        zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist(), strict=True)
    )
    expected = reference_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    assert (
        recall(rows_of(nearest_neighbours(spark, sample_dir("sf0.1"))), expected) >= 0.9
    )
