"""Find 64-bit fingerprints within a small Hamming distance, using a tree in Gray code order.

Neighbours in Gray code order share most of their leading bits. Each tree node covers a contiguous
range of that order and stores the bits common to the range as a `mask` and a `pattern`. The
search is a self-join of the tree, starting at the root. Two nodes compare only the bits that
their parents could not, and add the differences to their parents' distance; once that exceeds
the limit, all fingerprint pairs below them are pruned (based on Tang et al., 2015).

The levels above the fixed-size blocks are DataFrames, traversed with joins. The levels below are
searched within tasks. Block sizes stay balanced however the fingerprints cluster. Each task holds
one range of adjacent blocks (the `stretch` column), so a block is shuffled once per range that
it may match, rather than once per block in that range.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from barwright.functions.expressions import alias_exprs
from barwright.llm.frames import with_running_total
from barwright.sizing import get_shuffle_partitions
from barwright.sources.scratch import materialize

BLOCK_SIZE = 2**14
MAX_STRETCH_BLOCKS = 64

_FAN_OUT = 8
_PAIRS_PER_STEP = 2**14
_LEFT_CHILD = np.array([[0], [0], [1], [1]])
_RIGHT_CHILD = np.array([[0], [1], [0], [1]])


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges (`node`, `neighbour`) between the values of a distinct `fingerprint` column.

    The edges have the same connected components as the graph of all pairs within `max_distance`
    bits. Each pair of blocks emits a spanning forest, so a dense cluster never emits all its pairs.
    """
    blocks = materialize(_split_into_blocks(fingerprints, block_size))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_cache = {}
        for batch in batches:
            for block, members, targets in zip(*batch.columns, strict=True):
                block = block.as_py()
                probes = members.values.to_numpy()
                targets = targets.as_py()
                if block in targets:
                    block_cache[block] = probes.copy()
                for target in targets:
                    edges = find_spanning_edges(
                        probes, block_cache[target], max_distance, block == target
                    )
                    yield pa.record_batch(list(edges), ["node", "neighbour"])

    return _partition_candidate_blocks(blocks, max_distance).mapInArrow(
        search_partition, "node bigint, neighbour bigint"
    )


def _partition_candidate_blocks(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Partition candidate blocks by target range, with their id, `members` and `targets` in it.

    Every block is its own target, and no target precedes its block. Sorting in descending order
    therefore puts a range's own blocks ahead of any other block that probes them.
    """
    n_blocks = blocks.count()
    n_tasks = get_shuffle_partitions(blocks)
    blocks_per_range = min(n_blocks // (2 * n_tasks) + 1, MAX_STRETCH_BLOCKS)
    return (
        _find_candidate_block_pairs(blocks.drop("members"), n_blocks, max_distance)
        .groupBy("left", *alias_exprs(stretch=f"right div {blocks_per_range}"))
        .agg(*alias_exprs(targets="collect_list(right)"))
        .join(blocks.selectExpr("node AS left", "members"), "left")
        .repartitionById(n_blocks // blocks_per_range + 1, col("stretch").cast("int"))
        .sortWithinPartitions(desc("left"))
        .select("left", "members", "targets")
    )


def _split_into_blocks(fingerprints: DataFrame, block_size: int) -> DataFrame:
    """Split the Gray code order into numbered blocks, with their `members` and common bits."""
    ranked = fingerprints.selectExpr("fingerprint", "fingerprint AS gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", expr(f"gray_rank ^ (gray_rank >>> {shift})")
        )
    # The order is cyclic, so treating the ranks as signed only moves its starting point.
    return (
        with_running_total(ranked, "position", lit(1), ["gray_rank"])
        .groupBy(*alias_exprs(node=f"position div {block_size}"))
        .agg(
            *alias_exprs(
                members="sort_array(collect_list(struct(position, fingerprint))).fingerprint",
                mask="bit_and(fingerprint) | bit_and(~fingerprint)",
                pattern="bit_and(fingerprint)",
            )
        )
    )


def _find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, max_distance: int
) -> DataFrame:
    """Return the block pairs, `left` <= `right`, that the upper tree levels cannot prune."""
    levels = [blocks]
    common_bits = alias_exprs(
        mask="bit_and(pattern) | bit_and(mask & ~pattern)", pattern="bit_and(pattern)"
    )
    while _FAN_OUT ** len(levels) < n_blocks:
        levels.append(
            levels[-1]
            .groupBy(*alias_exprs(node=f"node div {_FAN_OUT}"))
            .agg(*common_bits)
        )

    def key_by_parent(nodes: DataFrame, side: str) -> DataFrame:
        columns = (f"{name} AS {side}_{name}" for name in ("node", "mask", "pattern"))
        return nodes.selectExpr(f"node div {_FAN_OUT} AS {side}", *columns)

    pairs = blocks.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS left", "id AS right", "0L AS compared", "0 AS distance"
    )
    differing_bits = (
        "(left_pattern ^ right_pattern) & left_mask & right_mask & ~compared"
    )
    for nodes in reversed(levels):
        pairs = (
            pairs.select("left", "right", "compared", "distance")
            .join(key_by_parent(nodes, "left"), "left")
            .join(key_by_parent(nodes, "right"), "right")
            .select(
                *alias_exprs(
                    left="left_node",
                    right="right_node",
                    compared="left_mask & right_mask",
                    distance=f"distance + bit_count({differing_bits})",
                ),
            )
            .filter(f"left <= right AND distance <= {max_distance}")
        )
    return pairs


def find_spanning_edges(
    probes: np.ndarray, targets: np.ndarray, max_distance: int, same_block: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the edge endpoints of a spanning forest of the pairs within `max_distance`."""
    nodes = targets if same_block else np.concatenate([probes, targets])
    roots = np.arange(len(nodes))
    if len(probes):
        for left, right in _find_near_leaf_pairs(
            probes, targets, max_distance, same_block
        ):
            _union_sets(roots, left, right + len(nodes) - len(targets))
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def _build_tree(
    fingerprints: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Build the masks and patterns for each level of a binary tree, starting at the leaves."""
    ones = fingerprints.view(np.uint64)
    zeros = ~ones
    levels = []
    for _ in range(height):
        levels.append((ones | zeros, ones))
        pair_starts = np.arange(0, len(ones), 2)
        ones, zeros = (
            np.bitwise_and.reduceat(bits, pair_starts) for bits in (ones, zeros)
        )
    return levels


def _find_near_leaf_pairs(
    probes: np.ndarray, targets: np.ndarray, max_distance: int, same_block: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within `max_distance`, searching depth-first in batches to bound memory."""
    height = max(len(probes), len(targets)).bit_length()
    left_tree = _build_tree(probes, height)
    right_tree = _build_tree(targets, height)
    stack = [
        (height, *(np.zeros(1, dtype) for dtype in (int, int, np.uint64, np.uint8)))
    ]
    while stack:
        level, left, right, compared, distance = stack.pop()
        if level == 0:
            yield left, right
            continue
        left, right = 2 * left + _LEFT_CHILD, 2 * right + _RIGHT_CHILD
        left_nodes, right_nodes = left_tree[level - 1], right_tree[level - 1]
        left_mask, left_pattern = (bits.take(left, mode="clip") for bits in left_nodes)
        right_mask, right_pattern = (
            bits.take(right, mode="clip") for bits in right_nodes
        )
        common_mask = left_mask & right_mask
        distance = distance + np.bitwise_count(
            (left_pattern ^ right_pattern) & common_mask & ~compared
        )

        is_candidate = distance <= max_distance
        is_candidate &= (left < len(left_nodes[0])) & (right < len(right_nodes[0]))
        candidates = np.flatnonzero(
            is_candidate & (left <= right) if same_block else is_candidate
        )
        for start in range(0, len(candidates), _PAIRS_PER_STEP):
            batch = candidates[start : start + _PAIRS_PER_STEP]
            stack.append(
                (
                    level - 1,
                    *(a.take(batch) for a in (left, right, common_mask, distance)),
                )
            )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place. `roots` maps each element to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
