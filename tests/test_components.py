"""Tests for connected components."""

import itertools
import random

from barwright.operators.components import connected_components
from tests.builders import rows_of


def test_labels_path_and_star_graphs_with_minimum_node_id(spark):
    shuffled = random.Random(1).sample(range(100, 160), 60)
    edges = [*itertools.pairwise(range(60)), *itertools.pairwise(shuffled)]
    edges += [(299, leaf) for leaf in range(200, 210)]
    values_sql = ", ".join(f"({a}, {b}), ({b}, {a})" for a, b in edges)

    labels = connected_components(
        spark.sql(f"VALUES {values_sql} AS links (node, neighbour)")
    )

    nodes = sorted({node for edge in edges for node in edge})
    assert rows_of(labels) == [(node, node // 100 * 100) for node in nodes]
