"""Connected components of a graph stored as an edge DataFrame."""

from pyspark.sql import DataFrame

from barwright.functions.expressions import alias_exprs
from barwright.sizing import salt
from barwright.sources.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the smallest node in its `component`.

    `edges` must contain every edge in both directions, as `node` and `neighbour`. Each iteration
    propagates the minimum label among a node's neighbours to the node and its parent, then applies
    pointer jumping, so long chains converge in a logarithmic number of iterations. Each iteration
    is saved to the shared checkpoint directory. Salting avoids skew from very large components.
    """
    scratch = Scratch(edges.sparkSession)
    labels = scratch.keep(
        edges.groupBy("node").agg(*alias_exprs(component="least(node, min(neighbour))"))
    )
    while True:
        neighbour_labels = labels.selectExpr("node AS neighbour", "component AS offer")
        label_updates = scratch.keep(
            edges.join(neighbour_labels, "neighbour")
            .groupBy("node")
            .agg(*alias_exprs(offer="min(offer)"))
            .join(labels, "node")
            .filter("offer < component")
        )
        if label_updates.isEmpty():
            return labels
        parents = (
            label_updates.selectExpr(
                "explode(array(node, component)) AS node", "offer AS component"
            )
            .unionByName(labels)
            .groupBy("node")
            .agg(*alias_exprs(parent="min(component)"))
            .withColumn("salt", salt(edges, "node"))
        )
        grandparents = (
            parents.groupBy("parent")
            .agg(*alias_exprs(salts="collect_set(salt)"))
            .join(parents.selectExpr("node AS parent", "parent AS component"), "parent")
            .selectExpr("parent", "component", "explode(salts) AS salt")
        )
        next_labels = parents.join(grandparents, ["parent", "salt"])
        labels = scratch.keep(next_labels.select("node", "component"))
