"""Connected components of an undirected graph with integer nodes, where most edges may share a single node."""

import numpy as np
from pyspark.sql import DataFrame

from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each (`left`, `right`) index pair in place, within a task. Each label is its set's minimum index."""
    while (unmerged := labels[left] != labels[right]).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while not np.array_equal(grandparents := labels[labels], labels):
            labels[:] = grandparents


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edges (`node`, `other`) with its `root`, the minimum node in its component.

    In each iteration a node keeps one edge, to its minimum neighbour's minimum neighbour, and its other edges are
    rewired to the minimum neighbours of their endpoints. The edge count never grows, and path lengths halve until
    every component is a star.
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(edges.distinct())
    while True:
        endpoints = edges.selectExpr("explode(array(node, other)) AS node", "other")
        nodes, metrics = materialize_with_metrics(
            materialize,
            endpoints.groupBy("node").agg(
                *aliased_columns(root="min(other)", count="count(*)")
            ),
            total="sum(count)",
            unsettled="count_if(root != node AND count > 1)",
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "root")

        hot_keys = find_hot_keys(nodes, ["node"], metrics["total"])
        for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
            roots = nodes.selectExpr(f"node AS {endpoint}", f"root AS {endpoint}_root")
            edges = salted_join(
                edges,
                roots,
                [endpoint],
                [other_endpoint],
                hot=hot_keys.withColumnRenamed("node", endpoint),
            )
        rewired = edges.selectExpr(
            "if(other = node_root, node, node_root) AS a", "other_root AS b"
        ).filter("a != b")
        edges = materialize(
            rewired.selectExpr(
                "greatest(a, b) AS node", "least(a, b) AS other"
            ).distinct()
        )
