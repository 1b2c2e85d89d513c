"""Graph traversal over edges from `node` to `parent`. Edges may form cycles and be heavily skewed to one parent."""

from functools import reduce

from pyspark.sql import DataFrame

from hoofprint.functions.sql import aliased_columns
from hoofprint.operators.skew import find_hot_keys, salted_join
from hoofprint.scratch import materialize, materialize_with_metrics

STRIDE = 4


def find_paths(edges: DataFrame, max_depth: int) -> DataFrame:
    """Return every path of 1 to `max_depth` edges as `node`, `ancestor`, `steps` and the `flag` of its first edge.

    Assumes each node has very few parents, and therefore few paths. Paths are extended at the child end,
    so the hot join keys (parents with many children) are the same in every iteration.
    """
    edges, metrics = materialize_with_metrics(
        materialize, edges.select("node", "flag", "parent"), total="count(*)"
    )
    hot_keys = find_hot_keys(
        edges.groupBy("parent").count(), ["parent"], metrics["total"]
    )
    paths = direct_paths = edges.selectExpr(
        "node", "flag", "parent AS ancestor", "1 AS steps"
    )
    for _ in range(max_depth - 1):
        parent_paths = paths.selectExpr(
            "node AS parent", "ancestor", "steps + 1 AS steps"
        )
        paths = direct_paths.unionByName(
            salted_join(edges, parent_paths, ["parent"], ["node"], hot=hot_keys).drop(
                "parent"
            )
        )
    return paths


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    """Return each pair's minimum `steps` and the bitwise OR of `flag` (1 and 2) over its shortest paths."""
    combined_flags = " + ".join(
        f"if(min(steps) FILTER (WHERE flag & {bit} > 0) = min(steps), {bit}, 0)"
        for bit in (1, 2)
    )
    return paths.groupBy("node", "ancestor").agg(
        *aliased_columns(steps="min(steps)", flag=combined_flags)
    )


def find_ancestors(edges: DataFrame) -> DataFrame:
    """Pair each `node` with every other reachable node, with the minimum `steps` and the `flag` of the first edge.

    An edge's flag is 1 or 2; a pair with shortest paths starting with both gets 3. The breadth-first search
    advances `STRIDE` edges per iteration and expands only the pairs at the current maximum depth.
    """
    stride_paths = materialize(
        _keep_shortest_paths(find_paths(edges, STRIDE).filter("node != ancestor"))
    )
    extensions = stride_paths.selectExpr(
        "node AS ancestor", "ancestor AS further", "steps AS more"
    )
    layers = [stride_paths]
    while not (
        frontier := layers[-1].filter(f"steps = {STRIDE * len(layers)}")
    ).isEmpty():
        extended_paths = salted_join(
            frontier, extensions, ["ancestor"], ["node"]
        ).selectExpr("node", "further AS ancestor", "steps + more AS steps", "flag")
        visited = reduce(DataFrame.union, layers)
        new_paths = _keep_shortest_paths(
            extended_paths.filter("node != ancestor")
        ).join(visited, ["node", "ancestor"], "left_anti")
        layers.append(materialize(new_paths))
    return reduce(DataFrame.union, layers)


def components(edges: DataFrame) -> DataFrame:
    """Label each `node` with its connected `component`.

    Every node must have exactly one row, and a node without a parent points to itself. Each component therefore
    ends in one cycle and is labelled by that cycle's lowest node. Pointer jumping doubles the distance covered
    in each iteration, so a path of n edges takes about log2(n) iterations.
    """
    min_node = "least(node, parent)"
    state = materialize(
        edges.select(
            "node", *aliased_columns(jump="parent", lowest=min_node, component=min_node)
        )
    )
    while True:
        jump_targets = state.selectExpr(
            "node AS jump", "jump AS next_jump", "lowest AS lowest_ahead"
        )
        next_state = salted_join(state, jump_targets, ["jump"], ["node"]).select(
            "node",
            *aliased_columns(
                moved="next_jump != jump",
                changed="lowest_ahead < lowest OR lowest_ahead != component",
                jump="next_jump",
                lowest="least(lowest, lowest_ahead)",
                component="lowest_ahead",
            ),
        )
        state, metrics = materialize_with_metrics(
            materialize,
            next_state,
            moved="count_if(moved)",
            changed="count_if(changed)",
        )
        # Pointers may never converge in a cycle, but the lowest nodes before and after each jump target do.
        if not metrics["moved"] or not metrics["changed"]:
            return state.select("node", "component")
