"""Tests for row and graph operators against pure Python reference results."""

import random

import pytest

from hoofprint.operators import graph
from hoofprint.operators.rows import (
    BROADCAST_ROWS,
    broadcast_if_small,
    number_rows,
    number_rows_per_key,
    with_previous,
)
from tests.builders import make_df
from tests.comparison import collect_tuples


@pytest.fixture
def uncoalesced(spark):
    """Return a session with AQE coalescing disabled, so even small shuffles use multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def test_row_numbers_are_contiguous_across_partitions_of_skewed_key(
    uncoalesced, monkeypatch
):
    monkeypatch.setattr("hoofprint.operators.rows.WINDOW_ROWS", 10)
    groups = {"hot": range(0, 900, 3), "one": [5], "two": [1, 2]}
    rows = [(group, value) for group, values in groups.items() for value in values]
    df = make_df(
        uncoalesced, "kind string, value int", random.Random(1).sample(rows, len(rows))
    )
    assert collect_tuples(number_rows_per_key(df, "seq", ["kind"], ["value"])) == [
        (group, value, seq)
        for group, values in groups.items()
        for seq, value in enumerate(values, start=1)
    ]
    assert collect_tuples(number_rows(df, "seq", ["kind", "value"])) == [
        (*row, n) for n, row in enumerate(rows, start=1)
    ]


def test_with_previous_lags_across_range_boundaries_and_gaps(spark):
    serials = [-5, 1, 2, 2**18 - 1, 2**18, 2**40]
    df = make_df(
        spark, "key int, serial bigint", [(1, serial) for serial in serials] + [(2, 3)]
    )
    expected = [
        (1, serial, previous) for serial, previous in zip(serials, [None, *serials])
    ] + [(2, 3, None)]
    assert collect_tuples(with_previous(df, ["key"], "serial", "serial")) == expected


def test_broadcast_hint_is_applied_only_within_row_threshold(spark):
    df = spark.range(3)
    assert broadcast_if_small(df, BROADCAST_ROWS + 1) is df
    assert broadcast_if_small(df, BROADCAST_ROWS) is not df


def test_find_ancestors_handles_deep_pedigree_with_cycles(spark):
    rng = random.Random(2)
    edges = [
        (node, flag, (node + rng.randint(1, 3)) % 40)
        for node in range(40)
        for flag in (1, 2)
    ]
    expected = []
    for start in range(40):
        visited, depth = {start}, 1
        frontier = {(parent, flag) for node, flag, parent in edges if node == start}
        while frontier := {
            (node, flag) for node, flag in frontier if node not in visited
        }:
            frontier_nodes = {node for node, _ in frontier}
            expected += [
                (
                    start,
                    node,
                    depth,
                    sum(flag for other, flag in frontier if other == node),
                )
                for node in frontier_nodes
            ]
            visited |= frontier_nodes
            frontier = {
                (parent, flag)
                for ancestor, flag in frontier
                for node, _, parent in edges
                if node == ancestor
            }
            depth += 1
    assert max(depth for _, _, depth, _ in expected) > 3 * graph.STRIDE
    assert collect_tuples(
        graph.find_ancestors(
            make_df(spark, "node bigint, flag int, parent bigint", edges)
        )
    ) == sorted(expected)


def test_skewed_parent_is_salted_without_dropping_or_duplicating_edges(spark):
    chain_edges = [(node, 1, node + 1) for node in range(6)]
    foals = range(100, 400)
    edges_df = make_df(
        spark,
        "node bigint, flag int, parent bigint",
        [*chain_edges, (6, 1, 6), *((foal, 2, 0) for foal in foals)],
    )
    assert (
        "_slice"
        in graph.find_paths(edges_df, 2)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    expected = [
        (foal, ancestor, ancestor + 1, 2) for foal in foals for ancestor in range(7)
    ]
    assert (
        collect_tuples(graph.find_ancestors(edges_df).filter("node >= 100")) == expected
    )
    assert collect_tuples(
        graph.components(edges_df).groupBy("component").count(), "count"
    ) == [(307,)]


@pytest.mark.parametrize("with_loops", [False, True])
def test_connected_components_of_long_chains_and_cycles(spark, with_loops):
    node_ids = iter(random.Random(3).sample(range(1000), 1000))
    expected_components, edges = [], []
    for chain_length, cycle_length in [
        (1, 1),
        (2, 2),
        (70, 1),
        (40, 3),
        (25, 25),
        (33, 7),
    ]:
        chain = [next(node_ids) for _ in range(chain_length)]
        leaves = [next(node_ids) for _ in chain[::5]]
        edges += [
            *zip(chain, [*chain[1:], chain[-cycle_length if with_loops else -1]]),
            *zip(leaves, chain[::5]),
        ]
        expected_components.append(sorted(chain + leaves))
    expected_components.append(list(range(2000, 2050)))
    edges += [(node, min(node + 1, 2049)) for node in expected_components[-1]]
    nodes_by_component = {}
    for node, component in collect_tuples(
        graph.components(make_df(spark, "node bigint, parent bigint", edges))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(expected_components)
