"""Test the graph algorithms against plain Python reference implementations."""

import random
import re

from ledgerfold.operators import graph
from tests.support import to_multiset, executed_plans, make_df, session_settings

EDGE_SCHEMA = "source bigint, target bigint"


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    rng = random.Random(0)
    chain = rng.sample(range(1000), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, spoke) for spoke in range(2000, 2100)),
        *((rng.randrange(3000, 3100), rng.randrange(3000, 3100)) for _ in range(60)),
        *[(-1, -2), (-2, -1), (-1, -2), (9000, 9000)],
    ]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))

    components_df = graph.connected_components(
        make_df(spark, [*edges, (None, 9001)], EDGE_SCHEMA)
    )

    assert to_multiset(components_df) == to_multiset(
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    )


def test_shortest_paths_follow_edge_direction_and_prefer_smallest_origin(spark):
    chain_edges = [(node, node + 1) for node in range(10, 20)]
    edges = [
        *chain_edges,
        (20, 10),
        (1, 3),
        (2, 3),
        (2, 4),
        (3, 4),
        (4, 10),
        (5, 1),
        (4, None),
        (4, 10),
    ]
    start_nodes_df = make_df(
        spark, [(1, 100), (2, 200), (6, 600), (6, 500)], "node bigint, origin bigint"
    )

    paths_df = graph.shortest_paths(make_df(spark, edges, EDGE_SCHEMA), start_nodes_df)

    within_one_hop = [(1, 0, 100), (2, 0, 200), (6, 0, 500), (3, 1, 100), (4, 1, 200)]
    assert to_multiset(paths_df) == to_multiset(
        [*within_one_hop, *((node, node - 8, 200) for node in range(10, 21))]
    )


def test_shortest_paths_traverse_500_hop_chain(spark):
    edges_df = spark.range(500).selectExpr("id AS source", "id + 1 AS target")

    paths_df = graph.shortest_paths(
        edges_df, make_df(spark, [(0, 0)], "node bigint, origin bigint")
    )

    assert to_multiset(paths_df) == to_multiset((node, node, 0) for node in range(501))


def test_shortest_paths_split_hubs_and_prune_edges_without_per_hop_edge_shuffle(
    spark, monkeypatch
):
    monkeypatch.setattr(graph, "_EDGES_PER_LANE", 10)
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(600)] + [
        (0, spoke) for spoke in range(1, 60)
    ]
    expected, frontier = {}, {0}
    for hops in range(400):
        expected |= dict.fromkeys(frontier, hops)
        frontier = {target for source, target in edges if source in frontier} - set(
            expected
        )

    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans(spark) as plans:
        paths_df = graph.shortest_paths(
            make_df(spark, edges, EDGE_SCHEMA),
            make_df(spark, [(0, 7)], "node long, origin long"),
            3,
        )

    assert to_multiset(paths_df) == to_multiset(
        (node, hops, 7) for node, hops in expected.items()
    )
    hops = [
        above_scan.rpartition("Join")[2]
        for plan in plans
        for above_scan in plan.split("Bucketed: true")[:-1]
    ]
    assert len(hops) >= max(expected.values()) and not any(
        "Exchange" in hop_plan for hop_plan in hops
    )
    assert (
        len(
            {
                directory
                for plan in plans
                for directory in re.findall(r"graph-links-\w+", plan)
            }
        )
        > 1
    )


def test_empty_graph_returns_no_rows(spark):
    edges_df = make_df(spark, [], EDGE_SCHEMA)

    assert graph.connected_components(edges_df).count() == 0
    assert graph.shortest_paths(edges_df, edges_df.toDF("node", "origin")).count() == 0
