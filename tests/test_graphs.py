"""Tests for the iterative graph algorithms against sequential reference implementations."""

import random
from collections import Counter, defaultdict

from radiocov.analysis.pci_plan import pci_replan
from radiocov.operators.graph import (
    replicate_nodes_by_salt,
    connected_components,
    page_rank,
    join_edge_endpoints,
)
from radiocov.queries import interference, interference_sql
from tests.builders import OWN, frame, inventory, make_inventory_cell
from tests.compare import assert_same_rows, database, rows

EDGES_SCHEMA = "src bigint, dst bigint, weight bigint"
RELATIONS_SCHEMA = "eci bigint, target_eci bigint, close_entries bigint"


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(3000), 3000)
    edges = list(zip(chain, chain[1:])) + [(9000, leaf) for leaf in range(5000, 7000)]
    edges += [tuple(rng.sample(range(10_000, 10_400), 2)) for _ in range(250)] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for edge in edges:
        smaller, larger = sorted((component_by_node[node] for node in edge), key=len)
        larger |= smaller
        component_by_node |= dict.fromkeys(smaller, larger)
    expected = [(node, min(component)) for node, component in component_by_node.items()]
    assert_same_rows(connected_components(frame(EDGES_SCHEMA, edges)), expected)


def reference_page_rank(edges: list[tuple], iterations: int) -> list[tuple]:
    out_weights, in_weights = Counter(), Counter()
    for source, target, weight in edges:
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = out_weights.keys() | in_weights.keys()
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes - out_weights.keys())
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target, weight in edges:
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return [(node, in_weights[node], score) for node, score in scores.items()]


def test_page_rank_with_sources_sinks_and_cycle(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 2), (3, 2, 5), (3, 4, 1), (7, 8, 1)]
    assert_same_rows(
        page_rank(frame(EDGES_SCHEMA, edges), 3), reference_page_rank(edges, 3)
    )
    assert page_rank(frame(EDGES_SCHEMA, []), 2).isEmpty()


def test_salted_join_spreads_hub_and_matches_each_edge_once(spark):
    edges_df = frame(EDGES_SCHEMA, [(0, leaf, 1) for leaf in range(1, 3001)])
    nodes_df = spark.range(3001).selectExpr(
        "id AS node", "IF(id = 0, 3000, 1) AS degree"
    )
    joined_edges = (
        join_edge_endpoints(edges_df, nodes_df)
        .join(replicate_nodes_by_salt(nodes_df, "src"), ["src", "src_salt"])
        .collect()
    )
    assert sorted(edge.dst for edge in joined_edges) == list(range(1, 3001))
    assert max(Counter(edge.src_salt for edge in joined_edges).values()) < 400


def test_page_rank_with_hubs_and_auto_broadcast_disabled(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    edges = [(0, leaf, leaf) for leaf in range(2, 900)] + [
        (leaf, 1, 1) for leaf in range(2, 700)
    ]
    edges += [(1, 0, 1)]
    assert_same_rows(
        page_rank(frame(EDGES_SCHEMA, edges), 3), reference_page_rank(edges, 3)
    )


def test_interference_rank_on_stored_samples(spark, data_dir):
    edges = database(data_dir).sql(interference_sql.CLOSE_LINKS).fetchall()
    ranked_df = interference.interference_rank(spark, data_dir)
    assert_same_rows(ranked_df, reference_page_rank(edges, 20))


def assert_locally_optimal(
    plan: list[tuple], edges: list[tuple], channels: dict
) -> None:
    adjacency = defaultdict(Counter)
    for a, b, weight in edges:
        if a in channels and b in channels and channels[a][0] == channels[b][0]:
            adjacency[a][b] += weight
            adjacency[b][a] += weight
    old_groups, new_groups = (
        {row[0]: row[column] for row in plan} for column in (1, 3)
    )
    assert old_groups == {eci: channels[eci][1] % 3 for eci in adjacency}

    def compute_cost(eci, group, groups):
        return sum(
            weight
            for neighbour, weight in adjacency[eci].items()
            if groups[neighbour] == group
        )

    for eci, old_group, old_cost, new_group, new_cost in plan:
        assert old_cost == compute_cost(eci, old_group, old_groups)
        assert (
            new_cost
            == compute_cost(eci, new_group, new_groups)
            == min(compute_cost(eci, g, new_groups) for g in range(3))
        )
    assert sum(row[4] for row in plan) < sum(row[2] for row in plan)


def test_pci_replan_with_clique_and_chain_starting_in_one_group(spark):
    edges = [(a, b, 1) for a in range(7) for b in range(a)]
    edges += [(eci, eci + 1, eci) for eci in range(10, 130)]
    channels = {eci: (OWN, 3 * eci) for eci in range(130)} | {20: (100, 0)}
    inventory_df = inventory(
        *(
            make_inventory_cell(eci, earfcn=f, pci=pci)
            for eci, (f, pci) in channels.items()
        )
    )
    plan = rows(pci_replan(frame(RELATIONS_SCHEMA, edges), inventory_df))
    assert_locally_optimal(plan, edges, channels)
    assert plan == rows(
        pci_replan(frame(RELATIONS_SCHEMA, edges[::-1]).repartition(3), inventory_df)
    )
    assert pci_replan(frame(RELATIONS_SCHEMA, []), inventory_df).isEmpty()


def test_pci_replan_with_two_hubs_sharing_neighbours(spark):
    edges = [(hub, leaf, 1 + leaf % 3) for hub in (0, 1) for leaf in range(2, 700)] + [
        (0, 1, 900)
    ]
    channels = {eci: (OWN, 0) for eci in range(700)}
    inventory_df = inventory(
        *(
            make_inventory_cell(eci, earfcn=f, pci=pci)
            for eci, (f, pci) in channels.items()
        )
    )
    assert_locally_optimal(
        rows(pci_replan(frame(RELATIONS_SCHEMA, edges), inventory_df)), edges, channels
    )


def test_pci_replan_on_stored_network(spark, data_dir):
    connection = database(data_dir)
    edges = connection.sql(interference_sql.CLOSE_LINKS).fetchall()
    channel_rows = connection.sql(interference_sql.CELL_CHANNELS).fetchall()
    channels = {eci: channel for eci, *channel in channel_rows}
    assert_locally_optimal(
        rows(interference.pci_replan(spark, data_dir)), edges, channels
    )
