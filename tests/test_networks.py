"""Tests comparing graph jobs with brute-force results on difficult graph topologies."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from feedsift.graph import distance
from feedsift.graph.communities import detect_communities
from feedsift.graph.components import connected_components
from feedsift.graph.distance import find_nearest_origin
from feedsift.graph.influence import page_rank
from feedsift.graph.mentions import MentionNetwork
from feedsift.graph.threads import reply_threads
from feedsift.plans import networks
from feedsift.sources.datasets import read_table
from tests.support.builders import create_df, message, messages, make_payload
from tests.support.compare import run_reference_query, collect_tuples

EDGE_SCHEMA = "source string, target string"


def create_bidirectional_edges(spark, pairs):
    return create_df(spark, [*pairs, *((b, a) for a, b in pairs)], EDGE_SCHEMA)


def assert_is_page_rank(result_df, edges, damping=0.85):
    node_index = {
        node: index
        for index, node in enumerate({node for edge in edges for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for source, target in edges:
        adjacency[node_index[target], node_index[source]] = 1
    adjacency[:, ~adjacency.any(axis=0)] = 1
    coefficients = np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0)
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
    )
    in_degrees = Counter(target for _, target in edges)

    rows = collect_tuples(result_df)
    assert sorted(node for node, _, _ in rows) == sorted(node_index)
    assert sum(influence for _, influence, _ in rows) == pytest.approx(1)
    for node, influence, count in rows:
        assert influence == pytest.approx(expected_ranks[node_index[node]], rel=1e-3)
        assert count == in_degrees[node]


def test_influence_matches_exact_page_rank_within_tolerance(spark, medium_data):
    edges = collect_tuples(
        MentionNetwork(read_table(spark, medium_data, "topic_messages")).edges()
    )
    assert_is_page_rank(networks.mention_influence(spark, medium_data), edges)


def test_page_rank_handles_split_hubs_cycles_and_dangling_nodes(spark):
    edges = [("hub", str(n)) for n in range(40)] + [(str(n), "hub") for n in range(20)]
    edges += [("a", "b"), ("b", "a"), ("c", "a")]
    ranks_df = page_rank(
        create_df(spark, edges, EDGE_SCHEMA), damping=0.5, hub_degree=10
    )
    assert_is_page_rank(ranks_df, edges, damping=0.5)


def test_connected_components_handles_long_chain_star_and_isolated_node(spark):
    chain = [f"c{n * 37 % 101:03d}" for n in range(101)]
    star = [f"s{n}" for n in range(30)]
    edges_df = create_bidirectional_edges(
        spark, [*pairwise(chain), *((star[-1], leaf) for leaf in star[:-1])]
    )
    accounts_df = create_df(
        spark, [(user,) for user in (*chain, *star, "alone")], "user_id string"
    )
    expected = [
        (user, min(component), len(component))
        for component in (chain, star)
        for user in component
    ]
    actual = collect_tuples(connected_components(accounts_df, edges_df))
    assert sorted(actual) == sorted([*expected, ("alone", "alone", 1)])


def test_nearest_origin_breaks_ties_by_smallest_id(spark):
    edges_df = create_bidirectional_edges(
        spark, [*pairwise(["r2", "a", "b", "c", "r1"]), ("x", "y")]
    )
    origins_df = create_df(
        spark, [("r1",), ("r2",), ("r2",), ("r0",)], "user_id string"
    )
    targets_df = origins_df.union(edges_df.select("source"))
    assert sorted(
        collect_tuples(find_nearest_origin(edges_df, origins_df, targets_df))
    ) == [
        ("a", 1, "r2"),
        ("b", 2, "r1"),
        ("c", 1, "r1"),
        *((origin, 0, origin) for origin in ("r0", "r1", "r2")),
        ("x", None, None),
        ("y", None, None),
    ]


def test_search_stops_once_all_targets_are_reached(spark):
    edges_df = create_bidirectional_edges(spark, list(pairwise(map(str, range(500)))))
    origin_df, target_df = (
        create_df(spark, [(user,)], "user_id string") for user in "02"
    )
    with patch.object(
        distance, "read_together", wraps=distance.read_together
    ) as read_spy:
        assert collect_tuples(find_nearest_origin(edges_df, origin_df, target_df)) == [
            ("2", 2, "0")
        ]
    assert read_spy.call_count == 3


def test_reply_threads_resolves_deep_chains_and_returns_null_for_cycles(spark):
    parents = {str(n): str(n - 1) for n in range(300)}
    cyclic_parents = {"self": "self", "x": "y", "y": "z", "z": "x", "tail": "z"}
    rows = [
        message(make_payload(tweet_id, in_reply_to_status_id_str=parent))
        for tweet_id, parent in (parents | cyclic_parents).items()
    ]
    assert set(collect_tuples(reply_threads(messages(spark, *rows)))) == {
        *((str(n), "0", n, 300) for n in range(300)),
        *((tweet_id, None, None, None) for tweet_id in cyclic_parents),
    }


def test_communities_have_high_modularity_and_do_not_span_components(
    spark, medium_data
):
    rows = collect_tuples(networks.mention_communities(spark, medium_data))
    edges = collect_tuples(run_reference_query("mention_links", medium_data))
    community_by_user = {user: label for user, label, _ in rows}
    assert sorted(user for user, _, _ in rows) == sorted({user for user, _ in edges})

    internal_edge_ratio = sum(
        community_by_user[a] == community_by_user[b] for a, b in edges
    ) / len(edges)
    degrees = Counter(community_by_user[a] for a, _ in edges)
    assert (
        internal_edge_ratio
        - sum((degree / len(edges)) ** 2 for degree in degrees.values())
        > 0.45
    )

    component_by_user = {
        user: label
        for user, label, _ in collect_tuples(
            run_reference_query("mention_components", medium_data)
        )
    }
    members = defaultdict(list)
    for user, label, _ in rows:
        members[label].append(user)
    for user, label, size in rows:
        assert (label, size) == (min(members[label]), len(members[label]))
        assert component_by_user[user] == component_by_user[label]


def test_communities_separate_cliques_regardless_of_partitioning(spark):
    cliques = [[f"{letter}{n}" for n in range(5)] for letter in "abc"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        ("a0", "b0")
    ]
    expected = sorted((user, clique[0], 5) for clique in cliques for user in clique)
    for num_partitions in (1, 5):
        communities_df = detect_communities(
            create_bidirectional_edges(spark, pairs).repartition(num_partitions)
        )
        assert sorted(collect_tuples(communities_df)) == expected
