"""Tests for graph algorithms on graphs with known results."""

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from eventmart.graph import components, queries, sql
from eventmart.graph.communities import interaction_communities
from eventmart.graph.components import interaction_components
from eventmart.graph.distances import hops_to_top_creator
from eventmart.graph.influence import influence_rank
from eventmart.operators.joins import ROWS_PER_SLICE_SETTING
from tests.support import (
    collect_multiset,
    create_df,
    collect_rows,
    run_sql,
    settings,
    get_dataset_path,
)

EDGES_SCHEMA = "source string, target string"


def test_long_chain_is_one_connected_component(spark):
    chain = [f"u{i:04}" for i in range(1500)]
    random.Random(0).shuffle(chain)
    components_df = interaction_components(
        create_df(spark, [*pairwise(chain), ("y", "x")], EDGES_SCHEMA)
    )
    assert collect_multiset(components_df.drop("user_id")) == {
        ("u0000", 1500): 1500,
        ("x", 2): 2,
    }


def test_star_graph_merges_in_one_iteration(spark, monkeypatch):
    merge_calls = []
    original_merge = components._merge_groups
    monkeypatch.setattr(
        components,
        "_merge_groups",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )
    components_df = interaction_components(
        spark.range(5000).selectExpr("string(id) AS source", "'hub' AS target")
    )
    assert (
        collect_multiset(components_df.drop("user_id")) == {("0", 5001): 5001}
        and len(merge_calls) == 2
    )


def test_shortest_paths_follow_edge_direction_and_break_ties_by_smallest_id(spark):
    edges = [
        ("b", "top"),
        ("a", "top"),
        ("z", "top"),
        ("c", "b"),
        ("c", "a"),
        ("d", "c"),
    ]
    edges += [("top", "d"), ("top", "idol")]
    assert sorted(
        collect_rows(
            hops_to_top_creator(create_df(spark, edges, EDGES_SCHEMA)).drop("creator")
        )
    ) == [
        ("a", 1, "top"),
        ("b", 1, "top"),
        ("c", 2, "a"),
        ("d", 3, "c"),
        ("idol", None, None),
        ("top", 0, None),
        ("z", 1, "top"),
    ]


def test_shortest_paths_traverse_long_chain_with_cycles(spark):
    chain = [f"u{i:02}" for i in range(14)]
    edges = [
        *pairwise(chain),
        *pairwise(reversed(chain)),
        ("a", "u00"),
        ("b", "u00"),
        ("u00", "u09"),
    ]
    hops_by_user = dict(
        collect_rows(
            hops_to_top_creator(create_df(spark, edges, EDGES_SCHEMA)).select(
                "user_id", "hops"
            )
        )
    )
    assert hops_by_user == {user: hops for hops, user in enumerate(chain)} | {
        "a": 1,
        "b": 1,
    }


def test_single_pagerank_iteration_matches_manual_calculation(spark):
    scores_df = influence_rank(
        create_df(spark, [("a", "b"), ("a", "c"), ("b", "c")], EDGES_SCHEMA),
        iterations=1,
    )
    contributions = {"a": 1 / 9, "b": 1 / 9 + 1 / 6, "c": 1 / 9 + 1 / 6 + 1 / 3}
    expected = {
        user: 0.05 + 0.85 * contribution for user, contribution in contributions.items()
    }
    assert dict(collect_rows(scores_df.select("user_id", "score"))) == pytest.approx(
        expected
    )


def test_cliques_sharing_a_hub_remain_separate_communities(spark):
    cliques = [[f"{prefix}{i}" for i in range(8)] for prefix in "abcde"]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [("z", user) for clique in cliques for user in clique]
    communities_df = interaction_communities(create_df(spark, edges, EDGES_SCHEMA))
    assert all(
        row.community == f"{row.user_id[0]}0"
        for row in communities_df.filter("user_id <> 'z'").collect()
    )
    with settings(
        spark, {ROWS_PER_SLICE_SETTING: 10, "spark.sql.shuffle.partitions": 3}
    ):
        assert collect_multiset(
            interaction_communities(create_df(spark, edges[::-1], EDGES_SCHEMA))
        ) == collect_multiset(communities_df)


@pytest.mark.parametrize(("size", "at_least"), [("sf0.01", 0.35), ("sf0.1", 0.365)])
def test_communities_meet_minimum_modularity(spark, size, at_least):
    dataset = get_dataset_path(size)
    edges = {
        frozenset((link["source"], link["target"]))
        for link in run_sql(sql.LINKS, dataset).to_pylist()
    }
    rows = queries.interaction_communities(spark, dataset).collect()
    community_by_user = {row.user_id: row.community for row in rows}
    assert {row.user_id: row.degree for row in rows} == Counter(
        user for edge in edges for user in edge
    )
    assert all(
        community_by_user[label] == label <= user
        for user, label in community_by_user.items()
    )
    volumes = Counter(community_by_user[user] for edge in edges for user in edge)
    internal_edge_fraction = sum(
        community_by_user[u] == community_by_user[v] for u, v in edges
    ) / len(edges)
    assert (
        internal_edge_fraction
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        >= at_least
    )
