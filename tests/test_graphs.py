"""Test the graph algorithms against brute-force references on worst-case topologies."""

import random
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from tagtide.graphs.clusters import hashtag_clusters, find_connected_components
from tagtide.graphs.communities import hashtag_communities
from tagtide.graphs.cooccurrence import Cooccurrence, related_hashtags
from tagtide.graphs.hops import compute_hop_distances
from tagtide.graphs.influence import account_influence
from tagtide.graphs.itemsets import find_frequent_itemsets
from tagtide.operators.joins import BROADCAST_ROWS_SETTING
from tagtide.plans import graphs, texts
from tagtide.session import session_defaults
from tests import plain
from tests.comparing import sorted_rows
from tests.rows import make_input_df, read_rows, make_status


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")


def make_tagged_statuses(tag_lists):
    return [
        make_status(delivery_id, list(tags))
        for delivery_id, tags in enumerate(tag_lists)
    ]


def build_graph(spark, statuses, **settings):
    return Cooccurrence(make_input_df(spark, "statuses", statuses), **settings)


@pytest.mark.parametrize("narrow", [1, 3, 64])
def test_pair_counts_are_exact_for_any_wide_post_threshold(spark, narrow):
    rng = random.Random(narrow)
    tag_lists = [
        rng.sample([f"t{n}" for n in range(90)], rng.choice([2, 3, 4, 9, 70]))
        for _ in range(25)
    ]
    statuses = make_tagged_statuses(tag_lists + tag_lists[:5])
    expected = sorted(
        (*pair, count)
        for pair, count in plain.pair_counts(statuses).items()
        if count >= 2
    )
    assert sorted_rows(build_graph(spark, statuses, narrow=narrow).pairs()) == expected


def test_cooccurrence_includes_post_with_a_billion_pairs(spark):
    graph = build_graph(
        spark,
        make_tagged_statuses(
            [[f"t{n}" for n in range(50_000)], *[["t1", "t2", "t3"]] * 2, ["t1", "t9"]]
        ),
    )
    pair_counts = {
        (hashtag, related): count
        for hashtag, _, related, count, _ in sorted_rows(related_hashtags(graph))
    }
    assert (len(pair_counts), pair_counts["t3", "t1"], pair_counts["t1", "t9"]) == (
        8,
        3,
        2,
    )
    assert [row[0] for row in sorted_rows(find_frequent_itemsets(graph))] == [
        "t1,t2",
        "t1,t2,t3",
        "t1,t3",
        "t2,t3",
    ]


def test_handles_two_posts_sharing_fifty_thousand_hashtags(spark):
    tags = [f"t{n:05}" for n in range(50_000)]
    graph = build_graph(
        spark, make_tagged_statuses([tags, tags, ["t00007", "x"], ["t00007", "x"]])
    )
    related = sorted_rows(
        related_hashtags(graph)
        .filter("hashtag in ('t00001', 't49999', 'x')")
        .drop("rank")
    )
    assert related == [
        *[
            ("t00001", tag, 2, 1.0 if tag == "t00007" else 2.0)
            for tag in tags[:11]
            if tag != "t00001"
        ],
        *[("t49999", tag, 2, 1.0 if tag == "t00007" else 2.0) for tag in tags[:10]],
        ("x", "t00007", 2, 1.0),
    ]
    assert Counter(row[1:] for row in sorted_rows(hashtag_clusters(graph))) == {
        ("t00000", 50_001): 50_001
    }
    path_counts = Counter(
        row[1:] for row in sorted_rows(compute_hop_distances(graph, "t40000"))
    )
    assert path_counts == {(0, None): 1, (1, "t40000"): 49_999, (2, "t00007"): 1}
    assert (
        len(
            {
                row[2]
                for row in sorted_rows(hashtag_communities(graph))
                if row[0] not in ("t00007", "x")
            }
        )
        == 1
    )
    assert sorted_rows(find_frequent_itemsets(graph)) == []


@pytest.mark.parametrize(
    ("least", "is_broadcast"),
    [("a", True), ("a" * 2_000, False)],
    ids=["short", "long"],
)
def test_skips_broadcast_when_long_hashtag_could_be_cluster_label(
    spark, capsys, least, is_broadcast
):
    with session_defaults(spark, {BROADCAST_ROWS_SETTING: "100"}):
        clusters_df = hashtag_clusters(
            build_graph(spark, make_tagged_statuses([[least, *"bcde"]] * 2))
        )
    clusters_df.explain()
    assert ("_salt" not in capsys.readouterr().out) == is_broadcast
    assert sorted_rows(clusters_df) == [
        (hashtag, least, 5) for hashtag in [least, *"bcde"]
    ]


def test_collapsing_equivalent_hashtags_preserves_results(spark):
    rng = random.Random(8)
    tag_groups = [
        [f"{n}{letter}" for n in range(rng.choice([1, 2, 7]))] for letter in "abcdefgh"
    ]
    statuses = make_tagged_statuses(
        [sum(rng.sample(tag_groups, 2), []) for _ in range(24)]
    )
    full_graph = build_graph(spark, statuses)
    collapsed_graph = build_graph(spark, statuses, narrow=1)
    assert not collapsed_graph.stand_ins(kept=4).isEmpty()
    assert sorted_rows(related_hashtags(collapsed_graph, limit=3)) == sorted_rows(
        related_hashtags(full_graph, limit=3)
    )
    source = max(tag_groups, key=len)[-1]
    assert sorted_rows(
        compute_hop_distances(collapsed_graph, source)
    ) == reference_hops(statuses, source)


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(300), 300)
    star = [(2_000, leaf) for leaf in range(1_000, 1_200)]
    cycle = [(501, 502), (502, 500), (500, 501)]
    edges = [*zip(chain, chain[1:]), *star, *cycle]
    edges_df = spark.createDataFrame(
        pa.table({"high": list(map(max, edges)), "low": list(map(min, edges))})
    )
    components = [range(300), range(500, 503), [*range(1_000, 1_200), 2_000]]
    assert sorted_rows(find_connected_components(edges_df)) == [
        (node, nodes[0]) for nodes in components for node in nodes[1:]
    ]


def reference_hops(statuses, source):
    adjacency = plain.neighbours(statuses, min_together=2)
    visited, frontier, hops = {source: (0, None)}, [source], 0
    while frontier:
        hops += 1
        discovered = {
            node: (hops, parent)
            for parent in sorted(frontier, reverse=True)
            for node in adjacency[parent].keys() - visited
        }
        visited, frontier = visited | discovered, list(discovered)
    return sorted(
        (hashtag, *hops_and_parent) for hashtag, hops_and_parent in visited.items()
    )


def test_hops_match_reference_on_typical_feed(spark, typical_dir):
    expected = reference_hops(read_rows(typical_dir, "statuses"), "science")
    assert sorted_rows(graphs.hashtag_hops_from_tracked(spark, typical_dir)) == expected


def test_hops_on_cycle_with_edge_below_threshold(spark, either_join):
    statuses = make_tagged_statuses(
        ["ab", "bc", "cd", "de", "ef", "fa", "dg", "yz"] * 2 + ["ay"]
    )
    assert sorted_rows(
        compute_hop_distances(build_graph(spark, statuses), "A")
    ) == reference_hops(statuses, "a")


def test_hops_from_isolated_and_unknown_hashtags(spark):
    graph = build_graph(spark, make_tagged_statuses(["ab"]))
    assert sorted_rows(compute_hop_distances(graph, "a")) == [("a", 0, None)]
    assert sorted_rows(compute_hop_distances(graph, "c")) == []


def test_sentiment_propagation_matches_pairwise_reference(
    spark, either_join, odd_tables, odd_dir
):
    polarity = dict(
        sorted_rows(
            texts.sentiment_score(spark, odd_dir).select("delivery_id", "polarity")
        )
    )
    posts = plain.get_latest_posts(odd_tables["statuses"])
    adjacency = plain.neighbours(odd_tables["statuses"], min_together=1)
    scores = {
        tag: [
            polarity[post["delivery_id"]]
            for post in posts
            if tag in plain.extract_hashtags(post)
        ]
        for tag in adjacency
    }
    propagated = initial = {tag: fmean(scores[tag]) for tag in adjacency}
    for _ in range(10):
        means = {
            tag: fmean([propagated[node] for node in neighbours], neighbours.values())
            for tag, neighbours in adjacency.items()
            if neighbours
        }
        propagated = initial | {
            tag: (sum(scores[tag]) + 5 * mean) / (len(scores[tag]) + 5)
            for tag, mean in means.items()
        }
    assert sorted_rows(graphs.hashtag_sentiment_propagation(spark, odd_dir)) == [
        (
            tag,
            len(scores[tag]),
            pytest.approx(initial[tag], abs=6e-10),
            pytest.approx(propagated[tag], abs=6e-10),
        )
        for tag in sorted(adjacency)
    ]


def reference_influence(statuses):
    posts = [
        post
        for post in plain.get_latest_posts(statuses)
        if post["account"] and post["reblog"]
    ]
    edges = [(post["account"]["acct"], post["reblog"]["acct"]) for post in posts]
    edges = [(src, dst) for src, dst in edges if None not in (src, dst) and src != dst]
    handles = sorted({handle for edge in edges for handle in edge})
    weights = np.zeros((len(handles), len(handles)))
    for src, dst in edges:
        weights[handles.index(dst), handles.index(src)] += 1
    transitions = np.where(weights.any(axis=0), weights, 1.0)
    ranks = np.linalg.solve(
        np.eye(len(handles)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(handles), 0.15),
    )
    return [
        (handle, in_degree, pytest.approx(rank / len(handles), rel=0.01))
        for handle, in_degree, rank in zip(handles, weights.sum(axis=1), ranks)
    ]


def test_influence_matches_reference_on_typical_feed(spark, typical_dir):
    influences = sorted_rows(graphs.account_influence(spark, typical_dir))
    assert influences == reference_influence(read_rows(typical_dir, "statuses"))
    assert sum(influence for *_, influence in influences) == pytest.approx(1)


def test_influence_matches_reference_on_edge_case_feed(
    spark, either_join, odd_tables, odd_dir
):
    assert sorted_rows(graphs.account_influence(spark, odd_dir)) == reference_influence(
        odd_tables["statuses"]
    )


def test_influence_propagates_from_hub_through_chain_to_cycle(spark):
    hub = [(f"fan{n}", "c0") for n in range(60)]
    chain = [(f"c{n}", f"c{n + 1}") for n in range(9)]
    edges = [*hub, *chain, ("c9", "c8"), ("x", "y")]
    statuses = [
        make_status(n, account={"acct": src}, reblog={"acct": dst})
        for n, (src, dst) in enumerate(edges)
    ]
    assert sorted_rows(
        account_influence(make_input_df(spark, "statuses", statuses))
    ) == reference_influence(statuses)


def test_detects_planted_communities_despite_shared_hub_hashtag(spark, either_join):
    rng, topics = random.Random(2), "abcd"
    tag_lists = [
        [f"{topic}{n}" for n in rng.sample(range(8), 3)] + ["popular"]
        for topic in topics
        for _ in range(60)
    ]
    graph = build_graph(
        spark,
        make_tagged_statuses(
            [*tag_lists, ["a1", "a2", "a_rare", "popular"], ["x1", "x2"], ["y"]]
        ),
    )
    rows = [
        row for row in sorted_rows(hashtag_communities(graph)) if row[0] != "popular"
    ]
    assert len(rows) == 36
    assert (
        len({(hashtag[0], community) for hashtag, _, community, _ in rows})
        == len({row[2] for row in rows})
        == 6
    )


def test_communities_have_high_modularity_on_typical_feed(spark, typical_dir):
    rows = sorted_rows(graphs.hashtag_communities(spark, typical_dir))
    community = {hashtag: label for hashtag, _, label, _ in rows}
    adjacency = plain.neighbours(read_rows(typical_dir, "statuses"), min_together=1)
    assert [row[0] for row in rows] == sorted(adjacency)
    assert {label: size for *_, label, size in rows} == Counter(community.values())

    volumes, internal_weight = Counter(), 0
    for hashtag, neighbours in adjacency.items():
        volumes[community[hashtag]] += sum(neighbours.values())
        internal_weight += sum(
            count
            for node, count in neighbours.items()
            if community[node] == community[hashtag]
        )
    assert (
        internal_weight / volumes.total()
        - sum((volume / volumes.total()) ** 2 for volume in volumes.values())
        > 0.5
    )
