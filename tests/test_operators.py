"""Test the generic operators against brute-force results on small datasets."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.operators import cooccurrence
from chartlake.operators.communities import detect_communities
from chartlake.operators.components import connected_components
from chartlake.operators.joins import join_on_keys
from chartlake.operators.quantiles import exact_quantiles
from chartlake.operators.sequences import build_scd2_versions
from chartlake.operators.similarity import nearest_sets
from tests.building import at
from tests.comparing import collect_rows


def make_memberships(spark, item_sets: dict, key_col: str):
    rows = [(key, item) for key, items in item_sets.items() for item in items]
    return spark.createDataFrame(rows, f"{key_col} string, item string")


def test_join_on_keys_is_null_safe(spark):
    df = spark.createDataFrame([(None, 1), ("", 2), ("a", 3)], "key string, n int")
    lookup_df = spark.createDataFrame(
        [(None, "null"), ("", "empty")], "key string, label string"
    )
    joined_df = join_on_keys(df, lookup_df, ["key"], "left")
    assert collect_rows(joined_df) == [
        ("", 2, "empty"),
        ("a", 3, None),
        (None, 1, "null"),
    ]


@pytest.mark.parametrize("accuracy", [20, 100, 10_000])
def test_quantiles_are_exact_regardless_of_approximation_accuracy(spark, accuracy):
    rng = np.random.default_rng(1)
    groups = {
        "smooth": rng.lognormal(size=30_001),
        "ties": rng.integers(0, 3, 5_000).astype(float),
        "halves": np.repeat([1.0, 9.0], 400),
        "sorted": np.arange(accuracy + 1.0),
        None: np.array([4.0]),
    }
    rows = [(key, float(value)) for key, values in groups.items() for value in values]
    rows += [("smooth", None), ("nulls", None)]
    df = spark.createDataFrame(rows, "key string, x double")
    probabilities = {"least": 0, "median": 0.5, "p90": 0.9, "most": 1}
    result = exact_quantiles(df, ["key"], F.col("x"), probabilities, accuracy).collect()
    assert {row[0]: list(row[1:]) for row in result} == {
        key: pytest.approx(np.quantile(group, list(probabilities.values())), rel=1e-12)
        for key, group in groups.items()
    }


def test_scd2_versions_span_minute_boundaries(spark):
    rng, rows, expected = random.Random(1), [], []
    for key, change_prob in enumerate([0, 0.05, 0.3, 0.9]):
        title, events = None, []
        for seconds in sorted(rng.sample(range(60 * 20), 90)):
            title = (
                rng.choice([None, "x", "y"]) if rng.random() < change_prob else title
            )
            events.append((key, at(1, seconds / 3600), title))
        changes = [
            next(group)
            for _, group in itertools.groupby(events, key=lambda row: row[2])
        ]
        starts = [*(row[1].replace(tzinfo=None) for row in changes), None]
        expected += [
            (key, n + 1, row[2], starts[n], starts[n + 1])
            for n, row in enumerate(changes)
        ]
        rows += events
    df = spark.createDataFrame(rows, "key int, seen_at timestamp, title string")
    assert (
        collect_rows(build_scd2_versions(df, "key", "seen_at", ["title"])) == expected
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(300), 300)
    star = [(1_000, leaf) for leaf in range(500, 600)]
    cycle = [
        (2_000, 2_001),
        (2_001, 2_002),
        (2_002, 2_000),
        (2_000, 2_001),
        (3_000, 3_000),
    ]
    edges_df = spark.createDataFrame(
        [*itertools.pairwise(chain), *star, *cycle], "a int, b int"
    )
    assert dict(collect_rows(connected_components(edges_df))) == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(501, 600), 1_000], 500),
        **dict.fromkeys([2_001, 2_002], 2_000),
    }


@pytest.fixture(scope="module")
def baskets() -> dict[str, list[str]]:
    rng = random.Random(1)
    shared = [f"t{number}" for number in range(25)]
    sampled = {
        f"b{n}": rng.sample(shared, rng.randrange(1, 12)) + [f"own{n}"]
        for n in range(30)
    }
    return sampled | {
        "copy": sampled["b0"],
        "alone": ["solo"],
        "private": ["p1", "p2", "p3"],
    }


@pytest.mark.parametrize("tile_size", [1, 3, 64])
def test_pairs_are_counted_once_regardless_of_tile_size(spark, baskets, tile_size):
    expected = Counter(
        pair
        for items in baskets.values()
        for pair in itertools.combinations(sorted(items), 2)
    )
    counts_df = cooccurrence.count_pairs(
        make_memberships(spark, baskets, "basket"), tile_size
    )
    assert collect_rows(counts_df) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_neighbour_counts_include_single_basket_items(spark, baskets):
    expected = {
        item: len(set().union(*(items for items in baskets.values() if item in items)))
        - 1
        for item in itertools.chain(*baskets.values())
    }
    counts_df = cooccurrence.neighbour_counts(
        make_memberships(spark, baskets, "basket")
    )
    assert dict(collect_rows(counts_df)) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_pagerank_matches_power_iteration(spark, baskets, broadcast_bytes):
    items = sorted(
        {item for members in baskets.values() if len(members) > 1 for item in members}
    )
    adjacency = np.zeros((len(items), len(items)))
    for members in baskets.values():
        for src, dst in itertools.permutations(members, 2):
            adjacency[items.index(src), items.index(dst)] += 1
    scores = np.full(len(items), 1 / len(items))
    for _ in range(7):
        scores = 0.2 / len(items) + 0.8 * adjacency @ (scores / adjacency.sum(axis=0))
    memberships_df = make_memberships(spark, baskets, "basket")
    ranks_df = cooccurrence.pagerank(memberships_df, 7, 0.8, broadcast_bytes)
    assert dict(collect_rows(ranks_df)) == pytest.approx(
        dict(zip(items, scores)), rel=1e-10
    )


def test_communities_split_at_low_weight_edge(spark):
    cliques = ["abcde", "fghij", "xy"]
    edges = [
        (*pair, 5) for clique in cliques for pair in itertools.combinations(clique, 2)
    ]
    edges_df = spark.createDataFrame(
        [*edges, ("a", "f", 1)], "a string, b string, weight bigint"
    )
    communities = (
        detect_communities(edges_df)
        .groupBy("group")
        .agg(F.collect_list("node"))
        .collect()
    )
    assert sorted("".join(sorted(nodes)) for _, nodes in communities) == cliques


def run_community_detection(
    spark, edges: list[tuple[int, int]]
) -> tuple[dict[int, int], float]:
    """Return the node-to-community mapping and its modularity."""
    edges_df = spark.createDataFrame(
        [(*edge, 2) for edge in edges], "a int, b int, weight bigint"
    )
    labels = dict(collect_rows(detect_communities(edges_df), "node", "group"))
    volumes = Counter(labels[node] for edge in edges for node in edge)
    expected = sum((volume / volumes.total()) ** 2 for volume in volumes.values())
    return (
        labels,
        np.mean([labels[src] == labels[dst] for src, dst in edges]) - expected,
    )


def test_communities_recover_sparse_clusters_and_merge_isolated_pairs(spark):
    rng = random.Random(1)
    clusters = [
        list(itertools.combinations(range(n, n + 100), 2)) for n in range(0, 1_000, 100)
    ]
    isolated_pairs = [(node, node + 1) for node in range(1_000, 1_800, 2)]
    edges = [pair for cluster in clusters for pair in rng.sample(cluster, 300)]
    labels, modularity = run_community_detection(spark, edges + isolated_pairs)
    assert modularity > 0.9
    assert all(labels[src] == labels[dst] for src, dst in isolated_pairs)


def test_communities_have_high_modularity_on_long_chain(spark):
    assert run_community_detection(spark, list(itertools.pairwise(range(600))))[1] > 0.9


def test_nearest_sets_handles_many_duplicate_sets(spark):
    item_sets = {f"copy{number}": "abcde" for number in range(200)}
    item_sets |= {"near": "abcdefg", "apart": "vwxyz", "small": "abcd"}
    nearest_df = nearest_sets(make_memberships(spark, item_sets, "owner"), 5)
    nearest = {row.owner: row for row in nearest_df.collect()}
    assert nearest.pop("apart")[1:] == (None, None)
    assert nearest.pop("near").jaccard == pytest.approx(5 / 7)
    assert len(nearest) == 200
    assert all(
        row.jaccard == 1 and row.neighbour != row.owner for row in nearest.values()
    )
