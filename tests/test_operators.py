"""Tests for the skew join, running total and graph operators against naive implementations."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    lead,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
)

from formtally.operators.graphs import connected_components, resolve_forest
from formtally.operators.running import running_totals
from formtally.operators.skew import join_salted
from tests.tables import collect_sorted_rows


@pytest.fixture
def lopsided(cluster_like):
    """Return a skewed DataFrame (50% one hot key, 25% null keys) and a lookup table."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id END AS key"
    )
    skewed_df = cluster_like.range(4000).selectExpr("id", key_expr)
    return skewed_df, cluster_like.range(2000).selectExpr("id AS key", "-id AS found")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(lopsided, how):
    skewed_df, lookup_df = lopsided
    salted_df = join_salted(
        skewed_df, lookup_df, "key", how, spread_by="id", rows_per_slice=50
    )
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)


def test_salted_join_distributes_hot_and_null_keys_across_partitions(lopsided):
    skewed_df, lookup_df = lopsided
    joined_df = join_salted(
        skewed_df, lookup_df, "key", "left", spread_by="id", rows_per_slice=50
    )
    row_counts = Counter(
        map(tuple, joined_df.select("key", spark_partition_id()).collect())
    )
    assert max(count for (key, _), count in row_counts.items() if key == 0) < 2000 / 2
    assert (
        max(count for (key, _), count in row_counts.items() if key is None) < 1000 / 2
    )


def test_running_totals_match_window_functions(cluster_like):
    df = cluster_like.range(3000).selectExpr(
        "IF(id % 4 = 0, id % 40, 20) AS owner", "id AS time", "hash(id) % 3 AS change"
    )
    totals_df = running_totals(
        df, ["owner"], ["time"], {"place": lit(1), "total": "change"}, {"until": "time"}
    )
    window = Window.partitionBy("owner").orderBy("time")
    window_exprs = [row_number(), F.sum("change"), lead("time")]
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df.select("*", *(expr.over(window) for expr in window_exprs))
    )


def path_to_root(parents, node):
    """Return the node and its ancestors, or None if the path contains a cycle."""
    path = [node]
    while parents[path[-1]] in parents:
        if len(path) > len(parents):
            return None
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("depth", [1, 8, 300])
def test_forest_resolution_and_subtree_sums_match_naive_traversal(spark, depth):
    parents = {0: None, **{node: node - 1 for node in range(1, depth + 1)}}
    parents |= {1000: -1, **dict.fromkeys(range(1001, 1200), 1000)}
    parents |= {2000: 2000, 2001: 2002, 2002: 2003, 2003: 2001, 2004: 2003, 2005: 2004}
    paths = {node: path_to_root(parents, node) for node in sorted(parents)}

    forest = resolve_forest(
        spark.createDataFrame(list(parents.items()), "node long, parent long")
    )
    assert collect_sorted_rows(forest.nodes) == [
        (node, path[-1], len(path) - 1) if path else (node, None, None)
        for node, path in paths.items()
    ]
    assert len(forest.jumps) <= depth.bit_length() + 1

    expected = Counter()
    for node, path in paths.items():
        expected.update({(ancestor, node % 2): node + 1 for ancestor in path or ()})
    amounts_df = forest.nodes.selectExpr(
        "node", "node % 2 AS parity", "node + 1 AS amount"
    )
    sums = collect_sorted_rows(forest.subtree_sums(amounts_df, ["parity"], ["amount"]))
    assert sums == sorted((*key, amount) for key, amount in expected.items())


def test_connected_components_match_naive_set_union(cluster_like):
    rng = random.Random(3)
    chain_edges = [(node, node + 1) for node in range(200)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    random_edges = [tuple(rng.sample(range(2000, 2200), 2)) for _ in range(110)]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges]
    expected = {}
    for a, b in edges:
        merged = expected.get(a, frozenset([a])) | expected.get(b, frozenset([b]))
        expected.update(dict.fromkeys(merged, merged))

    components_df = connected_components(
        cluster_like.createDataFrame([*edges, (7, 7)], "a long, b long")
    )
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == sorted(
        map(sorted, set(expected.values()))
    )
    assert all(component in nodes for component, nodes in members)
