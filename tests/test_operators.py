"""Test the ordering, skew, graph and similarity operators against brute-force references."""

import itertools
import random

import pyarrow as pa
import pytest

from claimdock.operators.graphs import connected_components, resolve_roots
from claimdock.operators.grouping import rollup_counts
from claimdock.operators.joins import salted_join
from claimdock.operators.ordering import total_before
from claimdock.operators.similarity import find_similar_sets
from tests.compare import assert_rows_equal, to_tuples


def make_df(spark, columns, rows):
    table = pa.Table.from_pylist(
        [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )
    return spark.createDataFrame(table)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(cramped, how):
    skewed_df = make_df(
        cramped, "id key", enumerate([1] * 30 + [None] * 9 + [2] * 9 + [3, 4])
    )
    lookup_df = make_df(
        cramped, "key label", [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (5, "e")]
    )
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert_rows_equal(
        salted_join(skewed_df, lookup_df, ["key"], how, ["id"]), to_tuples(expected_df)
    )


def test_salted_join_distributes_hot_key_across_partitions(cramped):
    skewed_df = cramped.range(1000).selectExpr("7 as key", "id")
    joined_df = salted_join(
        skewed_df, make_df(cramped, "key", [(7,), (8,)]), ["key"], "inner", ["id"]
    )
    partition_counts = (
        joined_df.selectExpr("spark_partition_id() as task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 1000
    assert max(row["count"] for row in partition_counts) < 700


def test_running_totals_over_sparse_keys(cramped):
    rng = random.Random(0)
    rows = sorted((rng.getrandbits(62) - 2**61, rng.randrange(9)) for _ in range(200))
    totals = itertools.accumulate((size for _, size in rows), initial=0)
    actual_df = total_before(
        make_df(cramped, "id size", rng.sample(rows, 200)), [], ["id"], "size"
    )
    assert_rows_equal(
        actual_df, ((*row, total) for row, total in zip(rows, totals, strict=False))
    )


def test_resolve_roots_follows_long_chains_and_excludes_cycles(cramped):
    rng = random.Random(0)
    parents = {node: node + 1 for node in range(70)}
    parents |= {node: 5 for node in range(100, 130)}
    parents |= {200: 200, 201: 200, 210: 211, 211: 212, 212: 210}
    parents |= {node: rng.randrange(300, 420) for node in range(300, 400)}

    def find_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None

    expected = [
        (node, *root_and_depth)
        for node in parents
        if (root_and_depth := find_root(node))
    ]
    assert_rows_equal(
        resolve_roots(make_df(cramped, "node target", parents.items())), expected
    )


def test_connected_components_span_long_paths(cramped):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    pairs = [*itertools.pairwise(path), *((199, node) for node in range(100, 130))]
    pairs += [tuple(rng.sample(range(200, 300), 2)) for _ in range(60)]
    component_ids = {node: node for pair in pairs for node in pair}
    for _, (a, b) in itertools.product(component_ids.copy(), pairs):
        component_ids[a] = component_ids[b] = min(component_ids[a], component_ids[b])
    edges_df = make_df(
        cramped, "high low", [(max(pair), min(pair)) for pair in pairs * 2]
    )
    assert_rows_equal(
        connected_components(edges_df),
        (item for item in component_ids.items() if item[0] != item[1]),
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(0)
    base_sets = [rng.sample(range(1, 300), size) for size in (1, 2, 4, 5, 10, 10, 40)]
    sets = {
        f"s{i:02}": {0, *(item for item in rng.choice(base_sets) if rng.random() < 0.9)}
        | set(rng.sample(range(300, 900), rng.choice([0, 0, 1, 3])))
        for i in range(80)
    }
    expected = [
        (a, b, len(sets[a]), len(sets[b]), similarity)
        for a, b in itertools.combinations(sets, 2)
        if (similarity := len(sets[a] & sets[b]) / len(sets[a] | sets[b])) >= threshold
    ]
    members = [(name, item) for name, items in sets.items() for item in items]
    assert_rows_equal(
        find_similar_sets(make_df(spark, "name item", members * 2), threshold), expected
    )


def test_rollup_of_empty_input_returns_grand_total(spark):
    assert_rows_equal(
        rollup_counts(spark.range(0), {"id": "one"}, n="count(*)"), [("all", None, 0)]
    )
