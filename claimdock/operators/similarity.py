"""An exact Jaccard set-similarity join that avoids an all-pairs comparison.

Uses prefix filtering (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection",
2008): with items ordered by ascending frequency, two sets of similarity `t` share an item within
the first `1 - t` of each. Frequent items sort last, so they do not generate candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage

# Items are bucketed into this many ranks per doubling of their frequency. This coarse ordering
# avoids sorting even large sets: item counts per rank determine where a set's prefix ends.
_RANKS_PER_DOUBLING = 1024


def _assign_representatives(members: DataFrame) -> DataFrame:
    """Return `(name, size, model)`; sets with equal 128-bit hash sums share a representative `model`."""
    hash_sums = (
        f"sum(cast(xxhash64({seed}, item) as decimal(28, 0)))" for seed in (1, 2)
    )
    sets = aggregate(
        members, ["name"], "count(*) as size", f"array({', '.join(hash_sums)}) as print"
    )
    representatives = aggregate(sets, ["size", "print"], "min(name) as model")
    return stage(
        salted_join(sets, representatives, ["size", "print"], "inner", ["name"]).drop(
            "print"
        )
    )


def _rank_shared_items(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Return `(name, size, item, rank)` for each representative's items that occur in multiple sets."""
    shared_counts = aggregate(members, ["item"], "count(*) as n").filter("n > 1")
    ranks = shared_counts.selectExpr(
        "item",
        f"int(log2(n)) * {_RANKS_PER_DOUBLING} + pmod(hash(item), {_RANKS_PER_DOUBLING}) as rank",
    )
    ranked = stage(salted_join(members, ranks, ["item"], "inner", ["name"]))
    representatives = sets.filter("name = model").drop("model")
    return stage(salted_join(ranked, representatives, ["name"], "inner", ["item"]))


def _find_candidate_pairs(shared_items: DataFrame, threshold: float) -> DataFrame:
    """Return representative pairs, smaller `a` and larger `b`, that pass the prefix and size filters.

    `n_left` counts a set's items at or after a rank, an upper bound on any overlap starting there.
    The overlap must cover a larger fraction of the smaller set, so its prefix can be shorter.
    """
    n_left_expr = "sum(n) over (partition by name order by rank desc) as n_left"
    prefix_ranks = (
        aggregate(shared_items, ["name", "size", "rank"], "count(*) as n")
        .selectExpr("* except (n)", n_left_expr)
        .filter(f"n_left >= {threshold} * size")
    )
    prefixes = stage(shared_items.join(prefix_ranks, ["name", "size", "rank"]))
    short_prefixes = prefixes.filter(
        f"n_left * (1 + {threshold}) >= 2 * {threshold} * size"
    )
    smaller = short_prefixes.selectExpr("item", "name as a", "size as n_a")
    larger = prefixes.selectExpr("item", "name as b", "size as n_b")
    return stage(
        salted_join(larger, smaller, ["item"], "inner", ["b"])
        .filter(f"(n_a, a) < (n_b, b) and n_a >= {threshold} * n_b")
        .drop("item")
        .distinct()
    )


def _find_similar_representatives(
    shared_items: DataFrame, threshold: float
) -> DataFrame:
    items_a, items_b = (
        shared_items.selectExpr(f"name as {side}", "item") for side in "ab"
    )
    candidate_items = salted_join(
        items_a,
        _find_candidate_pairs(shared_items, threshold),
        ["a"],
        "inner",
        ["item"],
    )
    overlaps = aggregate(
        candidate_items.join(items_b, ["b", "item"], "semi"),
        ["a", "b", "n_a", "n_b"],
        "count(*) as n",
    )
    return overlaps.filter(f"n >= {threshold} * (n_a + n_b - n)").selectExpr(
        "a", "b", "n / (n_a + n_b - n) as similarity"
    )


def _expand_duplicate_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Expand each pair of representatives into all pairs of the sets they represent.

    The fan-out can be very large, so rows are repartitioned across all cores between the two joins.
    """
    sets_a, sets_b = (
        sets.selectExpr(f"model as {side}", f"struct(name, size) as set_{side}")
        for side in "ab"
    )
    n_cores = sets.sparkSession.sparkContext.defaultParallelism
    expanded_a = salted_join(sets_a, pairs, ["a"], "inner", ["set_a"]).repartition(
        n_cores, "set_a"
    )
    return salted_join(expanded_a, sets_b, ["b"], "inner", ["set_a"]).filter(
        "a != b or set_a < set_b"
    )


def find_similar_sets(members: DataFrame, threshold: float) -> DataFrame:
    """Given `(name, item)` rows, return `(a, b, n_a, n_b, similarity)` for a < b meeting `threshold`."""
    members = stage(members.distinct())
    sets = _assign_representatives(members)
    self_pairs = sets.filter("name != model").selectExpr(
        "model as a", "model as b", "1d as similarity"
    )
    pairs = union_all(
        [
            _find_similar_representatives(_rank_shared_items(members, sets), threshold),
            self_pairs.distinct(),
        ]
    )
    return _expand_duplicate_pairs(stage(pairs), sets).selectExpr(
        "least(set_a, set_b).name as a",
        "greatest(set_a, set_b).name as b",
        "least(set_a, set_b).size as n_a",
        "greatest(set_a, set_b).size as n_b",
        "similarity",
    )
