"""Find all pairs of 64-bit fingerprints within a given Hamming distance using equi-joins.

When split into `distance // 2 + 1` segments, two fingerprints within the distance have at least one
segment that differs by at most one bit. Each distinct segment is indexed by its single-bit wildcard
variants, so joining on the variant finds exactly the segments that are one bit apart. Each such
pair of segments forms a bucket, as does each segment shared by multiple fingerprints. Only
fingerprints in the same bucket are compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage, stage_with_counts

N_BITS = 64


def _explode_masks(n_parts: int, bit_to_part: Callable[[int], int]) -> str:
    """Return SQL that emits one bitmask row for each of the `n_parts` parts of a fingerprint."""
    masks = (
        sum(1 << bit for bit in range(N_BITS) if bit_to_part(bit) == part)
        for part in range(n_parts)
    )
    signed_masks = (mask - (mask >> 63 << 64) for mask in masks)
    return f"explode(array({', '.join(f'{mask}L' for mask in signed_masks)})) as mask"


def _assign_segment_buckets(segments: DataFrame) -> DataFrame:
    """Assign distinct `(mask, segment, n)` rows to buckets, returning `(mask, segment, bucket)`."""
    bits = segments.selectExpr(
        "mask", "segment", f"explode(sequence(0, {N_BITS - 1})) as wildcard"
    )
    variants = bits.filter("getbit(mask, wildcard) = 1").selectExpr(
        "*", "segment & ~shiftleft(1L, wildcard) as variant"
    )
    # Each variant matches at most two segments, so this join has no hot keys. Force a sort-merge
    # join because the planner underestimates the exploded row count and might broadcast.
    join_keys = ["variant", "wildcard"]
    bit_set, bit_unset = (
        variants.filter(f"getbit(segment, wildcard) = {bit}") for bit in (1, 0)
    )
    neighbor_buckets = bit_set.join(
        bit_unset.hint("merge"), join_keys, "left_semi"
    ).selectExpr(
        "mask",
        "explode(array(variant, variant | shiftleft(1L, wildcard))) as segment",
        "xxhash64(variant, wildcard) as bucket",
    )
    exact_buckets = segments.filter("n > 1").selectExpr(
        "mask", "segment", "xxhash64(mask, segment) bucket"
    )
    return neighbor_buckets.unionByName(exact_buckets)


def _split_oversized_buckets(
    members: DataFrame, distance: int, bucket_rows: int
) -> DataFrame:
    """Split buckets larger than `bucket_rows` so that pairs within `distance` still share a bucket.

    By the pigeonhole principle, such a pair matches on at least one part of any split of the bits
    into `distance + 1` parts. Each pass groups the bits by the next base-`(distance + 1)` digit of
    their position, until the digits are exhausted.
    """
    n_parts, place_value, finalized = distance + 1, 1, []
    while place_value < N_BITS:
        sizes = aggregate(members, ["bucket"], "count(*) as n")
        oversized, n_oversized = stage_with_counts(
            sizes.filter(f"n > {bucket_rows}").select("bucket")
        )
        if not n_oversized:
            break
        finalized.append(
            salted_join(members, oversized, ["bucket"], "left_anti", ["fingerprint"])
        )
        members = stage(
            salted_join(members, oversized, ["bucket"], "left_semi", ["fingerprint"])
            .selectExpr(
                "*", _explode_masks(n_parts, lambda bit: bit // place_value % n_parts)
            )
            .selectExpr(
                "xxhash64(bucket, mask, fingerprint & mask) as bucket", "fingerprint"
            )
        )
        place_value *= n_parts
    return union_all([*finalized, members])


def find_pairs_within_distance(
    fingerprints: DataFrame, distance: int, bucket_rows: int = 1024
) -> DataFrame:
    """Return the `(high, low)` fingerprint pairs whose Hamming distance is at most `distance`.

    `fingerprints` must be a staged table of distinct `fingerprint` values. The output may contain
    duplicate pairs. `bucket_rows` only affects performance, not which pairs are found.
    """
    if not 0 <= distance < N_BITS:
        raise ValueError(f"the distance must be between 0 and {N_BITS - 1}")
    n_segments = distance // 2 + 1
    segments = fingerprints.selectExpr(
        "fingerprint",
        _explode_masks(n_segments, lambda bit: bit * n_segments // N_BITS),
    ).selectExpr("*", "fingerprint & mask as segment")
    buckets = stage(
        _assign_segment_buckets(
            stage(aggregate(segments, ["mask", "segment"], "count(*) as n"))
        )
    )
    members = salted_join(
        segments, buckets, ["mask", "segment"], "inner", ["fingerprint"]
    )
    members = stage(members.select("bucket", "fingerprint"))
    if n_segments > 1:
        members = _split_oversized_buckets(members, distance, bucket_rows)
    high, low = (
        members.withColumnRenamed("fingerprint", name) for name in ("high", "low")
    )
    within_distance = f"high > low and bit_count(high ^ low) <= {distance}"
    return high.join(low, "bucket").filter(within_distance).select("high", "low")
