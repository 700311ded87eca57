"""Exact Jaccard similarity join of token sets, using PPJoin's prefix, length and positional filters.

See Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). When tokens are
sorted in a global order, rarest first, two similar sets must share a token in their prefixes.
Most false positives are then pruned using a 128-bit parity bitmap per set (Sandes et al., "Bitmap
filter", 2017): the bitmaps' Hamming distance is a lower bound on the symmetric difference size.

The input has `set_id` (increasing in corpus order), `size`, `parity_0`, `parity_1`, and `prefix`:
the prefix tokens, excluding leading tokens that occur in no other set. Tokens are packed into four
bytes each, since Parquet writes a single binary value much faster than a list.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from claimdock.llm.batches import sizes_to_offsets
from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.scratch import stage, staged_briefly

PARITY_COLUMNS = ("parity_0", "parity_1")

_TOKEN_BYTES = 4
_N_TOKENS_SQL = f"int(length(prefix) div {_TOKEN_BYTES})"

# Tuning parameters for the hot-key fast path. They do not affect which sets end up matched.
_N_BLOCKING_KEYS = 3
_HOT_KEY_SAMPLING = 8
_HOT_KEY_BLOCK_ROWS = 256
_NEIGHBOURS = 32


def prefix_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix length that guarantees a shared token with any similar set."""
    return (
        sizes * (threshold.denominator - threshold.numerator) // threshold.denominator
        + 1
    )


def pack_prefixes(tokens: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build the binary `prefix` column from concatenated 32-bit tokens and the prefix sizes."""
    offsets = (_TOKEN_BYTES * sizes_to_offsets(sizes)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(tokens.astype("<i4"))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _tokens(start_sql: str, n_tokens: int) -> str:
    """Return SQL for the bytes of up to `n_tokens` prefix tokens from zero-based `start_sql`."""
    return f"substring(prefix, {_TOKEN_BYTES} * ({start_sql}) + 1, {_TOKEN_BYTES * n_tokens})"


def _ceil_fraction(fraction: Fraction, expr: str) -> str:
    """Return SQL for `ceil(fraction * expr)` using integer arithmetic."""
    return f"(({expr}) * {fraction.numerator}L + {fraction.denominator - 1}) div {fraction.denominator}"


def _symmetric_difference_lower_bound(left: str, right: str) -> str:
    """Return SQL for a lower bound on the size of the symmetric difference of two sets."""
    return f"({' + '.join(f'bit_count({left}.{col} ^ {right}.{col})' for col in PARITY_COLUMNS)})"


def _find_hot_key_sets(sets_df: DataFrame) -> DataFrame:
    """Find sets with a hot blocking key (two adjacent prefix tokens) and assign bounded blocks."""
    positions_sql = f"sequence(greatest({_N_TOKENS_SQL} - {_N_BLOCKING_KEYS}, 1), greatest({_N_TOKENS_SQL} - 1, 1))"
    keyed_df = sets_df.selectExpr("*", f"explode({positions_sql}) as place").selectExpr(
        "* except (prefix, place)", f"xxhash64({_tokens('place - 1', 2)}) as crowd"
    )
    sampled_df = keyed_df.filter(f"xxhash64(set_id) % {_HOT_KEY_SAMPLING} = 0")
    hot_keys_df = stage(
        aggregate(sampled_df, ["crowd"], "count(*) as n").filter("n > 2")
    )
    n_blocks = f"n * {_HOT_KEY_SAMPLING} div {_HOT_KEY_BLOCK_ROWS} + 1"
    return salted_join(
        keyed_df, hot_keys_df, ["crowd"], "inner", ["set_id"]
    ).selectExpr("*", f"pmod(xxhash64(crowd, set_id), {n_blocks}) as block")


def _find_likely_pairs(sets_df: DataFrame) -> DataFrame:
    """Pair each hot-key set with its nearest neighbour in a small window of preceding sets.

    In a group of near-duplicates, this matches almost every member with one comparison each,
    whereas the full join would enumerate all pairs.
    """
    window_frame = (
        f"order by set_id rows between {_NEIGHBOURS} preceding and 1 preceding"
    )
    distance_sql = (
        f"{_symmetric_difference_lower_bound('own', 'other')} / (own.size + other.size)"
    )
    scored_sql = f"transform(others, other -> struct({distance_sql} as distance, other.set_id as set_id))"
    nearest_df = (
        _find_hot_key_sets(sets_df)
        .withColumn("own", struct("set_id", "size", *PARITY_COLUMNS))
        .selectExpr(
            "own",
            f"collect_list(own) over (partition by crowd, block {window_frame}) as others",
        )
        .filter("size(others) > 0")
        .selectExpr("own.set_id as later", f"array_min({scored_sql}) as nearest")
    )
    return aggregate(nearest_df, ["later"], "min(nearest).set_id as earlier")


def _explode_prefix_tokens(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per prefix token; `rest` counts the set's remaining tokens, inclusive."""
    token_sql = f"hash({_tokens('place', 1)}) as token"
    return (
        sets_df.selectExpr(
            "*",
            f"int({_ceil_fraction(threshold, 'size')} + {_N_TOKENS_SQL} - 1) as rest",
        )
        .selectExpr("*", f"explode(sequence(0, {_N_TOKENS_SQL} - 1)) as place")
        .selectExpr(
            token_sql,
            "set_id",
            "settled",
            "size",
            *PARITY_COLUMNS,
            "rest - place as rest",
        )
    )


def _find_candidate_pairs(tokens_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs that pass all filters and whose later set is still unmatched."""
    numerator = f"{threshold.numerator}L"
    denominator = f"{threshold.denominator}L"
    join_conditions = (
        "a.token = b.token",
        f"a.size * {denominator} >= b.size * {numerator} and b.size * {denominator} >= a.size * {numerator}",
        f"least(a.rest, b.rest) * ({denominator} + {numerator}) >= (a.size + b.size) * {numerator}",
        f"{_symmetric_difference_lower_bound('a', 'b')} * ({denominator} + {numerator}) "
        f"<= (a.size + b.size) * ({denominator} - {numerator})",
        "if(b.settled, b.set_id < a.set_id, (b.size, b.set_id) < (a.size, a.set_id))",
    )
    # The smaller set of a pair only needs a shorter prefix indexed. Already matched (`settled`) sets
    # never probe the index, so their full prefix is indexed for both larger and smaller sets to find.
    index_filter = (
        f"settled or rest >= {_ceil_fraction(2 * threshold / (1 + threshold), 'size')}"
    )
    probe_df = tokens_df.filter("not settled").alias("a")
    index_df = tokens_df.filter(index_filter).alias("b")
    return (
        probe_df.join(index_df.hint("merge"), F.expr(" and ".join(join_conditions)))
        .selectExpr(
            "greatest(a.set_id, b.set_id) as later",
            "least(a.set_id, b.set_id) as earlier",
        )
        .distinct()
    )


def find_earlier_matches(
    sets_df: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    n_batches: int,
) -> DataFrame:
    """Return one row for each set that is similar to an earlier set.

    `verify` takes candidate pairs `(later, earlier)` and returns a staged table with one row,
    keyed by `later`, for each set that has a true match among them. Tokens are joined in
    `n_batches` sequential batches to reduce peak disk usage.
    """
    sets_df = sets_df.filter("length(prefix) > 0").select(
        "set_id", "size", *PARITY_COLUMNS, "prefix"
    )
    fast_matches_df = verify(stage(_find_likely_pairs(sets_df)))
    match_flags_df = fast_matches_df.selectExpr("later as set_id", "true as settled")
    with staged_briefly(
        sets_df.join(match_flags_df, "set_id", "left").fillna(False, "settled")
    ) as flagged_df:
        tokens_df = _explode_prefix_tokens(flagged_df, threshold)
        candidate_dfs = [
            stage(
                _find_candidate_pairs(
                    tokens_df.filter(f"pmod(token, {n_batches}) = {batch_id}"),
                    threshold,
                )
            )
            for batch_id in range(n_batches)
        ]
    return fast_matches_df.unionByName(verify(union_all(candidate_dfs)))
