"""Join strategies for tables with skewed keys or very wide rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from claimdock.operators.grouping import aggregate
from claimdock.operators.sizing import is_broadcastable
from claimdock.scratch import stage_with_counts
from claimdock.settings import BITMAP_WORDS, HOT_KEY_ROWS

_SAMPLED_PER_HOT_KEY = 20
_MAX_HOT_KEYS = 1_000
_MIN_SALTS = 64


def _find_hot_key_hashes(df: DataFrame, key_hash: str) -> list[int]:
    """Return hashes of the most frequent keys. They only affect partitioning, so sampling is safe."""
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_PER_HOT_KEY / threshold)
    sample = df.selectExpr(f"{key_hash} as key_hash").sample(fraction, seed=0)
    hot_keys = aggregate(sample, ["key_hash"], "count(*) as n").filter(
        f"n >= {threshold * fraction}"
    )
    return [row.key_hash for row in hot_keys.orderBy(desc("n")).take(_MAX_HOT_KEYS)]


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    may_broadcast: bool = True,
) -> DataFrame:
    """Join `df` to `lookup`, salting hot keys to distribute their rows across tasks.

    The result matches a regular inner, left, semi or anti join. Only the lookup rows of hot keys
    are replicated. `spread_by` names columns that distinguish rows with the same key; deriving the
    salt from them keeps it deterministic across task retries. The keys of `df` are read twice, so
    pass a materialized table rather than an expensive query. Disable `may_broadcast` if either side
    is much larger in memory than the planner estimates, for example because it has long arrays.
    """
    if not may_broadcast:
        lookup = lookup.hint("merge")
    elif is_broadcastable(lookup):
        return df.join(lookup, list(keys), how)
    # Cast before hashing: hashes depend on the data type, which may differ between the two sides.
    key_types = dict(df.select(*keys).dtypes)
    key_hash = (
        f"xxhash64({', '.join(f'try_cast({key} as {key_types[key]})' for key in keys)})"
    )
    hot_hashes = _find_hot_key_hashes(df, key_hash)
    if not hot_hashes:
        return df.join(lookup, list(keys), how)
    salt_buckets = max(
        _MIN_SALTS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_salts = f"if({key_hash} in ({', '.join(f'{h}L' for h in hot_hashes)}), {salt_buckets}, 1)"
    salted = df.selectExpr(
        "*", f"pmod(hash({', '.join(spread_by)}), {n_salts}) as _salt"
    )
    replicated = lookup.selectExpr("*", f"explode(sequence(0, {n_salts} - 1)) as _salt")
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def bitmap_semi_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Semi join on an integer key, avoiding a shuffle of the wide rows in `df` when possible.

    Ids are packed into 64-bit words, so sequential ids take about one bit each and can be broadcast.
    If the bitmap is too large, this falls back to a shuffle hash join, which still avoids a sort.
    """
    word_index = f"shiftright({key}, 6) as _word"
    bit_mask = f"shiftleft(1L, int({key} & 63))"
    bitmap, n_words = stage_with_counts(
        aggregate(ids, [word_index], f"bit_or({bit_mask}) as _bits")
    )
    join_hint = (
        "broadcast" if n_words <= BITMAP_WORDS.of(df.sparkSession) else "shuffle_hash"
    )
    joined = df.selectExpr("*", word_index).join(bitmap.hint(join_hint), "_word")
    return joined.filter(f"_bits & {bit_mask} != 0").drop("_word", "_bits")
