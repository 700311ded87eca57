"""Uniform random shuffle of a table into shards of exact sizes.

Assigning each row to a random shard gives uneven shards, and numbering rows in random order needs a
global sort. Instead, as in Gustedt, "Randomized permutations in a coarse grained parallel
environment" (2003), we sample how many rows each partition sends to each target, permute each
partition, split it by those counts, and permute each target. All permutations are equally likely.

A target is a bounded-size block of a shard, so no task receives an entire large shard. The count
matrix is never materialized: each task derives its own row from the partition sizes and the seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, shiftright

from claimdock.llm.documents import pack_columns, unpack_columns
from claimdock.scratch import stage

# `monotonically_increasing_id` stores the row number in this many low bits, below the partition id.
_PARTITION_SHIFT = 33
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def draw_without_replacement(
    rng: np.random.Generator, group_sizes: np.ndarray, n: int
) -> np.ndarray:
    """Sample `n` items and return the count per group (a multivariate hypergeometric draw).

    NumPy's sampler is limited to a billion items. Here, items are added or removed with equal
    probability until the sample size is `n`, so by symmetry every subset is equally likely.
    """
    sample_counts = np.zeros_like(group_sizes)
    while remaining := n - int(sample_counts.sum()):
        pool = group_sizes - sample_counts if remaining > 0 else sample_counts
        sample_counts += np.sign(remaining) * rng.binomial(
            pool, abs(remaining) / pool.sum()
        )
    return sample_counts


def sample_transfer_counts(
    source_sizes: np.ndarray, target_sizes: np.ndarray, source_id: int, seed: int
) -> np.ndarray:
    """Sample how many rows one source partition sends to each target.

    The source range is bisected until one source remains, splitting the target capacities between
    the halves at each step. Each step uses the same seed for all sources, so counts are consistent.
    """
    start = 0
    end = len(source_sizes)
    capacities = target_sizes
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed % 2**64, start, end])
        left_counts = draw_without_replacement(
            rng, capacities, int(source_sizes[start:middle].sum())
        )
        if source_id < middle:
            end, capacities = middle, left_counts
        else:
            start = middle
            capacities = capacities - left_counts
    return capacities


def _assign_targets(
    df: DataFrame, source_sizes: np.ndarray, n_targets: int, seed: int
) -> Column:
    """Map each `place` to a target by splitting its permuted partition by the transfer counts."""
    broadcast_sizes = df.sparkSession.sparkContext.broadcast(source_sizes)
    base_size, remainder = divmod(int(source_sizes.sum()), n_targets)

    def assign_target_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        target_sizes = base_size + (np.arange(n_targets) < remainder)
        end_offsets = {}
        for batch in batches:
            partition_ids, row_numbers = np.divmod(
                batch.to_numpy(), 1 << _PARTITION_SHIFT
            )
            target_ids = np.empty(len(batch), np.int64)
            for source_id in np.unique(partition_ids).tolist():
                if source_id not in end_offsets:
                    end_offsets = {
                        source_id: sample_transfer_counts(
                            broadcast_sizes.value, target_sizes, source_id, seed
                        ).cumsum()
                    }
                mask = partition_ids == source_id
                target_ids[mask] = np.searchsorted(
                    end_offsets[source_id], row_numbers[mask], side="right"
                )
            yield pa.array(target_ids)

    return arrow_udf(assign_target_ids, "bigint")("place")


def _get_partition_sizes(permuted_df: DataFrame) -> np.ndarray:
    counts = dict(
        permuted_df.groupBy(shiftright("place", _PARTITION_SHIFT)).count().collect()
    )
    return np.array(
        [counts.get(i, 0) for i in range(max(counts, default=0) + 1)], np.int64
    )


def shuffle_into_shards(
    df: DataFrame, n_shards: int, seed: int = 0, block_rows: int = 32_768
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, the row's consecutive zero-based index in its shard.

    Shard sizes differ by at most one row, with larger shards first. Assignment ignores row
    contents, so duplicates and rows with nulls are assigned individually like any other row. The
    result is deterministic for the same seed, input partitions and configuration. Empty input gives
    no shards, and existing `shard` and `slot` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    permuted_df = stage(
        pack_columns(df, lot=f"xxhash64({seed}L, monotonically_increasing_id())")
        .sortWithinPartitions("lot")
        .selectExpr("row", "monotonically_increasing_id() as place")
    )
    source_sizes = _get_partition_sizes(permuted_df)
    n_rows = int(source_sizes.sum())
    # Targets are hash partitioned, so each task needs several of them to avoid skew.
    min_targets = max(
        n_rows // block_rows, 8 * int(df.sparkSession.conf.get(_SHUFFLE_PARTITIONS_KEY))
    )
    n_targets = n_shards * (min_targets // n_shards + 1)
    base_size, remainder = divmod(n_rows, n_targets)

    sort_keys = f"xxhash64({seed}L, place, 'again'), place"
    assigned_df = permuted_df.withColumn(
        "target", _assign_targets(df, source_sizes, n_targets, seed)
    ).selectExpr(
        "row",
        f"target % {n_shards} as shard",
        f"target div {n_shards} as block",
        f"row_number() over (partition by target order by {sort_keys}) - 1 as number",
    )
    n_larger_blocks = f"({remainder} - shard + {n_shards - 1}) div {n_shards}"
    slot_sql = f"block * {base_size} + least(block, {n_larger_blocks}) + number"
    return unpack_columns(assigned_df, shard="int(shard)", slot=slot_sql)


def write_shards(df: DataFrame, folder: str, n_shards: int, seed: int = 0) -> None:
    """Write the shards as Parquet under `folder/shard=<n>`, with each file sorted by `slot`."""
    sharded_df = shuffle_into_shards(df, n_shards, seed).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.parquet(folder, partitionBy="shard")
