"""Order-dependent aggregates that stay parallel regardless of group size.

A window over a whole file would send that file to a single task. Instead, each group is split into
blocks of consecutive rows. Each block is reduced to one row of partial aggregates, a window runs
over those rows only, and the aggregate of the preceding blocks is joined back to each block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimdock.operators.grouping import aggregate
from claimdock.scratch import stage, stage_with_counts
from claimdock.settings import BLOCK_ROWS

_PRECEDING_FRAME = 8
_UNBOUNDED_FRAME = "rows between unbounded preceding and 1 preceding"
_ALL = "rows between unbounded preceding and unbounded following"


class MergeableAggregate(NamedTuple):
    """An associative aggregate of `value`; `merge` combines two nullable partial results."""

    function: str
    value: str
    merge: str


def total(value: str) -> MergeableAggregate:
    return MergeableAggregate("sum", value, "coalesce({}, 0) + coalesce({}, 0)")


def max_aggregate(value: str) -> MergeableAggregate:
    return MergeableAggregate("max", value, "greatest({}, {})")


def lowest(value: str) -> MergeableAggregate:
    return MergeableAggregate("min", value, "least({}, {})")


def _over_clause(keys: Sequence[str], order_by: Sequence[str], frame: str) -> str:
    partition_clause = f"partition by {', '.join(keys)}" if keys else ""
    return f"over ({partition_clause} order by {', '.join(order_by)} {frame})"


def assign_blocks(df: DataFrame, position_col: str) -> DataFrame:
    """Add a `block` column that buckets `position_col` into fixed-width ranges."""
    return df.selectExpr(
        "*", f"{position_col} div {BLOCK_ROWS.of(df.sparkSession)} as block"
    )


def assign_quantile_blocks(df: DataFrame, position_col: str) -> DataFrame:
    """Add a `block` column like `assign_blocks`, for positions that may be sparse.

    Block boundaries are quantiles of all positions, so each block holds only a small fraction of
    the rows and no group has more blocks than there are quantiles.
    """
    spark = df.sparkSession
    n_ranges = _PRECEDING_FRAME * int(spark.conf.get("spark.sql.shuffle.partitions"))
    fractions = f"array({', '.join(f'{i / n_ranges}d' for i in range(n_ranges))})"
    quantiles = df.selectExpr(
        f"percentile_approx({position_col}, {fractions}, {10 * n_ranges})"
    )
    boundaries, block_rows = [], BLOCK_ROWS.of(spark)
    for boundary in quantiles.first()[0] or []:
        if not boundaries or boundary - boundaries[-1] >= block_rows:
            boundaries.append(boundary)
    if len(boundaries) < 2:
        return assign_blocks(df, position_col)
    # Binary search with one projection per bit. Do not use a SQL lambda: `block` is a join key, and
    # Spark may copy a key's lambda into a join that lacks the columns it references.
    df = df.selectExpr("*", "0 as block")
    for bit in reversed(range((len(boundaries) - 1).bit_length())):
        pivots = ", ".join(
            f"{boundary}L" for boundary in boundaries[1 << bit :: 2 << bit]
        )
        in_upper_half = f"if(get(array({pivots}), block) <= {position_col}, 1, 0)"
        df = df.selectExpr("* except (block)", f"2 * block + {in_upper_half} as block")
    return df


def aggregate_across_blocks(
    df: DataFrame,
    keys: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Per block, aggregate `before` over the group's preceding blocks and `overall` over all."""
    aggs = {**before, **overall}
    partials = aggregate(
        df,
        [*keys, "block"],
        *(f"{agg.function}({agg.value}) as _{name}" for name, agg in aggs.items()),
    )
    frames = dict.fromkeys(before, _UNBOUNDED_FRAME) | dict.fromkeys(overall, _ALL)
    window_exprs = (
        f"{agg.function}(_{name}) {_over_clause(keys, ['block'], frames[name])} as {name}"
        for name, agg in aggs.items()
    )
    return partials.selectExpr(*keys, "block", *window_exprs)


def aggregate_within_blocks(
    df: DataFrame,
    block_aggs: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Extend `aggregate_across_blocks` results to each row, dropping blocks not in `block_aggs`."""
    window = _over_clause([*keys, "block"], order_by, _UNBOUNDED_FRAME)
    windowed = df.selectExpr(
        "*",
        *(
            f"{agg.function}({agg.value}) {window} as _{name}"
            for name, agg in before.items()
        ),
    )
    partial_cols = ", ".join(f"{name}, _{name}" for name in before)
    # The window already partitions and sorts the rows as a sort-merge join requires.
    return windowed.join(block_aggs.hint("merge"), [*keys, "block"]).selectExpr(
        f"* except ({partial_cols})",
        *(
            f"{agg.merge.format(name, f'_{name}')} as {name}"
            for name, agg in before.items()
        ),
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: Mapping[str, MergeableAggregate],
    overall: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Add running and whole-group aggregates to a DataFrame that has a `block` column.

    Aggregates in `before` cover the group's preceding rows, excluding the current row. Aggregates
    in `overall` cover the whole group. Keys must not be null.
    """
    block_aggs = aggregate_across_blocks(df, keys, before, overall or {})
    return aggregate_within_blocks(df, block_aggs, keys, order_by, before)


def total_before(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value: str = "1"
) -> DataFrame:
    """Add `total_before`: the sum of `value` over the preceding rows, by default their count.

    `order_by` may be sparse or composite, since blocks come from range partitioning. The ranges are
    sampled, so they are staged to give both aggregation passes the same boundaries. Input that fits
    in one block skips the cross-block pass.
    """
    staged, n_rows = stage_with_counts(df)
    block_expr = "spark_partition_id() as block"
    if n_rows <= BLOCK_ROWS.of(df.sparkSession):
        window = _over_clause([*keys, "block"], order_by, _UNBOUNDED_FRAME)
        total_expr = f"coalesce(sum({value}) {window}, 0) as total_before"
        return (
            staged.coalesce(1)
            .selectExpr("*", block_expr)
            .selectExpr("* except (block)", total_expr)
        )
    partitioned = stage(
        staged.repartitionByRange(*order_by).selectExpr("*", block_expr)
    )
    return with_running_aggregates(
        partitioned, keys, order_by, {"total_before": total(value)}
    ).drop("block")
