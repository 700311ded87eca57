"""Aggregation helpers that reduce on the map side first, so hot keys do not cause skew."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def aggregate(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by `keys` and compute `aggregates`, both given as SQL expressions."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, aggregates))


def get_max_id(df: DataFrame, column: str) -> int:
    """Return the high-water mark for new ids: the maximum of `column`, or 0 if there is none."""
    return df.selectExpr(f"coalesce(max({column}), 0)").first()[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation can replace a chain of outer joins with a single shuffle of
    partial aggregates.
    """
    return functools.reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int = 1
) -> DataFrame:
    """Return the first `n` rows for each key, with the row number in `place`.

    Spark applies the limit in every map task before the shuffle, so a hot key sends at most `n`
    rows per task.
    """
    row_number = f"row_number() over (partition by {', '.join(keys)} order by {order_by}) as place"
    return df.selectExpr("*", row_number).filter(f"place <= {n}")


def rollup_counts(df: DataFrame, levels: Mapping[str, str], **counts: str) -> DataFrame:
    """Roll up `counts` over `levels`, which maps each grouping column to its level name.

    The `level` column distinguishes totals from null keys. The 'all' level is present even when
    the input is empty.
    """
    level_names = [*reversed(levels.values()), "all"]
    level = f"array{tuple(level_names)}[bit_count(grouping_id())] as level"
    measures = (expr(f"{count} as {name}") for name, count in counts.items())
    totals = df.rollup(*levels).agg(expr(level), *measures)
    return aggregate(
        union_all([totals, df.sparkSession.sql("select 'all' as level")]),
        ["level", *levels],
        *(f"coalesce(max({name}), 0) as {name}" for name in counts),
    )
