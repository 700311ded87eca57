"""Broadcast and partitioning decisions based on optimizer size estimates, without running a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

# The minimum file split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 1024**2


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether `df` is within Spark's auto-broadcast threshold, so a join needs no shuffle."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition `df` across all cores if it is too small to produce one scan task per core.

    Claims compress about 20:1, so even a few megabytes are expensive to process on one core. Large
    inputs are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if _estimate_size_bytes(df) >= n_cores * _MIN_SPLIT_BYTES / 2:
        return df
    return df.repartition(n_cores, key)
