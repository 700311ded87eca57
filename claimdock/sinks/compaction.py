"""Compact a table's small Parquet files into fewer, larger ones."""

from __future__ import annotations

import posixpath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from claimdock import filesystem

_TARGET_FILE_BYTES = 128 * 1024**2
_SMALL_FILE_BYTES = 16 * 1024**2

# A row group is the smallest unit a task can read, and claims compress at about 20:1.
_WRITE_OPTIONS = {"maxRecordsPerFile": 0, "parquet.block.size": _SMALL_FILE_BYTES}


class TableFileStats(NamedTuple):
    """The number and total size of a table's data files."""

    n_files: int
    n_bytes: int

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> TableFileStats:
        """Compute the stats from the file listing without opening any files."""
        files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
        return cls(*files.selectExpr("count(*)", "coalesce(sum(length), 0)").first())

    @property
    def is_compact(self) -> bool:
        return self.n_files <= 1 + self.n_bytes // _SMALL_FILE_BYTES


def _target_file_count(n_bytes: int, n_cores: int) -> int:
    """Return the output file count, allowing files below the target size to use idle cores.

    Each file is written by one task. Files keep a margin above the small-file threshold in case
    compaction shrinks them.
    """
    max_files = 1 + n_bytes // (_SMALL_FILE_BYTES * 5 // 4)
    return max(n_bytes // _TARGET_FILE_BYTES, min(n_cores, max_files))


def write_compacted(df: DataFrame, path: str, n_bytes: int) -> None:
    """Compact `df`, currently `n_bytes` on disk, into a new directory without a shuffle.

    Small files of a wide table are mostly footers, so compaction can shrink them substantially. If
    the output files end up too small, the write is repeated using the measured size.
    """
    spark = df.sparkSession
    while True:
        with filesystem.temporary_folder(
            spark, f"{posixpath.dirname(path)}/_attempt"
        ) as staging_dir:
            n_files = _target_file_count(n_bytes, spark.sparkContext.defaultParallelism)
            df.coalesce(n_files).write.options(**_WRITE_OPTIONS).parquet(
                staging_dir, "append"
            )
            output_stats = TableFileStats.of(spark, staging_dir)
            if output_stats.is_compact:
                filesystem.rename(spark, staging_dir, path)
                return
        n_bytes = output_stats.n_bytes
