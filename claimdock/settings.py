"""Tuning settings that control how work is partitioned. They never affect results.

Each can be set per session as `spark.claimdock.<name>`.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting(NamedTuple):
    name: str
    default: int

    @property
    def key(self) -> str:
        return f"spark.claimdock.{self.name}"

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size in bytes of a file chunk processed as a single string.
PART_BYTES = Setting("partBytes", 16 * 1024**2)

# Maximum number of a group's rows in a single window partition.
BLOCK_ROWS = Setting("blockRows", 4096)

# Approximate number of characters per task when exploding text to one row per character.
TASK_CHARS = Setting("taskChars", 2_000_000)

# Join keys with more rows than this are treated as skewed and spread across tasks.
HOT_KEY_ROWS = Setting("hotKeyRows", 2000)

# Maximum size in 64-bit words of an ID bitmap that is broadcast.
BITMAP_WORDS = Setting("bitmapWords", 1_000_000)

# Maximum number of large files a plan lists by ID. Above this, all files are treated as large.
NAMED_FILES = Setting("namedFiles", 10_000)

# A warehouse upsert table is compacted once it has this many commits.
MAX_VERSIONS = Setting("maxVersions", 8)
