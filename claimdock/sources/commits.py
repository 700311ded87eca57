"""Commit log helpers shared by the warehouse's readers and writer."""

from __future__ import annotations

import bisect

from pyspark.sql import SparkSession

from claimdock import filesystem

# Subdirectories of a commit, in the order their tables are moved into place.
PARTS = APPENDS, REPLACEMENTS, UPSERTS = "appends", "replacements", "upserts"


def commit_folder(root: str, commit_no: int) -> str:
    return f"{str(root).rstrip('/')}/_commits/{commit_no}"


def count_commits(spark: SparkSession, root: str) -> int:
    """Return the number of commits.

    Commit numbers are contiguous, so a binary search avoids listing the full history.
    """

    def is_unused(commit_no: int) -> bool:
        return not filesystem.exists(spark, commit_folder(root, commit_no))

    upper_bound = 1
    while not is_unused(upper_bound - 1):
        upper_bound *= 2
    return bisect.bisect_left(
        range(upper_bound), True, lo=upper_bound // 2, key=is_unused
    )


def get_active_replacements_folder(spark: SparkSession, root: str) -> str | None:
    """Return the latest commit's replacements directory if its appends are in place, else None."""
    if n_commits := count_commits(spark, root):
        latest_commit_dir = commit_folder(root, n_commits - 1)
        if not filesystem.list_directory(spark, f"{latest_commit_dir}/{APPENDS}"):
            return f"{latest_commit_dir}/{REPLACEMENTS}"
    return None
