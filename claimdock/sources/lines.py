"""Read files stored as a table of physical lines: `(file_id, line_no, line_bytes)`."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame

from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.operators.records import (
    assemble_records,
    decode_lines,
    concat_lines,
    link_records,
    compute_line_spans,
    split_texts,
)
from claimdock.operators.sizing import is_broadcastable
from claimdock.scratch import stage, stage_with_counts
from claimdock.settings import NAMED_FILES, PART_BYTES

_SIZE_BYTES_AGG = "sum(length(line_bytes)) as size_bytes"


class LineScan:
    """Scans the files in a line table, optionally restricted to those in `listing`.

    The lines are read twice: once to compute file statistics, and once to split them into records.
    """

    def __init__(self, lines: DataFrame, listing: DataFrame | None = None):
        self._lines = lines
        self._listing = listing
        self._sizes: DataFrame | None = None
        self._may_have_large = True

    @functools.cached_property
    def files(self) -> DataFrame:
        """One row per file, with `size_bytes`, `read_failure` and `first_bad_line`."""
        bad_line_agg = "min(bad_line) as first_bad_line"
        lines = self._lines
        if self._listing is not None and is_broadcastable(
            file_ids := self._listing.select("file_id")
        ):
            lines = lines.join(file_ids, "file_id", "semi")
        file_stats = aggregate(
            decode_lines(lines), ["file_id"], _SIZE_BYTES_AGG, bad_line_agg
        )
        files, n_large = stage_with_counts(file_stats, self._is_large)
        self._sizes, self._may_have_large = files, n_large > 0
        if self._listing is not None:
            files = self._listing.join(files, "file_id", "left")
        return files.selectExpr(
            "* except (size_bytes)",
            "coalesce(size_bytes, 0) as size_bytes",
            "if(first_bad_line is null, null, 'undecodable') as read_failure",
        )

    def records(self, record_length: int, files: DataFrame | None = None) -> DataFrame:
        """Return the records of decodable files, with their header links and listing columns.

        Pass `files` to override the listing with a subset or extra columns. A small file needs one
        shuffle and is split as a single string. A large file is distributed across tasks, which
        compute line offsets, assemble the records and then link them to their headers.
        """
        files = self._listing if files is None else files
        large_file_ids = self._large_ids(files)
        if not large_file_ids:
            return _split_small_files(self._lines, files, record_length)
        if len(large_file_ids) > NAMED_FILES.of(self._lines.sparkSession):
            lines = self._lines
            if files is not None:
                file_ids = files.select("file_id")
                lines = salted_join(lines, file_ids, ["file_id"], "semi", ["line_no"])
            return _split_large_files(lines, files, record_length)
        is_large = (
            f"file_id in ({', '.join(f'{file_id}L' for file_id in large_file_ids)})"
        )
        small_file_records = _split_small_files(
            self._lines.filter(f"not {is_large}"), files, record_length
        )
        return small_file_records.unionByName(
            _split_large_files(self._lines.filter(is_large), files, record_length)
        )

    @property
    def _is_large(self) -> str:
        return f"size_bytes > {PART_BYTES.of(self._lines.sparkSession)}"

    def _large_ids(self, files: DataFrame | None) -> list[int]:
        """Return the IDs of the `files` that are too large to fit in one row.

        Collects at most `NAMED_FILES` + 1 IDs, enough to detect that the limit is exceeded.
        """
        if not self._may_have_large:
            return []
        sizes = (
            aggregate(self._lines, ["file_id"], _SIZE_BYTES_AGG)
            if self._sizes is None
            else self._sizes
        )
        large_files = sizes.filter(self._is_large)
        if files is not None:
            large_files = large_files.join(files, "file_id", "semi")
        return [
            row.file_id
            for row in large_files.take(NAMED_FILES.of(large_files.sparkSession) + 1)
        ]


def _split_large_files(
    lines: DataFrame, files: DataFrame | None, record_length: int
) -> DataFrame:
    return link_records(
        stage(assemble_records(compute_line_spans(lines), record_length)), files
    )


def _split_small_files(
    lines: DataFrame, files: DataFrame | None, record_length: int
) -> DataFrame:
    if files is None:
        return split_texts(concat_lines(lines), record_length)
    if validated := "read_failure" in files.columns:
        files = files.filter("read_failure is null")
    texts = concat_lines(lines.join(files, "file_id", "semi"), validated)
    # Hint the build side: the texts compress so well that the planner may estimate them as smaller.
    return split_texts(texts.join(files.hint("shuffle_hash"), "file_id"), record_length)
