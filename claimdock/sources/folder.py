"""Read a folder of fixed-width files of any size, with or without line breaks.

Files are read in byte ranges, and their text is never shuffled. The first pass counts the
characters in each range to locate its first record. For files with multiple ranges, a second pass
finds the header that each range inherits. Only this small amount of per-range metadata is shuffled.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from claimdock.operators.grouping import aggregate
from claimdock.operators.joins import salted_join
from claimdock.operators.ordering import total_before
from claimdock.operators.records import propagate_headers, split_texts
from claimdock.scratch import stage, stage_with_counts, stage_with_metrics
from claimdock.settings import PART_BYTES
from claimdock.sources import file_tasks

IS_FAILED_PART = f"record = '{file_tasks.FAILED_PART_MARKER}'"

_MIN_TASK_BYTES = 1024**2
_MAX_TASK_BYTES = 128 * 1024**2

# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 64 * 1024


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder as `(file_name, file_path, modified_at, size_bytes)`, staged as a snapshot.

    `file_id` numbers the files from oldest to newest and is valid only within this listing.
    """
    single_partition_df = spark.range(0, 1, 1, 1)
    list_files = file_tasks.listing_batches
    entries = single_partition_df.mapInArrow(
        lambda _: list_files(folder), file_tasks.LISTING_SCHEMA
    )
    numbered = total_before(entries, [], ["modified_at", "file_name"])
    return stage(numbered.selectExpr("total_before + 1 as file_id", *entries.columns))


def stage_complete_files(
    files: DataFrame, records: DataFrame, partition_by: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Stage records, marking files with a failed part as unreadable and dropping their records."""
    staged, n_failed_parts = stage_with_metrics(
        records, f"count_if({IS_FAILED_PART})", partition_by=partition_by
    )
    if not n_failed_parts:
        return files, staged
    failed_files = stage(
        staged.filter(IS_FAILED_PART)
        .selectExpr("file_id", "'unreadable' as loss")
        .distinct()
    )
    updated_files = files.join(failed_files, "file_id", "left").selectExpr(
        "* except (read_failure, loss)", "coalesce(read_failure, loss) as read_failure"
    )
    return updated_files, salted_join(
        staged, failed_files, ["file_id"], "anti", ["rec_no"]
    )


def _estimate_task_count(listing: DataFrame) -> int:
    """Estimate the task count from file sizes, since Spark sees only the small listing rows."""
    cost_bytes = listing.selectExpr(
        f"coalesce(sum(size_bytes + {_OPEN_COST_BYTES}), 0)"
    ).first()[0]
    n_cores = listing.sparkSession.sparkContext.defaultParallelism
    return max(
        1, min(n_cores, cost_bytes // _MIN_TASK_BYTES), cost_bytes // _MAX_TASK_BYTES
    )


class FolderScan:
    """Measures listed files and splits them into records; `files` includes `read_failure`."""

    def __init__(self, listing: DataFrame):
        part_bytes = PART_BYTES.of(listing.sparkSession)
        self._n_tasks = _estimate_task_count(listing)
        parts = listing.selectExpr(
            "file_id",
            "file_path",
            "size_bytes",
            "unix_micros(modified_at) as modified_us",
            f"{part_bytes} as part_bytes",
            f"posexplode(sequence(0, greatest(size_bytes - 1, 0), {part_bytes})) as (block, first_byte)",
        )
        part_stats = file_tasks.with_task_result(
            self._spread(parts), "found", file_tasks.MEASURE_TYPE, file_tasks.measure
        )
        columns = (
            "file_id",
            "modified_us",
            "block",
            "first_byte",
            "part_bytes",
            "found.*",
        )
        self._parts, self._n_later_parts = stage_with_counts(
            part_stats.select(*columns), "block > 0"
        )
        read_failures = aggregate(
            self._parts, ["file_id"], "max(read_failure) as read_failure"
        )
        self.files = listing.join(read_failures, "file_id")

    def records(self, record_length: int, files: DataFrame | None = None) -> DataFrame:
        """Return the records of decodable files, with their header links and file columns.

        Pass `files` to override `self.files` with a version that has extra columns. Pass the result
        to `stage_complete_files`, since a file can still change while it is being read.
        """
        files = (self.files if files is None else files).filter("read_failure is null")
        parts = self._parts.selectExpr(
            "* except (read_failure)",
            "sum(n_chars) over (partition by file_id order by block) - n_chars as chars_before",
        ).join(files, "file_id")
        if self._n_later_parts == 0:
            link_exprs = ["header_rec_no", "header_number", "first_orphan"]
        else:
            multipart_records = self._cut(
                parts.filter("size_bytes > part_bytes"), record_length
            )
            inherited_headers = propagate_headers(multipart_records).withColumnRenamed(
                "first_orphan", "file_orphan"
            )
            parts = parts.join(inherited_headers, ["file_id", "block"], "left")
            link_exprs = [
                "coalesce(header_rec_no, header.rec_no) as header_rec_no",
                "coalesce(header_number, header.number) as header_number",
                "if(size_bytes > part_bytes, file_orphan, first_orphan) as first_orphan",
            ]
        records = self._cut(parts, record_length)
        return records.selectExpr(
            *files.columns, "rec_no", "record", "kind", *link_exprs
        )

    def _spread(self, parts: DataFrame) -> DataFrame:
        return parts.repartition(self._n_tasks, "file_id", "first_byte")

    def _cut(self, parts: DataFrame, record_length: int) -> DataFrame:
        """Split parts into records, numbered per file but linked to headers only within a part."""
        read_part = functools.partial(
            file_tasks.whole_records, record_length=record_length
        )
        texts = file_tasks.with_task_result(
            self._spread(parts), "text", "string", read_part
        )
        record_offset = f"(chars_before + {record_length - 1}) div {record_length}"
        return split_texts(texts, record_length).selectExpr(
            "* except (rec_no, header_rec_no)",
            f"rec_no + {record_offset} as rec_no",
            f"header_rec_no + {record_offset} as header_rec_no",
        )
