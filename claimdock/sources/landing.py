"""Landing zones, backed by either a folder or tables that store a file listing and its lines."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from claimdock.sources import file_tasks
from claimdock.sources.folder import FolderScan, list_folder
from claimdock.sources.folder_watch import watch_folder
from claimdock.sources.lines import LineScan
from claimdock.sources.tables import read_table, stream_table


@dataclass(frozen=True)
class LandingFolder:
    """A landing zone backed by a folder.

    Senders must deliver each file atomically, by writing it elsewhere and renaming it.
    """

    spark: SparkSession
    folder: str
    archive_folder: str

    def listing(self) -> DataFrame:
        return list_folder(self.spark, self.folder)

    def arrivals(self) -> DataFrame:
        return watch_folder(self.spark, self.folder)

    def files_in(self, batch: DataFrame) -> None:
        """Return None: a micro-batch lists no files and only triggers a rescan of the folder."""

    def scan(self, files: DataFrame) -> FolderScan:
        return FolderScan(files)

    def archive(self, files: DataFrame) -> DataFrame:
        """Return the files moved to the archive; the moves run when the result is evaluated."""
        move_file = functools.partial(file_tasks.move_into, folder=self.archive_folder)
        repartitioned = files.repartition(
            self.spark.sparkContext.defaultParallelism, "file_name"
        )
        return file_tasks.with_task_result(
            repartitioned, "moved", "boolean", move_file
        ).filter("moved")


@dataclass(frozen=True)
class LandingTables:
    """A landing zone backed by the `landing_files` and `file_lines` tables in a data directory."""

    spark: SparkSession
    data_dir: str

    def listing(self) -> DataFrame:
        return read_table(self.spark, self.data_dir, "landing_files")

    def arrivals(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "landing_files")

    def files_in(self, batch: DataFrame) -> DataFrame:
        return batch

    def scan(self, files: DataFrame) -> LineScan:
        """Scan the lines of `files`, pushing down the `file_id` range to avoid a full scan."""
        min_id, max_id = files.selectExpr("min(file_id)", "max(file_id)").first()
        lines = read_table(self.spark, self.data_dir, "file_lines")
        return LineScan(
            lines.filter(f"file_id between {min_id or 0} and {max_id or 0}"), files
        )

    def archive(self, files: DataFrame) -> DataFrame:
        """Return `files` unchanged: with nothing to move, archiving only needs to be recorded."""
        return files


Landing = LandingFolder | LandingTables
Scan = FolderScan | LineScan
