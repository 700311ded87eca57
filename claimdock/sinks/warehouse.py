"""A directory of Parquet tables updated together through sequentially numbered commits."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimdock import filesystem
from claimdock.layout import COMMIT_NO
from claimdock.settings import MAX_VERSIONS
from claimdock.sinks.compaction import TableFileStats, write_compacted
from claimdock.sinks.folders import new_folder, write_concurrently
from claimdock.sources.commits import (
    APPENDS,
    PARTS,
    REPLACEMENTS,
    UPSERTS,
    commit_folder,
    count_commits,
)
from claimdock.sources.tables import get_latest_versions, table_path

# Spark writes row by row, and the dictionaries for hundreds of columns do not fit in the CPU
# cache. Plain encoding is faster to write, and zstd compresses it to about the same size.
_WIDE_COLUMNS = 100
_WIDE_OPTIONS = {"parquet.enable.dictionary": "false", "compression": "zstd"}


def _write(path: str, rows: DataFrame) -> None:
    options = _WIDE_OPTIONS if len(rows.columns) > _WIDE_COLUMNS else {}
    rows.write.options(**options).parquet(path)


class Warehouse:
    """A table store in which commit `n` adds the partition `commit_no=n` to each table it modifies.

    A commit's tables are first published to `_commits/n` with one atomic rename, which is the commit
    point. They are then moved into place; after a crash, opening the warehouse completes any pending
    moves. If two writers open the same state, only one can commit. `read_table` switches to a
    replacement before the old table is moved. The old table is retained under
    `_commits/n/superseded`.
    """

    # No limit on commit size: tasks write in parallel and committing only requires renames.
    commit_rows = None

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas = {}
        self.n_commits = count_commits(spark, self.root)
        if self.n_commits:
            self._move_into_place(self.n_commits - 1)

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, table_path(self.root, table))

    def footprint(self, table: str) -> TableFileStats:
        return TableFileStats.of(self.spark, table_path(self.root, table))

    def read(self, table: str, start_commit: int = 0) -> DataFrame:
        """Read the rows appended to a table in or after `start_commit`."""
        return (
            self._read_commits(table)
            .filter(f"{COMMIT_NO} >= {start_commit}")
            .drop(COMMIT_NO)
        )

    def read_latest(self, table: str, keys: Sequence[str]) -> DataFrame:
        """Read the latest version of each row in an upsert table."""
        if self.n_commits == 1:
            return self.read(table)
        return get_latest_versions(self._read_commits(table), keys)

    def commit(
        self,
        appends: Mapping[str, DataFrame] | None = None,
        upserts: Mapping[str, DataFrame] | None = None,
        replacements: Mapping[str, DataFrame] | None = None,
        keys: Sequence[str] = (),
    ) -> None:
        """Atomically apply appends, upserts and full table replacements.

        Upserts match on `keys`, which defaults to the first column. Tables with many versions are
        compacted as part of the commit, so reads do not slow down as history grows.
        """
        changes = {
            APPENDS: appends or {},
            UPSERTS: {},
            REPLACEMENTS: dict(replacements or {}),
        }
        for name, rows in (upserts or {}).items():
            versions = filesystem.list_directory(
                self.spark, table_path(self.root, name)
            )
            if len(versions) < MAX_VERSIONS.of(self.spark):
                changes[UPSERTS][name] = rows
            else:
                updates = rows.selectExpr("*", f"{self.n_commits} as {COMMIT_NO}")
                history = self._read_commits(name).unionByName(updates)
                changes[REPLACEMENTS][name] = get_latest_versions(
                    history, keys or rows.columns[:1]
                )
        writes = [
            (operation, *table)
            for operation, tables in changes.items()
            for table in tables.items()
        ]
        with self._new_commit() as staging_dir:
            rows_by_path = {
                self._draft_path(staging_dir, operation, name): rows
                for operation, name, rows in writes
            }
            write_concurrently(rows_by_path, _write)
        self._schemas |= {name: rows.schema for _, name, rows in writes}

    def compact(self, table_keys: Mapping[str, Sequence[str]]) -> list[str]:
        """Compact tables with too many small files in a single commit and return their names.

        `table_keys` maps each table to its upsert keys. Tables with keys retain only the latest
        version of each row; tables with no keys retain every row.
        """
        file_stats = {
            name: self.footprint(name) for name in table_keys if self.has(name)
        }
        fragmented_tables = {
            name: (
                self.read_latest(name, table_keys[name])
                if table_keys[name]
                else self.read(name)
            )
            for name, stats in file_stats.items()
            if not stats.is_compact
        }
        if fragmented_tables:
            with self._new_commit() as staging_dir:

                def compact_table(name: str, rows: DataFrame) -> None:
                    path = self._draft_path(staging_dir, REPLACEMENTS, name)
                    write_compacted(rows, path, file_stats[name].n_bytes)

                write_concurrently(fragmented_tables, compact_table)
        return list(fragmented_tables)

    @contextmanager
    def _new_commit(self) -> Iterator[str]:
        with new_folder(
            self.spark, commit_folder(self.root, self.n_commits)
        ) as staging_dir:
            yield staging_dir
        self._move_into_place(self.n_commits)
        self.n_commits += 1

    def _draft_path(self, staging_dir: str, operation: str, table: str) -> str:
        """Return a table's staging path.

        Replacements use the full table layout so they can be moved into place with one rename.
        """
        path = table_path(f"{staging_dir}/{operation}", table)
        return (
            f"{path}/{COMMIT_NO}={self.n_commits}"
            if operation == REPLACEMENTS
            else path
        )

    def _read_commits(self, table: str) -> DataFrame:
        cached_schema = self._schemas.get(table)
        reader = (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        )
        return reader.parquet(table_path(self.root, table))

    def _move_into_place(self, commit_no: int) -> None:
        """Move a commit's tables to their final paths.

        Appends go first, so readers never see a status before the rows it refers to.
        """
        commit_dir = commit_folder(self.root, commit_no)
        for operation in PARTS:
            for name in sorted(
                filesystem.list_directory(self.spark, f"{commit_dir}/{operation}")
            ):
                target = f"{self.root}/{name}"
                if operation != REPLACEMENTS:
                    target = f"{target}/{COMMIT_NO}={commit_no}"
                elif filesystem.exists(self.spark, target):
                    self.move(target, f"{commit_dir}/superseded/{name}")
                self.move(f"{commit_dir}/{operation}/{name}", target)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target` as one step of applying a commit."""
        filesystem.rename(self.spark, source, target)
