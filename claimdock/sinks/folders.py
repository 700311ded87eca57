"""Atomic writes to output directories.

Data is written to a hidden staging directory next to the target and then renamed. This requires
a file system with atomic renames, as Spark's streaming checkpoints do.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from claimdock import filesystem
from claimdock.functions.text import literal
from claimdock.scratch import scratch_path
from claimdock.sources.tables import table_path


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir` if set, otherwise a scratch path that is cleaned up on application exit."""
    return str(out_dir).rstrip("/") if out_dir else scratch_path(spark, "output")


def write_concurrently(
    tables: Mapping[str, DataFrame], write_fn: Callable[[str, DataFrame], None]
) -> None:
    """Write several tables concurrently so that small writes can use idle cores."""
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(df.sparkSession)(write_fn), name, df)
            for name, df in tables.items()
        ]
    for future in futures:
        future.result()


@contextmanager
def new_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory and rename it to `folder` on success."""
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already, and nothing is overwritten")
    prefix = posixpath.join(posixpath.dirname(folder), "_draft")
    with filesystem.temporary_folder(spark, prefix) as staging_dir:
        yield staging_dir
        filesystem.rename(spark, staging_dir, folder)


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> None:
    write_concurrently(
        tables, lambda name, df: df.write.parquet(table_path(folder, name))
    )


def write_split_tables(
    folder: str, df: DataFrame, column: str, table_names: Collection[str]
) -> None:
    """Split `df` into the tables in `table_names` by the value of `column`, in a single pass."""
    spark = df.sparkSession
    with filesystem.temporary_folder(spark, f"{folder}/_parts") as staging_dir:
        df.write.parquet(staging_dir, mode="append", partitionBy=column)
        for name in table_names:
            if filesystem.exists(
                spark, partition_path := f"{staging_dir}/{column}={name}"
            ):
                filesystem.rename(spark, partition_path, table_path(folder, name))
            else:
                df.drop(column).limit(0).write.parquet(table_path(folder, name))


def read_back(folder: str, name: str, source_df: DataFrame) -> DataFrame:
    """Read a table written from `source_df`, reusing its schema to skip schema inference."""
    return source_df.sparkSession.read.schema(source_df.schema).parquet(
        table_path(folder, name)
    )


def publish(
    spark: SparkSession, out_dir: str | None, **tables: DataFrame
) -> Callable[[str], DataFrame]:
    """Atomically write tables to a new directory and return a function that reads them by name."""
    folder = resolve_output_folder(spark, out_dir)
    with new_folder(spark, folder) as staging_dir:
        write_tables(staging_dir, tables)
    return lambda name: read_back(folder, name, tables[name])


def write_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Write a table partitioned by `column`. Each task splits its own rows, avoiding a shuffle."""
    with new_folder(df.sparkSession, path) as staging_dir:
        df.write.parquet(staging_dir, mode="append", partitionBy=column)


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Overwrite one partition with the matching rows of `df`, leaving the others unchanged.

    The old files are moved to `_superseded`, which readers ignore, to allow a rollback.
    """
    spark = df.sparkSession
    partition = f"{column}={value}"
    with filesystem.temporary_folder(spark, f"{path}/_draft") as staging_dir:
        partition_df = df.filter(f"{column} = {literal(value)}").drop(column)
        partition_df.hint("rebalance").write.parquet(staging_dir, mode="append")
        if filesystem.exists(spark, f"{path}/{partition}"):
            backup_path = f"{path}/_superseded/{uuid.uuid4().hex}/{partition}"
            filesystem.rename(spark, f"{path}/{partition}", backup_path)
        filesystem.rename(spark, staging_dir, f"{path}/{partition}")
