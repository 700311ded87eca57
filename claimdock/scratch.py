"""Intermediate tables in the cluster's shared checkpoint directory.

A staged table survives executor loss, truncates lineage, and gives the planner accurate size
statistics, so the table is only broadcast when it is small.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from claimdock.filesystem import create_temp_directory, temporary_folder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folders: dict[str, str] = {}


@functools.cache
def _local_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="claimdock-", ignore_cleanup_errors=True)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _local_folder().name


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    if shared_dir not in _application_folders:
        _application_folders[shared_dir] = create_temp_directory(
            spark, f"{shared_dir}/staged"
        )
    return _application_folders[shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory that is cleaned up on application exit."""
    return f"{_application_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _staging_folder(spark: SparkSession) -> str:
    """Return the active scope's directory, falling back to the application's.

    Outside a scope, a lazy result may read staged tables at any time, so they are kept until exit.
    """
    return _scope.get() or _application_folder(spark)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage tables in a new temporary directory that is deleted when the context exits."""
    with temporary_folder(spark, f"{_shared_folder(spark)}/scope") as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each write in the context finishes.

    Otherwise they remain until the next garbage collection, so disk usage accumulates across the
    steps of a job. The setting applies to the whole session while the context is active.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def _write_table(
    rows: DataFrame, folder: str, partition_by: str | None = None
) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.parquet(path, partitionBy=partition_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` to a scratch table and return a DataFrame that reads from it."""
    return _write_table(rows, _staging_folder(rows.sparkSession), partition_by)


@contextmanager
def staged_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage `rows` in a temporary table that is deleted when the context exits."""
    spark = rows.sparkSession
    with temporary_folder(spark, f"{_staging_folder(spark)}/brief") as folder:
        yield _write_table(rows, folder)


def stage_with_metrics(
    rows: DataFrame, *aggregates: str, partition_by: str | None = None
) -> tuple[DataFrame, *tuple[Any, ...]]:
    """Stage `rows` and collect aggregate metrics during the write."""
    observation = Observation()
    metrics = (expr(aggregate).alias(f"_{i}") for i, aggregate in enumerate(aggregates))
    return (
        stage(rows.observe(observation, *metrics), partition_by),
        *observation.get.values(),
    )


def stage_with_counts(
    rows: DataFrame, *conditions: str
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Stage `rows` and count the rows matching each condition, or all rows if none is given."""
    return stage_with_metrics(
        rows, *(f"count_if({condition})" for condition in conditions or ["true"])
    )
