"""Directory helpers for the sinks, supporting any file system that Spark can write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_path(spark, location)
    return fs.getFileStatus(path).isFile()


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, path = _resolve_path(spark, folder)
    if not fs.exists(path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(path)]


def create_directory(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, raising `FileExistsError` if the target already exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if exists(spark, target):
        raise FileExistsError(target)
    create_directory(spark, target_path.getParent().toString())
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    # If a concurrent writer created the target first, Hadoop has moved the source inside it.
    if exists(spark, f"{target}/{source_path.getName()}"):
        raise FileExistsError(target)


def _create_unique_directory(spark: SparkSession, prefix: str):
    """Create a uniquely named directory. The library only ever deletes directories created here."""
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, path = _resolve_path(spark, folder)
    fs.mkdirs(path)
    return folder, fs, path


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a temporary directory and delete it recursively when the context exits."""
    folder, fs, path = _create_unique_directory(spark, prefix)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def create_temp_directory(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory that is deleted when the application exits."""
    folder, fs, path = _create_unique_directory(spark, prefix)
    fs.deleteOnExit(path)
    return folder
