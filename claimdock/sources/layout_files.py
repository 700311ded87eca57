"""Read a record layout from an Excel workbook or a CSV, JSON or Parquet file."""

from __future__ import annotations

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from claimdock.layout import Layout, LayoutError
from claimdock.operators.layouts import build_layout
from claimdock.sources.tables import LAYOUT_SCHEMA
from claimdock.sources.workbooks import read_workbooks


def _read_fields(spark: SparkSession, path: str) -> DataFrame:
    reader = spark.read.schema(LAYOUT_SCHEMA).option("mode", "failfast")
    match PurePosixPath(path).suffix.lower():
        case ".xlsx":
            return read_workbooks(spark, path).drop("mapper_file")
        case ".csv":
            return reader.csv(
                path, header=True, enforceSchema=False, multiLine=True, escape='"'
            )
        case ".json":
            return reader.json(path)
        case ".parquet":
            return reader.parquet(path)
    raise LayoutError(f"{path} is not an .xlsx, .csv, .json or .parquet file")


def read_layout(spark: SparkSession, path: str, record_length: int) -> Layout:
    """Read and validate a layout, raising a `LayoutError` that lists all validation errors."""
    return build_layout(_read_fields(spark, path), record_length)
