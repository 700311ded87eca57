"""Input readers and loader setup shared across jobs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.config import LoaderConfig
from claimdock.layout import CLAIM_RECORD_LENGTH, DETAIL, Layout
from claimdock.loader import Loader
from claimdock.operators.flaws import validate_records
from claimdock.operators.layouts import get_valid_fields
from claimdock.operators.sizing import repartition_if_small
from claimdock.sinks.folders import resolve_output_folder
from claimdock.sources.layout_files import read_layout
from claimdock.sources.lines import LineScan
from claimdock.sources.tables import has_table, read_table, table_path

# A fixed default keeps reruns on the same tables deterministic.
DEFAULT_RUN_TIME = datetime(2024, 7, 1, 2, 30, tzinfo=UTC)


def claim_layout(spark: SparkSession, data_dir: str) -> Layout:
    return read_layout(spark, table_path(data_dir, "claim_layout"), CLAIM_RECORD_LENGTH)


def build_loader_config(data_dir: str, **settings) -> LoaderConfig:
    """Build a loader config that uses the landing tables and claim layout in `data_dir`."""
    layout_file = table_path(data_dir, "claim_layout")
    return LoaderConfig(layout_file, landing_tables=str(data_dir), **settings)


def create_warehouse_loader(
    spark: SparkSession, data_dir: str, out_dir: str | None, **settings
) -> Loader:
    """Create a loader from the landing tables in `data_dir` to the warehouse at `out_dir`.

    Unless overridden, `signed_numbers` matches the setting used for any existing detail table.
    """
    warehouse = resolve_output_folder(spark, out_dir)
    if has_table(spark, warehouse, DETAIL.table):
        stored_dtypes = {DETAIL: read_table(spark, warehouse, DETAIL.table).dtypes}
        signed_numbers = (
            claim_layout(spark, data_dir).as_stored(stored_dtypes).signed_numbers
        )
        settings.setdefault("signed_numbers", signed_numbers)
    return Loader.from_config(
        spark, build_loader_config(data_dir, warehouse=warehouse, **settings)
    )


def scan_landing(spark: SparkSession, data_dir: str) -> LineScan:
    """Scan the files listed in `landing_files`."""
    listing = read_table(spark, data_dir, "landing_files")
    return LineScan(read_table(spark, data_dir, "file_lines"), listing)


def scan_all(spark: SparkSession, data_dir: str) -> LineScan:
    """Scan every file in `file_lines`, whether or not it is listed in `landing_files`."""
    return LineScan(read_table(spark, data_dir, "file_lines"))


def read_all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_all(spark, data_dir).records(CLAIM_RECORD_LENGTH)


def read_checked_records(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Layout]:
    layout = claim_layout(spark, data_dir)
    return validate_records(read_all_records(spark, data_dir), layout), layout


def feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, data_dir, "feed_files"), "feed_file_id"
    )


def read_valid_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compiled fields of the valid layouts for non-claim feeds."""
    configs = read_table(spark, data_dir, "layout_configs")
    return get_valid_fields(configs, read_table(spark, data_dir, "layout_fields"))
