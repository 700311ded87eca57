"""Read Parquet tables from a data directory, each a file or folder named `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimdock import filesystem
from claimdock.layout import COMMIT_NO, RECORD_KINDS, RecordKind
from claimdock.operators.grouping import top_n_per_key
from claimdock.sources.commits import get_active_replacements_folder

LAYOUT_SCHEMA = "sheet string, ord int, field_name string, field_length string, conversion string, size string"

# Claim tables are omitted because their schemas depend on the layout used to load them.
SCHEMAS = {
    "landing_files": "file_id bigint, file_name string, file_path string, modified_at timestamp",
    "file_lines": "file_id bigint, line_no bigint, line_bytes binary",
    "claim_layout": LAYOUT_SCHEMA,
    "layout_configs": (
        "layout_id bigint, feed_name string, version_no int, record_length int, mapper_file string"
    ),
    "layout_fields": f"layout_id bigint, {LAYOUT_SCHEMA}",
    "feed_files": "feed_file_id bigint, layout_id bigint, file_name string, file_text string",
    "file_ledger": (
        "ledger_id bigint, file_name string, file_path string, is_processed string, "
        "file_date timestamp"
    ),
    "status_updates": "update_id bigint, ledger_id bigint, status string, event_ts timestamp",
    "archived_files": "file_name string, archived_at timestamp",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def get_latest_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key from a table where each commit appends its changed rows."""
    if COMMIT_NO not in df.columns:
        return df
    return top_n_per_key(df, keys, f"{COMMIT_NO} desc").drop("place", COMMIT_NO)


def _current_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table's path, preferring a committed replacement not yet moved into place."""
    replacements_dir = get_active_replacements_folder(spark, data_dir)
    if replacements_dir and filesystem.exists(
        spark, table_path(replacements_dir, name)
    ):
        return table_path(replacements_dir, name)
    return table_path(data_dir, name)


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(_current_path(spark, data_dir, name))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return filesystem.exists(spark, _current_path(spark, data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a plain data directory or the loader's warehouse."""
    df = _read(spark, data_dir, name)
    return (
        get_latest_versions(df, ["ledger_id"])
        if name == "file_ledger"
        else df.drop(COMMIT_NO)
    )


def read_claim_tables(
    spark: SparkSession, data_dir: str
) -> dict[RecordKind, DataFrame]:
    return {kind: read_table(spark, data_dir, kind.table) for kind in RECORD_KINDS}


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream that processes each file once, regardless of its age."""
    reader = spark.readStream.schema(_read(spark, data_dir, name).schema)
    path = table_path(data_dir, name)
    if filesystem.is_file(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.option("maxFileAge", "36500d").parquet(path).drop(COMMIT_NO)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return empty_dataframe(spark, SCHEMAS[name])


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    null_exprs = (
        f"cast(null as {field.dataType.simpleString()}) as {field.name}"
        for field in fields
    )
    return spark.sql(f"select {', '.join(null_exprs)} where false")
