"""Jobs that read fixed-width files or workbooks from filesystem folders and report file status."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from claimdock import filesystem
from claimdock.layout import CLAIM_RECORD_LENGTH
from claimdock.loader import Loader
from claimdock.operators.grouping import aggregate, union_all
from claimdock.sinks.folders import publish
from claimdock.sources.folder import FolderScan, list_folder, stage_complete_files
from claimdock.sources.tables import read_table
from claimdock.sources.workbooks import read_catalogue

_log = logging.getLogger(__name__)


def folder_records(
    spark: SparkSession,
    folder: str,
    out_dir: str | None = None,
    record_length: int = CLAIM_RECORD_LENGTH,
) -> DataFrame:
    """List the size and digest of each record in a folder's files, without the record contents.

    Undecodable or unreadable files produce no records and are listed in the `failed_files` table.
    """
    scan = FolderScan(list_folder(spark, folder))
    record_metadata = scan.records(record_length).selectExpr(
        "file_id",
        "file_name",
        "rec_no",
        "length(record) as n_chars",
        "octet_length(record) as n_bytes",
        "sha2(record, 256) as digest",
        "left(record, 1) as record",
    )
    files, records = stage_complete_files(scan.files, record_metadata)
    publish(spark, out_dir, failed_files=files.filter("read_failure is not null"))
    return records.selectExpr(
        "file_name", "rec_no", "record as first_char", "n_chars", "n_bytes", "digest"
    )


def workbook_catalog(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Build the layout catalogue from the workbooks listed in `layout_configs`.

    Relative paths are resolved against `folder`, which defaults to `data_dir`.
    """
    configs = read_table(spark, data_dir, "layout_configs")
    return publish_catalogue(configs, str(folder or data_dir), out_dir)


def publish_catalogue(
    configs: DataFrame, folder: str, out_dir: str | None = None
) -> DataFrame:
    """Write `layout_configs` and `layout_fields` from a folder of workbooks; return the fields.

    Rows are written as is; use `layout_validation` to validate them. Missing or unreadable
    workbooks and sheets are listed in `workbook_problems` and do not block the others.
    """
    fields, problems = read_catalogue(configs, folder)
    tables = {
        "layout_configs": configs,
        "layout_fields": fields,
        "workbook_problems": problems,
    }
    read_output = publish(configs.sparkSession, out_dir, **tables)
    if n_problems := read_output("workbook_problems").count():
        _log.warning(
            "%d workbooks, sheets or titles are missing or unreadable", n_problems
        )
    return read_output("layout_fields")


def folder_status(loader: Loader) -> DataFrame:
    """Return the status, location and stored row counts of each file name the loader has seen."""
    landing = loader.landing
    folders = {"landing": landing.folder, "archive": landing.archive_folder}
    listings = [
        list_folder(landing.spark, folder).selectExpr(
            "file_name", f"'{location}' as location"
        )
        for location, folder in folders.items()
        if filesystem.exists(landing.spark, folder)
    ]
    files = aggregate(
        union_all([loader.ledger(), *listings]),
        ["file_name"],
        "max_by(is_processed, ledger_id) as status",
        "if(count(location) > 1, 'both', min(location)) as location",
        "count(ledger_id) as n_entries",
    )
    return loader.with_stored_counts(files, "file_name").drop("detail_rec_no_sum")
