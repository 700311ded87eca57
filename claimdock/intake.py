"""Ingestion step shared by all loads: turn scanned files into validated records with IDs."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimdock.functions.dates import timestamp_literal
from claimdock.functions.labels import is_kind
from claimdock.layout import LINEAGE_COLUMNS, RecordKind, Layout
from claimdock.operators.fields import build_target_rows
from claimdock.operators.flaws import (
    validate_records,
    with_validation_summary,
    get_quarantined_records,
    sound,
)
from claimdock.operators.identity import reserve_ids
from claimdock.sources.folder import IS_FAILED_PART, stage_complete_files
from claimdock.sources.landing import Scan

_RECORD_COLUMNS = (
    "id_base + rec_no as record_id",
    "file_id",
    "file_name",
    "modified_at",
    "rec_no",
    "kind",
    "record",
    "header_number",
    "first_orphan",
    "flaw",
    "bad_field",
)


class IngestBatch(NamedTuple):
    """A batch of files with reserved ID ranges and validated records, used to build output rows."""

    files: DataFrame
    records: DataFrame
    layout: Layout
    run_time: datetime

    @classmethod
    def of(
        cls, scan: Scan, layout: Layout, last_id: int, run_time: datetime
    ) -> IngestBatch:
        files_df = reserve_ids(scan.files, layout.record_length, last_id)
        validated_df = validate_records(
            scan.records(layout.record_length, files_df), layout
        )
        return cls(
            files_df, validated_df.selectExpr(*_RECORD_COLUMNS), layout, run_time
        )

    def staged(self, kind: RecordKind | None = None) -> IngestBatch:
        """Stage the records so files are split and validated once; outputs read only their kind."""
        if kind:
            filtered_df = self.records.filter(f"{is_kind(kind)} or {IS_FAILED_PART}")
            files_df, records_df = stage_complete_files(self.files, filtered_df)
        else:
            files_df, records_df = stage_complete_files(
                self.files, self.records, partition_by="kind"
            )
        return self._replace(files=files_df, records=records_df)

    def typed(self, kind: RecordKind, like: DataFrame | None = None) -> DataFrame:
        """Return valid records of one kind as typed rows, with the columns of `like` if given."""
        lineage_columns = [
            name for name in LINEAGE_COLUMNS if like is None or name in like.columns
        ]
        return build_target_rows(
            sound(self.records), self.layout, kind, self.run_time, lineage_columns
        )

    def quarantine(self) -> DataFrame:
        rejected_at = f"{timestamp_literal(self.run_time)} as rejected_at"
        return get_quarantined_records(
            self.records, "record_id", "file_id", "file_name", rejected_at
        )

    def findings(self) -> DataFrame:
        return with_validation_summary(self.files, self.records)

    def id_counter(self) -> DataFrame:
        """Return a single row with the ID high-water mark for the next load."""
        return self.files.selectExpr("coalesce(max(last_id), 0) as last_id")
