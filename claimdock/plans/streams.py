"""Streaming jobs. Each processes the available data, stops, and returns its output table.

When rerun with the same `out_dir`, a job resumes from its checkpoint and reads only new files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.layout import DETAIL, RECORD_KINDS
from claimdock.operators.flaws import validate_records, with_validation_summary
from claimdock.plans.inputs import (
    DEFAULT_RUN_TIME,
    claim_layout,
    create_warehouse_loader,
)
from claimdock.scratch import stage
from claimdock.sinks.folders import resolve_output_folder
from claimdock.sources.landing import LandingTables
from claimdock.sources.tables import stream_table
from claimdock.streaming import states
from claimdock.streaming.ingest import ingest
from claimdock.streaming.running import StreamingUpsertTable


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Run the loader as a stream over the landing listing and return the main detail columns.

    Writes to the same warehouse tables as a batch run and produces the same rows regardless of
    micro-batch boundaries.
    """
    loader = create_warehouse_loader(spark, data_dir, out_dir)
    ingest(loader, loader.store.root, lambda: run_time)
    return loader.store.read(DETAIL.table).select(
        "file_id",
        "rec_no",
        "transaction_id",
        "transaction_status",
        "date_of_service",
        "quantity_dispensed",
        "processor_number",
        "source_file_name",
    )


def stream_reject_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of failed files and rejected records per arrival date.

    A spike in `reject_rate` is an early sign that a sender has changed its format.
    """
    layout = claim_layout(spark, data_dir)
    landing = LandingTables(spark, data_dir)

    def merge_batch(
        new_files: DataFrame, existing_rates: DataFrame | None
    ) -> DataFrame:
        scan = landing.scan(stage(new_files))
        validated = validate_records(scan.records(layout.record_length), layout)
        return states.merge_reject_rates(
            with_validation_summary(scan.files, validated), existing_rates
        )

    table = StreamingUpsertTable(
        spark, resolve_output_folder(spark, out_dir), "reject_rates", ["day"]
    )
    return table.follow(landing.arrivals(), merge_batch)


def stream_ledger_status(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest status and failure count for each ledger row.

    Updates are ordered by event time rather than arrival time, and duplicates are counted once.
    """
    table = StreamingUpsertTable(
        spark, resolve_output_folder(spark, out_dir), "ledger_status", ["ledger_id"]
    )
    return table.follow(
        states.get_latest_statuses(stream_table(spark, data_dir, "status_updates"))
    )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain failure rates for alerting over six-hour sliding windows that start on each hour.

    Late events still update the windows they belong to.
    """
    table = StreamingUpsertTable(
        spark,
        resolve_output_folder(spark, out_dir),
        "failure_windows",
        ["window_start"],
    )
    return table.follow(
        states.failure_windows(stream_table(spark, data_dir, "status_updates"))
    )


def stream_current_claims(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the latest record and total row count for each transaction.

    Consumers do not need to handle duplicate loads or corrections. The table stores all columns;
    only the main ones are returned.
    """
    table = StreamingUpsertTable(
        spark,
        resolve_output_folder(spark, out_dir),
        "current_claims",
        ["transaction_id"],
    )
    return table.follow(
        stream_table(spark, data_dir, DETAIL.table), states.merge_claims
    ).select(
        "transaction_id",
        "record_id",
        "source_file_name",
        "load_date",
        "transaction_status",
        "quantity_dispensed",
        "n_rows",
    )


def stream_load_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track which loads are complete across the three claim tables and therefore safe to read.

    A load is `complete` once every header has a trailer and the detail count matches the trailers.
    """
    streams = {kind: stream_table(spark, data_dir, kind.table) for kind in RECORD_KINDS}
    keys = ["source_file_name", "load_date"]
    table = StreamingUpsertTable(
        spark, resolve_output_folder(spark, out_dir), "load_completion", keys
    )
    return table.follow(states.load_completion(streams))
