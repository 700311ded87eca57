"""Maintenance jobs for the stored claim tables. Each rewrites all of its tables or none."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions.dates import timestamp_literal
from claimdock.functions.labels import IS_DONE, is_kind
from claimdock.intake import IngestBatch
from claimdock.layout import DETAIL, RECORD_KINDS
from claimdock.operators.claims import (
    find_changed_fields,
    current_claims,
    find_duplicate_rows,
    select_upsert_rows,
    plan_upsert,
)
from claimdock.operators.fields import field_value
from claimdock.operators.flaws import validate_records, sound
from claimdock.operators.grouping import aggregate, get_max_id, union_all
from claimdock.operators.joins import salted_join
from claimdock.operators.ledger import LEDGER_COLUMNS
from claimdock.operators.sizing import repartition_if_small, is_broadcastable
from claimdock.plans.inputs import (
    DEFAULT_RUN_TIME,
    read_all_records,
    claim_layout,
    scan_landing,
)
from claimdock.scratch import stage
from claimdock.sinks.folders import publish
from claimdock.sources.tables import read_claim_tables, read_table


def claim_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert incoming details into the detail table, leaving one row per transaction.

    The incoming row from the latest file takes precedence and keeps the stored row's ID. Stored or
    incoming rows without a transaction ID are written to `unidentified_details`.
    """
    stored = read_table(spark, data_dir, DETAIL.table)
    layout = claim_layout(spark, data_dir).as_stored({DETAIL: stored.dtypes})
    max_id = get_max_id(stored, "record_id")
    batch = IngestBatch.of(
        scan_landing(spark, data_dir), layout, max_id, run_time
    ).staged(DETAIL)
    transaction_id_expr = (
        f"{field_value(layout, DETAIL, 'transaction_id')} as transaction_id"
    )
    incoming = sound(batch.records).selectExpr("*", transaction_id_expr)
    upsert_plan = stage(plan_upsert(stored, incoming))

    def union_details(stored_rows: DataFrame, new_records: DataFrame) -> DataFrame:
        return stored_rows.unionByName(
            batch._replace(records=new_records).typed(DETAIL, like=stored)
        )

    merged = union_details(*select_upsert_rows(stored, incoming, upsert_plan))
    unidentified = union_details(
        *(df.filter("transaction_id is null") for df in (stored, incoming))
    )
    read_output = publish(
        spark, out_dir, claim_details=merged, unidentified_details=unidentified
    )
    return upsert_plan.join(read_output(DETAIL.table), "transaction_id").select(
        "transaction_id",
        "action",
        "transaction_status",
        "processor_number",
        "date_of_service",
        "quantity_dispensed",
        "source_file_name",
        "load_date",
    )


def redelivery_replace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the landing files, replacing any earlier delivery with the same file name.

    Existing rows for that name are removed from all three tables together, unless the new file
    fails. Returns the action taken and the resulting row counts for each file name.
    """
    stored = read_claim_tables(spark, data_dir)
    layout = claim_layout(spark, data_dir).as_stored(
        {k: df.dtypes for k, df in stored.items()}
    )
    old_rows = union_all(
        table.selectExpr("source_file_name", "record_id", f"1 as old_{kind.name}")
        for kind, table in stored.items()
    )
    max_id = get_max_id(old_rows, "record_id")
    batch = IngestBatch.of(
        scan_landing(spark, data_dir), layout, max_id, run_time
    ).staged()
    new_counts = (f"n_{kind.name} as new_{kind.name}" for kind in RECORD_KINDS)
    loadable = batch.findings().filter("failure is null")
    delivered = stage(loadable.selectExpr("file_name as source_file_name", *new_counts))
    file_names = delivered.select("source_file_name")
    if not is_broadcastable(file_names):
        # Avoid a sort-merge join, which would sort the wide stored rows and spill to disk.
        file_names = file_names.hint("shuffle_hash")
    tables = {
        kind.table: salted_join(
            table, file_names, ["source_file_name"], "anti", ["record_id"]
        )
        .to(table.schema)
        .unionByName(batch.typed(kind, like=table))
        for kind, table in stored.items()
    }
    publish(spark, out_dir, **tables, quarantine=batch.quarantine())

    is_delivered = "count(new_header) > 0"
    return aggregate(
        union_all([old_rows, delivered]),
        ["source_file_name"],
        f"if({is_delivered}, if(count(record_id) > 0, 'replaced', 'added'), 'kept') as action",
        f"if({is_delivered}, count(record_id), 0) as n_removed",
        *(
            f"coalesce(sum(new_{k.name}), count(old_{k.name})) as n_{k.name}"
            for k in RECORD_KINDS
        ),
    )


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview an upsert by listing the old and new value of each changed field in a resent claim.

    Each valid incoming detail is compared with the current claim for its transaction, if any.
    """
    stored = read_table(spark, data_dir, DETAIL.table)
    layout = claim_layout(spark, data_dir).as_stored({DETAIL: stored.dtypes})
    validated = validate_records(read_all_records(spark, data_dir), layout)
    return find_changed_fields(
        sound(validated).filter(is_kind(DETAIL)), current_claims(stored), layout
    )


def double_load_cleanup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate the detail table and return the removed rows.

    Rows from before a file's latest load are removed as 'older_load'. Within the latest load, the
    first of each set of identical rows is kept and the rest are removed as 'repeat'.
    """
    details = repartition_if_small(
        read_table(spark, data_dir, DETAIL.table), "record_id"
    )
    duplicates = stage(find_duplicate_rows(details))
    publish(spark, out_dir, claim_details=details.join(duplicates, "record_id", "anti"))
    return duplicates


def run_rollback(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Roll back everything loaded at or after `since`, e.g. after a run with the wrong layout.

    Rows are deleted from the three claim tables, and their files' ledger entries are reset to
    pending so they can be reloaded. Returns counts of both for each affected file.
    """
    stored = read_claim_tables(spark, data_dir)
    should_roll_back = f"((load_date >= {timestamp_literal(since)}) is true)"
    rows = union_all(
        table.selectExpr(
            "source_file_name",
            f"'{kind.name}' as kind",
            f"{should_roll_back} as undone",
        )
        for kind, table in stored.items()
    )
    ledger = read_table(spark, data_dir, "file_ledger").selectExpr(
        "*", f"{IS_DONE} and file_date >= {timestamp_literal(since)} as reopens"
    )
    files = aggregate(
        union_all(
            [rows, ledger.selectExpr("file_name as source_file_name", "reopens")]
        ),
        ["source_file_name"],
        *(
            f"count_if(undone and {is_kind(kind)}) as n_{kind.name}"
            for kind in RECORD_KINDS
        ),
        "count_if(not undone) as n_kept",
        "count_if(reopens) as n_reopened",
    )
    affected = stage(files.filter("n_header + n_detail + n_trailer > 0"))
    file_names = affected.selectExpr(
        "source_file_name as file_name", "true as lost_rows"
    )
    updated_ledger = salted_join(
        ledger, file_names, ["file_name"], "left", ["ledger_id"]
    ).selectExpr(
        "* except (is_processed)",
        "if(reopens and lost_rows, 'no', is_processed) as is_processed",
    )
    remaining = {
        kind.table: table.filter(f"not {should_roll_back}")
        for kind, table in stored.items()
    }
    publish(
        spark, out_dir, **remaining, file_ledger=updated_ledger.select(*LEDGER_COLUMNS)
    )
    return affected
