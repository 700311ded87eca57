"""Jobs that maintain the file ledger and reconcile it with folders and tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from claimdock.functions.dates import timestamp_literal, to_utc_date
from claimdock.functions.labels import IS_DONE, IS_PENDING
from claimdock.functions.text import literal
from claimdock.layout import CLAIM_RECORD_LENGTH, RECORD_KINDS, TRAILER
from claimdock.operators.flaws import with_failures
from claimdock.operators.grouping import aggregate, union_all
from claimdock.operators.joins import salted_join
from claimdock.operators.ledger import (
    LEDGER_COLUMNS,
    finalize_entries,
    merge_updates,
    build_new_entries,
    with_next_action,
    get_pending_entries,
    with_ledger_state,
)
from claimdock.operators.ordering import with_running_aggregates, assign_blocks, total
from claimdock.plans.inputs import DEFAULT_RUN_TIME, scan_landing
from claimdock.scratch import stage
from claimdock.sinks.folders import publish
from claimdock.sources.landing import LandingTables
from claimdock.sources.tables import read_claim_tables, read_table


def _read_ledger_and_files(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ledger = read_table(spark, data_dir, "file_ledger")
    return ledger, with_ledger_state(
        read_table(spark, data_dir, "landing_files"), ledger
    )


def file_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Register new deliveries in the ledger as pending and return the added entries.

    A known path whose entries all predate the file's last modification also counts as a new
    delivery and is flagged `seen_before`.
    """
    ledger, files = _read_ledger_and_files(spark, data_dir)
    new_entries = build_new_entries(files, ledger, run_time)
    publish(
        spark,
        out_dir,
        file_ledger=ledger.unionByName(new_entries.select(*LEDGER_COLUMNS)),
    )
    return new_entries


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending ledger entry with the `action` the loader should take.

    One entry per file is marked 'process'. The others are 'repeat' (a duplicate of that entry),
    'already_done' (processed under another entry) or 'missing' (file not found).
    """
    return with_next_action(
        get_pending_entries(*_read_ledger_and_files(spark, data_dir))
    )


def ledger_after_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Compute the ledger that a run would produce, without storing any claims.

    New files are registered, and each pending entry ends as 'yes' or 'failed'. Entries whose file
    is missing fail. `change` indicates which entries were 'added' or 'closed'.
    """
    ledger, files = _read_ledger_and_files(spark, data_dir)
    files = stage(files)
    registered = ledger.unionByName(
        build_new_entries(files, ledger, run_time).select(*LEDGER_COLUMNS)
    )
    scan = LandingTables(spark, data_dir).scan(files.filter("due"))
    outcomes = with_failures(scan.files, scan.records(CLAIM_RECORD_LENGTH))
    finalized = finalize_entries(
        get_pending_entries(registered, files), stage(outcomes)
    )
    updated_ledger = ledger.filter(f"not {IS_PENDING}").unionByName(finalized)
    changes = ledger.selectExpr(
        "ledger_id", f"if({IS_PENDING}, 'closed', 'none') as change"
    )
    read_output = publish(spark, out_dir, file_ledger=updated_ledger)
    return (
        read_output("file_ledger")
        .join(changes, "ledger_id", "left")
        .fillna({"change": "added"})
    )


def ledger_status_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge status updates into the ledger, handling late, duplicate and out-of-order events.

    Each entry takes the update with the latest event time. Updates with no matching ledger entry
    are written to `unknown_updates`.
    """
    ledger = read_table(spark, data_dir, "file_ledger")
    updates = read_table(spark, data_dir, "status_updates")
    unmatched = salted_join(
        updates, ledger.select("ledger_id"), ["ledger_id"], "anti", ["update_id"]
    )
    merged = merge_updates(ledger, updates)
    read_output = publish(
        spark, out_dir, file_ledger=merged, unknown_updates=unmatched.distinct()
    )
    return read_output("file_ledger")


def file_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    archive_folder: str = "/data/archive",
) -> DataFrame:
    """Move loadable files from the landing listing to the archive listing, without overwriting.

    Files whose name is already archived stay in landing and are listed in `name_collisions`.
    """
    scan = scan_landing(spark, data_dir)
    archive = read_table(spark, data_dir, "archived_files")
    validated = with_failures(scan.files, scan.records(CLAIM_RECORD_LENGTH))
    archive_prefix = literal(archive_folder.rstrip("/") + "/")
    files = stage(
        validated.join(archive, "file_name", "left").selectExpr(
            "* except (archived_at)",
            """case when failure is not null then 'failed'
                    when archived_at is not null then 'name_taken'
                    else 'moved' end as outcome""",
            f"if(outcome = 'moved', concat({archive_prefix}, file_name), file_path) as final_path",
            f"if(outcome = 'moved', {timestamp_literal(run_time)}, null) as archived_at",
        )
    )
    listing_cols = ("file_id", "file_name", "file_path", "modified_at")
    publish(
        spark,
        out_dir,
        archived_files=archive.union(
            files.filter("outcome = 'moved'").select(*archive.columns)
        ),
        landing_files=files.filter("outcome != 'moved'").select(*listing_cols),
        name_collisions=files.filter("outcome = 'name_taken'").select(*listing_cols),
    )
    return files.select("file_id", "file_name", "outcome", "final_path", "archived_at")


def ledger_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ledger by day to show whether the loader is keeping up with deliveries.

    Entries are grouped by UTC registration date. `backlog` is the cumulative count of pending
    entries up to and including that day. Null dates sort first.
    """
    daily_counts = aggregate(
        read_table(spark, data_dir, "file_ledger"),
        [f"{to_utc_date('file_date')} as day"],
        "count(*) as n_rows",
        f"count_if({IS_PENDING}) as n_pending",
        f"count_if({IS_DONE}) as n_done",
        f"count_if(not {IS_PENDING} and not {IS_DONE}) as n_failed",
        "count(distinct file_path) as n_paths",
    )
    # The unpartitioned window is safe: it sees one row per day, regardless of ledger size.
    return daily_counts.selectExpr(
        "*", "sum(n_pending) over (order by day nulls first) as backlog"
    )


def processing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from file registration to reported load completion, per UTC day.

    `n_retried` counts files that reported a failure before succeeding. Percentiles are exact
    nearest-rank values in seconds, computed from a histogram so no task has to sort a whole day.
    """
    registered = read_table(spark, data_dir, "file_ledger").select(
        "ledger_id", "file_date"
    )
    updates = read_table(spark, data_dir, "status_updates").filter(
        "status in ('yes', 'failed')"
    )
    files = aggregate(
        salted_join(updates, registered, ["ledger_id"], "inner", ["update_id"]),
        ["ledger_id", "file_date"],
        "min(if(status = 'yes' and event_ts >= file_date, event_ts, null)) as finish",
        "min(if(status = 'failed', event_ts, null)) as first_failure",
    )
    latency_expr = "(unix_micros(finish) - unix_micros(file_date)) div 1000000 as wait"
    histogram = aggregate(
        files.filter("finish is not null"),
        [f"{to_utc_date('file_date')} as day", latency_expr],
        "count(*) as n",
        "count_if(first_failure < finish) as n_retried",
    )
    ranked = with_running_aggregates(
        assign_blocks(histogram, "wait"),
        ["day"],
        ["wait"],
        before={"n_less": total("n")},
        overall={"n_day": total("n")},
    )
    return aggregate(
        ranked,
        ["day"],
        "sum(n) as n_finished",
        "sum(n_retried) as n_retried",
        "min(if(100 * (n_less + n) >= 50 * n_day, wait, null)) as p50_seconds",
        "min(if(100 * (n_less + n) >= 95 * n_day, wait, null)) as p95_seconds",
        "max(wait) as max_seconds",
    )


def silent_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the ledger with the claim tables to detect loads marked done that lost rows.

    Returns one row per file name found on either side. `finding` indicates which record kind is
    missing, or that the stored rows are 'not_in_ledger'.
    """
    processed = read_table(spark, data_dir, "file_ledger").filter(
        f"{IS_DONE} and file_name is not null"
    )
    stored = (
        table.selectExpr(
            "source_file_name as file_name",
            f"'{kind.name}' as source",
            f"{'transaction_count > 0' if kind == TRAILER else 'false'} as promises_details",
        )
        for kind, table in read_claim_tables(spark, data_dir).items()
    )
    file_counts = aggregate(
        union_all([processed.selectExpr("file_name", "'ledger' as source"), *stored]),
        ["file_name"],
        "count_if(source = 'ledger') as n_done",
        *(
            f"count_if(source = '{kind.name}') as n_{kind.name}"
            for kind in RECORD_KINDS
        ),
        "bool_or(promises_details) as promises_details",
    )
    return file_counts.selectExpr(
        "* except (promises_details)",
        """case when n_done = 0 then 'not_in_ledger'
                when n_header + n_detail + n_trailer = 0 then 'nothing_stored'
                when n_header = 0 then 'no_header'
                when n_trailer = 0 then 'no_trailer'
                when n_detail = 0 and promises_details then 'no_details'
                else 'ok' end as finding""",
    )


def file_whereabouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the location of each file name and whether it is consistent with the ledger.

    Files marked 'done_not_archived' or 'in_both' clutter the landing folder. Files marked 'gone'
    cannot be reloaded.
    """
    file_refs = union_all(
        read_table(spark, data_dir, table).selectExpr("*", f"'{table}' as source")
        for table in ("file_ledger", "landing_files", "archived_files")
    )
    file_locations = aggregate(
        file_refs.filter("file_name is not null"),
        ["file_name"],
        "bool_or(source = 'landing_files') as in_landing",
        "bool_or(source = 'archived_files') as in_archive",
        "count_if(source = 'file_ledger') as n_registered",
        f"count_if({IS_DONE}) as n_done",
    )
    return file_locations.selectExpr(
        "*",
        """case when in_landing and in_archive then 'in_both'
                when not in_landing and not in_archive then 'gone'
                when in_archive then if(n_done = 0, 'archived_not_done', 'archived')
                else if(n_done > 0, 'done_not_archived', 'waiting') end as finding""",
    )
