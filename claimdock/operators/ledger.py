"""The file ledger: one row per file registration.

A file's *entries* are the rows with its path dated at or after its modification time; older rows
belong to an earlier delivery. A file is *due* if it has no entry, or has a pending entry and no
completed one. When a row's delivery is recorded, identified by size and modification time, the row
is an entry of that delivery only; such a ledger has the extra column `entry_date`.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimdock.functions.dates import timestamp_literal
from claimdock.functions.labels import IS_DONE, IS_PENDING
from claimdock.operators.grouping import aggregate, top_n_per_key, get_max_id
from claimdock.operators.joins import salted_join
from claimdock.operators.ordering import total_before

LEDGER_COLUMNS = ("ledger_id", "file_name", "file_path", "is_processed", "file_date")
DELIVERY_KEY = ("file_path", "size_bytes", "modified_at")
STATE_COLUMNS = ("seen_before", "registered", "done", "due")

# Structs compare field by field with nulls first, so an update with no timestamp sorts as oldest.
LATEST_UPDATE = "max(struct(event_ts, update_id, status))"


def _entry_date_column(ledger: DataFrame) -> str:
    return "entry_date" if "entry_date" in ledger.columns else "file_date"


def with_entry_dates(
    ledger: DataFrame, deliveries: DataFrame, files: DataFrame
) -> DataFrame:
    """Add `entry_date`: the row's `file_date`, or null if its recorded delivery is not in `files`."""
    listed_files = files.selectExpr(*DELIVERY_KEY, "true as listed")
    joined = deliveries.join(listed_files, list(DELIVERY_KEY), "left")
    missing_flags = joined.selectExpr("ledger_id", "listed is null as gone")
    return ledger.join(missing_flags, "ledger_id", "left").selectExpr(
        *LEDGER_COLUMNS, "if(gone, null, file_date) as entry_date"
    )


def with_ledger_ids(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the registered files, using each one's latest entry ID as a unique `file_id`."""
    latest_id_expr = (
        f"max(struct({_entry_date_column(ledger)}, ledger_id)).ledger_id as file_id"
    )
    return files.drop("file_id").join(
        aggregate(ledger, ["file_path"], latest_id_expr), "file_path"
    )


def get_file_entries(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Return `(file_id, ledger_id)` for every entry of `files`."""
    deliveries = files.select("file_path", "modified_at", "file_id")
    joined = salted_join(ledger, deliveries, ["file_path"], "inner", ["ledger_id"])
    return joined.filter(f"{_entry_date_column(ledger)} >= modified_at").select(
        "file_id", "ledger_id"
    )


def find_failed_files(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return registered files with no pending or completed entry, plus their highest `ledger_id`."""
    failed = (
        with_ledger_state(files, ledger)
        .filter("not done and not due")
        .drop(*STATE_COLUMNS)
    )
    max_ids = aggregate(
        get_file_entries(ledger, failed), ["file_id"], "max(ledger_id) as ledger_id"
    )
    return failed.join(max_ids, "file_id")


def reopen_entries(ledger: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the ledger rows that match `entries` on `ledger_id`, reset to pending."""
    matched = ledger.join(entries.select("ledger_id"), "ledger_id", "semi")
    return matched.withColumn("is_processed", lit("no")).select(*LEDGER_COLUMNS)


def with_ledger_state(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add the `STATE_COLUMNS` to a file listing.

    Only a path's latest row of each status is needed to tell whether the file has an entry of that
    status, so the ledger is aggregated to one row per path before the join.
    """
    date_col = _entry_date_column(ledger)
    latest_dates = aggregate(
        ledger,
        ["file_path"],
        f"max({date_col}) as last_row",
        f"max(if({IS_DONE}, {date_col}, null)) as last_done",
        f"max(if({IS_PENDING}, {date_col}, null)) as last_pending",
    )
    return files.join(latest_dates, "file_path", "left").selectExpr(
        *files.columns,
        "last_row is not null as seen_before",
        "(last_row >= modified_at) is true as registered",
        "(last_done >= modified_at) is true as done",
        "not registered or ((last_pending >= modified_at) is true and not done) as due",
    )


def build_new_entries(
    files: DataFrame, ledger: DataFrame, run_time: datetime
) -> DataFrame:
    """Build a pending row for each unregistered file in the output of `with_ledger_state`.

    `file_date` is never earlier than the file's modification time; otherwise clock skew at the
    sender could stop the row from counting as an entry.
    """
    unregistered = total_before(files.filter("not registered"), [], ["file_id"])
    return unregistered.selectExpr(
        f"{get_max_id(ledger, 'ledger_id')} + total_before + 1 as ledger_id",
        "file_id",
        "file_name",
        "file_path",
        "string(null) as is_processed",
        f"greatest({timestamp_literal(run_time)}, modified_at) as file_date",
        "seen_before",
    )


def get_pending_entries(ledger: DataFrame, files: DataFrame) -> DataFrame:
    """Return the pending rows with the `file_id` and `done` flag of the matching file, if any.

    If a batch contains the same path more than once, the latest delivery supersedes the others.
    """
    deliveries = files.select("file_path", "modified_at", "file_id", "done")
    latest = top_n_per_key(deliveries, ["file_path"], "modified_at desc, file_id desc")
    joined = salted_join(
        ledger.filter(IS_PENDING), latest, ["file_path"], "left", ["ledger_id"]
    )
    return joined.selectExpr(
        *LEDGER_COLUMNS,
        f"if({_entry_date_column(ledger)} >= modified_at, file_id, null) as file_id",
        "done",
    )


def with_next_action(pending: DataFrame) -> DataFrame:
    """Assign an `action` to each pending row; only a file's first one triggers processing."""
    first_entries = aggregate(pending, ["file_id"], "min(ledger_id) as first_entry")
    return salted_join(
        pending, first_entries, ["file_id"], "left", ["ledger_id"]
    ).selectExpr(
        "ledger_id",
        "file_name",
        "file_path",
        "file_date",
        "file_id",
        """case when file_id is null then 'missing'
                when done then 'already_done'
                when ledger_id > first_entry then 'repeat'
                else 'process' end as action""",
    )


def finalize_entries(pending: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Set the final status of pending rows from each processed file's `failure` column."""
    failed = outcomes.filter("failure is not null").select("file_id", "failure")
    status_expr = (
        "if(file_id is not null and (done or failure is null), 'yes', 'failed')"
    )
    return (
        salted_join(pending, failed, ["file_id"], "left", ["ledger_id"])
        .selectExpr("* except (is_processed)", f"{status_expr} as is_processed")
        .select(*LEDGER_COLUMNS)
    )


def merge_updates(ledger: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply the latest update to each ledger row, adding `update_id` and a `changed` flag."""
    latest_updates = aggregate(updates, ["ledger_id"], f"{LATEST_UPDATE} as winner")
    return ledger.join(latest_updates, "ledger_id", "left").selectExpr(
        "ledger_id",
        "file_name",
        "file_path",
        "coalesce(winner.status, is_processed) as is_processed",
        "file_date",
        "winner.update_id",
        "winner is not null and winner.status is distinct from is_processed as changed",
    )
