"""Recovery drills: break a load at its worst moment, restart it, and count what is stored.

Recovery depends on atomic renames, so run these on the file system that the warehouse will use.
"""

from __future__ import annotations

import dataclasses
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from claimdock.layout import TRAILER
from claimdock.operators.grouping import aggregate
from claimdock.operators.ledger import STATE_COLUMNS, with_ledger_state
from claimdock.plans.inputs import DEFAULT_RUN_TIME, create_warehouse_loader
from claimdock.scratch import stage
from claimdock.sinks.warehouse import Warehouse
from claimdock.sources.tables import table_path
from claimdock.streaming.ingest import ingest
from claimdock.streaming.running import run_stream


class DrillStop(RuntimeError):
    """The failure that a drill brings about."""


class _FailBeforeTrailers(Warehouse):
    """Dies within a commit, with headers and details in their tables and nothing else yet."""

    def move(self, source: str, target: str) -> None:
        if target.startswith(table_path(self.root, TRAILER.table)):
            raise DrillStop
        super().move(source, target)


def landing_run_restart(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Stop a run once it has written headers and details, then let a new loader finish the work."""
    first = create_warehouse_loader(spark, data_dir, out_dir, initial_ledger=data_dir)
    warehouse = first.store.root
    files = with_ledger_state(first.landing.listing(), first.ledger())
    due = stage(files.filter("due").drop(*STATE_COLUMNS))
    try:
        dataclasses.replace(first, store=_FailBeforeTrailers(spark, warehouse)).run(
            run_time
        )
    except DrillStop:
        pass
    else:
        raise RuntimeError(
            "the run had nothing to store, so the drill could not stop it"
        )

    second = create_warehouse_loader(spark, data_dir, warehouse)
    second.run(run_time)
    statuses = with_ledger_state(due, second.ledger()).selectExpr(
        "file_id",
        "case when done then 'yes' when due then 'no' else 'failed' end as status",
    )
    return second.with_stored_counts(statuses, "file_id")


def stream_ingest_replay(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Crash the streaming load between storing a batch and recording that, then restart it."""
    first = create_warehouse_loader(spark, data_dir, out_dir)
    warehouse = first.store.root

    def store_and_stop(arrivals: DataFrame, batch_no: int) -> None:
        first.run(run_time, arrivals)
        raise DrillStop(f"after storing batch {batch_no}")

    try:
        run_stream(first.landing.arrivals(), store_and_stop, warehouse)
    except StreamingQueryException as error:
        if DrillStop.__name__ not in str(error):
            raise

    second = create_warehouse_loader(spark, data_dir, warehouse)
    ingest(second, warehouse, lambda: run_time)
    return aggregate(
        second.stored_records(),
        ["target", "file_id"],
        "count(*) as n_rows",
        "count(distinct rec_no) as n_rec_nos",
        "sum(rec_no) as rec_no_sum",
    )
