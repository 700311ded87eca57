"""Load files as they arrive."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from claimdock.loader import Loader
from claimdock.streaming.running import run_stream


def now() -> datetime:
    return datetime.now(UTC)


def ingest(
    loader: Loader,
    checkpoint_folder: str,
    clock: Callable[[], datetime] = now,
    interval: str | None = None,
) -> None:
    """Run the loader on each micro-batch of file arrivals.

    The ledger provides exactly-once semantics: when a batch is replayed after a crash, files that
    were already loaded are skipped.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        loader.run(clock(), loader.landing.files_in(batch))

    run_stream(loader.landing.arrivals(), load_batch, checkpoint_folder, interval)
