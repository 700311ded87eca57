"""Write a stream to a warehouse, applying each micro-batch exactly once."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimdock.scratch import scratch_scope
from claimdock.sinks.warehouse import Warehouse

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = threading.Lock()


def _start_query(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query, using RocksDB to keep state off the heap unless a provider is configured."""
    with _start_lock:
        if spark.conf.get(_STATE_STORE_KEY, None):
            return writer.start()
        spark.conf.set(_STATE_STORE_KEY, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            spark.conf.unset(_STATE_STORE_KEY)


def run_stream(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> None:
    """Process all available data and stop, or keep triggering every `interval`, e.g. '1 minute'."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .trigger(**trigger)
    )
    query = _start_query(writer, stream_df.sparkSession)
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class StreamingUpsertTable:
    """A keyed table maintained by a single stream in a dedicated warehouse.

    Batch `n` is written as commit `n` and contains only the changed rows. A batch replayed after
    a crash is skipped if its commit already exists.
    """

    spark: SparkSession
    folder: str
    name: str
    keys: Sequence[str]

    def follow(
        self,
        stream_df: DataFrame,
        merge: Callable[[DataFrame, DataFrame | None], DataFrame] | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Upsert the output of a stream, and return the table once the stream terminates.

        If `merge` is given, upsert `merge(batch, current_table)` instead. `current_table` is None
        until the first commit.
        """

        def upsert_batch(batch: DataFrame, batch_id: int) -> None:
            warehouse = Warehouse(self.spark, self.folder)
            if batch_id < warehouse.n_commits:
                # Force evaluation: Spark saves a batch's state only if the batch is computed.
                batch.write.format("noop").mode("append").save()
                return
            with scratch_scope(self.spark):
                updates = merge(batch, self.read()) if merge else batch
                warehouse.commit(upserts={self.name: updates}, keys=self.keys)

        run_stream(stream_df, upsert_batch, self.folder, interval)
        if (table := self.read()) is not None:
            return table
        empty_df = self.spark.createDataFrame([], stream_df.schema)
        return merge(empty_df, None) if merge else empty_df

    def read(self) -> DataFrame | None:
        warehouse = Warehouse(self.spark, self.folder)
        return (
            warehouse.read_latest(self.name, self.keys) if warehouse.n_commits else None
        )
