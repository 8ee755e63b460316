"""Helpers for reading event logs as streams and writing each micro-batch to a `TableStore` exactly once."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from fareledger.incremental.pricing import lookups_changed
from fareledger.operators.frames import create_empty_df
from fareledger.parallel import run_in_parallel
from fareledger.scratch import temporary_folder
from fareledger.session import default_settings, is_single_machine
from fareledger.sources.schemas import EVENT_LOGS, SCHEMAS
from fareledger.sources.store import Revision, TableStore
from fareledger.sources.tables import ParquetTables, Tables

# Keyword arguments for `DataStreamWriter.trigger`, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

REPLAY_BATCHES = 3

# State never expires, so keep it on disk in RocksDB rather than on the executor heap. Session config takes precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


def read_stream(
    spark: SparkSession, folder: str, source: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory as a stream, using the source's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[source])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder).select(*SCHEMAS[source].fieldNames())


class StreamedTables(ParquetTables):
    """Input tables with the event logs read as streams. Each event log path must be a directory.

    Lookup tables are reloaded on every access, so each micro-batch of a running job sees the latest FX rates.
    """

    def __init__(
        self, spark: SparkSession, folder: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, folder)
        self._files_per_batch = files_per_batch

    def __getitem__(self, name: str) -> DataFrame:
        if name in EVENT_LOGS:
            return read_stream(self.spark, self.path(name), name, self._files_per_batch)
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))


@contextmanager
def replay(
    spark: SparkSession,
    folder: str,
    sources: Sequence[str],
    batches: int = REPLAY_BATCHES,
) -> Iterator[Tables]:
    """Yield the input tables, with each log in `sources` streamed in about `batches` micro-batches.

    Logs with enough files are streamed in place. Others are first repartitioned by arrival time into temporary files.
    """
    tables = ParquetTables(spark, folder)

    def create_stream(source: str, temp_path: str) -> DataFrame:
        log_df, path = tables[source], tables.path(source)
        num_files = len(log_df.inputFiles())
        if num_files < max(batches, 2):
            num_partitions = max(batches, log_df.rdd.getNumPartitions())
            log_df.repartitionByRange(
                num_partitions, "received_at", xxhash64(*log_df.columns)
            ).write.parquet(temp_path)
            num_files = len(
                spark.read.schema(log_df.schema).parquet(temp_path).inputFiles()
            )
            path = temp_path
        return read_stream(spark, path, source, math.ceil(num_files / batches))

    with temporary_folder(spark, "arrivals") as temp_dir:
        yield ChainMap(
            run_in_parallel(
                spark,
                sources,
                lambda source: create_stream(source, f"{temp_dir}/{source}"),
            ),
            tables,
        )


def replay_into_store(
    start_query: Callable[[Tables, TableStore], StreamingQuery],
    spark: SparkSession,
    folder: str,
    sources: Sequence[str],
) -> Revision:
    """Run a streaming job to completion over stored logs, writing to a new store, and return the final snapshot."""
    store = TableStore(spark)
    with replay(spark, folder, sources) as tables:
        start_query(tables, store).awaitTermination()
    return store.begin()


def write_to_store(
    stream_df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Revision, DataFrame], Any],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to `process_batch`. Aggregations emit only updated groups.

    Writes are idempotent: they are committed atomically with the batch ID, so a batch that Spark replays after a
    restart is not written twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        revision = store.begin()
        if revision.has_applied(batch_id):
            # The batch must still be executed for Spark to update its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(revision, batch_df)
        revision.commit(batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with _QUERY_START_LOCK, default_settings(
        store.spark, _get_state_settings(store.spark)
    ):
        return writer.option("checkpointLocation", f"{store.root}/checkpoint").start()


def write_with_lookup_refresh(
    stream_df: DataFrame,
    lookups: Tables,
    store: TableStore,
    process_batch: Callable[[Revision, DataFrame], Any],
    trigger: Trigger,
) -> StreamingQuery:
    """Like `write_to_store`, but first process an empty batch if the lookups have changed since the last batch."""
    revision = store.begin()
    if lookups_changed(revision, lookups):
        process_batch(revision, create_empty_df(store.spark, stream_df.schema))
        revision.commit()
    return write_to_store(stream_df, store, process_batch, trigger)


def _get_state_settings(spark: SparkSession) -> dict[str, str]:
    if not is_single_machine(spark):
        return _STATE_SETTINGS
    # Each shuffle partition has its own RocksDB instance, and Spark's default of 200 is too many for one machine.
    return {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
