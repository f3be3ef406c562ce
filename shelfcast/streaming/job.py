"""Base class and shared configuration for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfcast.storage.folders import scratch_scope

# RocksDB keeps state on disk and checkpoints only changes, so a batch's cost scales with the keys it touches.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


class StreamJob(ABC):
    """Base class for streaming jobs that keep their tables and checkpoint in one directory.

    On restart, Spark replays the last batch with the same ID. Table writes are idempotent per batch ID,
    which gives exactly-once semantics even if some of the batch's writes had already completed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that precede ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all rows processed so far, read from the job's tables."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or with ``availableNow`` if none is given."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store_and_tidy)
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _use_state_store_config(self.spark):
            return writer.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            ).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all rows that have arrived since the last run, and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _store_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(batch_df, batch_id)


@contextmanager
def _use_state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store config. It is only needed at startup, when a query copies the session config."""
    with _query_start_lock:
        previous_config = {key: spark.conf.get(key, None) for key in STATE_STORE_CONFIG}
        try:
            for key, value in STATE_STORE_CONFIG.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_config.items():
                spark.conf.unset(key)
                if value is not None:
                    spark.conf.set(key, value)
