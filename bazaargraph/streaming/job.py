"""Base classes for streaming jobs: startup, checkpoint recovery and idempotent batch writes."""

import logging
import threading
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bazaargraph.session import SHUFFLE_WIDTH, holding, get_shuffle_partitions
from bazaargraph.sources import filesystem
from bazaargraph.sources.batch_tables import INITIAL_BATCH_ID, BatchLog, UpsertTable
from bazaargraph.sources.replay import Replay

# Disable no-data batches so that late-event handling depends on the input, not on timing.
_DISABLE_NO_DATA_BATCHES_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false"
}
# The default state store holds all state on the executors' heap; RocksDB keeps it on their disks.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local file system, the default checkpoint file manager spawns a process for every rename.
_CHECKPOINT_FILE_MANAGER_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session config on startup, so only one may start at a time.
_start_lock = threading.Lock()
_logger = logging.getLogger(__name__)


class StreamJob(ABC):
    """Base class for a streaming query and its sink table.

    Each batch writes to ``table`` last, which marks the batch as committed. The checkpoint must
    stay consistent with the table, so it is stored under ``output`` by default.
    """

    output_mode = "append"
    # Whether the state that Spark keeps for ``transform`` grows with the stream.
    has_large_state = False

    def __init__(
        self, spark: SparkSession, output: str, table: BatchLog | UpsertTable
    ) -> None:
        self.spark = spark
        self.output = output
        self.table = table
        self._progress: str | None = None

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the job's incremental transformations. Spark manages any state."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output. An incomplete write may be retried."""

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.table.read().drop("batch_id")

    def settings(self, progress: str) -> dict[str, str]:
        """Return the query's Spark config. Session values override the state storage defaults."""
        defaults = {}
        if self.has_large_state:
            defaults |= _ROCKSDB_STATE_STORE_CONF
        if filesystem.is_local_filesystem(self.spark, progress):
            defaults |= _CHECKPOINT_FILE_MANAGER_CONF
        storage_conf = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        return (
            storage_conf
            | _DISABLE_NO_DATA_BATCHES_CONF
            | {SHUFFLE_WIDTH: str(self.width())}
        )

    def width(self) -> int:
        """Return the shuffle partition count. For state, it cannot change after the first start."""
        return get_shuffle_partitions(self.spark)

    def start(
        self, stream: DataFrame, progress: str | None = None, **trigger: str | bool
    ) -> StreamingQuery:
        """Start or resume the job.

        ``progress`` is the checkpoint location. ``trigger`` is passed to Spark's ``trigger()``.
        """
        progress = progress or f"{self.output}/_progress"
        offsets = filesystem.list_child_names(
            self.spark, f"{progress}/offsets", "[0-9]*"
        )
        if not offsets and any(
            batch_id > INITIAL_BATCH_ID for batch_id in self.table.batch_ids()
        ):
            raise ValueError(
                f"{self.output} holds batches, but {progress} has no record of them"
            )
        self._progress = progress
        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", progress)
            .foreachBatch(self._deliver)
        )
        with _start_lock, holding(stream.sparkSession, self.settings(progress)):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame, progress: str | None = None) -> Self:
        """Process all currently available data, then stop."""
        query = self.start(stream, progress, availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def replay(self, source: Replay) -> Self:
        """Replay the rows of a stored table that this job has not processed yet, then stop."""
        query = self.start(source.stream())
        try:
            source.feed(query.processAllAvailable)
        finally:
            query.stop()
        return self

    def _deliver(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has(batch_id):
            _logger.warning(
                "%s already has batch %d; not writing it again", self.output, batch_id
            )
            # Spark only commits a batch's state once its rows are computed, so force evaluation.
            # A stateful query would have created this directory when the batch was first written.
            if filesystem.exists(self.spark, f"{self._progress}/state"):
                batch.write.format("noop").mode("append").save()
        else:
            self.write_batch(batch, batch_id)


class AppendJob(StreamJob):
    """A job that appends the rows of each batch to a ``BatchLog``."""

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.append(batch, batch_id)


class UpsertJob(StreamJob):
    """A job that upserts the changed rows of each batch into an ``UpsertTable``."""

    output_mode = "update"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)
