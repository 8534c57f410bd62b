"""Helpers for reading file streams and running streaming queries once or indefinitely."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.sources.sinks import get_result_path
from tallyhouse.sources.stored import BatchId, StoredTable

# Limits the micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 256 * 2**30

# Streaming state grows with key cardinality, so store it on disk instead of on the JVM heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_arrivals(
    spark: SparkSession,
    path: str,
    schema: str,
    max_bytes_per_batch: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read existing and newly arriving Parquet files under `path` as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_batch
    )
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


@dataclass(frozen=True)
class Feed:
    """A configured stream writer and a `read` callable that returns its output table.

    The checkpoint is stored alongside the table, so each run resumes where the last one stopped.
    """

    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop and return the output table."""
        self.writer.trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Process new files every `interval` until the returned query is stopped."""
        return self.writer.trigger(processingTime=interval).start()


def maintain_table(
    stream: DataFrame,
    folder: str,
    keys: Sequence[str],
    apply_batch: Callable[[StoredTable, DataFrame, BatchId], None] = StoredTable.merge,
    bucket_by: Sequence[str] | None = None,
    follow_shuffle: bool = False,
) -> Feed:
    """Build a `Feed` that applies each micro-batch to the stored table at `folder/result`.

    By default rows are upserted by key, which suits a streaming aggregation. Spark retries a batch
    after a failure, so `apply_batch` must be idempotent. Any `STATE_SETTINGS` that are not already
    configured are set on the session.

    Set `follow_shuffle` for a streaming aggregation by `keys`. Spark does not rebalance the writes
    of a stateful stream, so without it each task writes a file to every bucket.
    """
    conf = stream.sparkSession.conf
    for name in STATE_SETTINGS.keys() - conf.getAll.keys():
        conf.set(name, STATE_SETTINGS[name])

    def open_result_table(spark: SparkSession) -> StoredTable:
        path = get_result_path(folder, "result")
        return StoredTable(
            spark, path, keys, bucket_by=bucket_by, follow_shuffle=follow_shuffle
        )

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        apply_batch(
            open_result_table(batch_df.sparkSession),
            batch_df,
            BatchId("stream", epoch_id),
        )

    writer = stream.writeStream.option(
        "checkpointLocation", get_result_path(folder, "checkpoint")
    )
    writer = writer.outputMode("update").foreachBatch(process_batch)
    return Feed(writer, lambda: open_result_table(stream.sparkSession).read())
