"""Base class and helpers for streaming jobs: checkpoint recovery and idempotent batch writes."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from carestrata.operators.sizing import input_bytes
from carestrata.sources.feeds import (
    STREAM_BATCH_BYTES,
    read_source,
    source_path,
    stream_source,
)
from carestrata.sources.scratch import new_scratch_path, short_lived_scratch
from carestrata.sources.stored import StoredTable


class StreamJob(ABC):
    """A streaming job that writes to stored tables under ``destination``.

    Spark may replay the last micro-batch after a restart. Each table version is published with its
    batch ID, so :func:`is_batch_pending` can tell which tables still need the batch.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, destination: str):
        self.spark = spark
        self.destination = destination

    def start(self, stream: DataFrame, **trigger: object) -> StreamingQuery:
        """Start or resume the job. Without a ``trigger`` it runs until it is stopped."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.destination}/_checkpoint")
            .foreachBatch(self._handle_batch)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""
        return stream

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of :meth:`prepare` output to the destination tables."""

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.spark):
            self.write_batch(batch, batch_id)


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether the batch has not yet been committed to the table."""
    return table.version().labels.get("batch_id", -1) < batch_id


def discard(batch: DataFrame) -> None:
    """Write a replayed batch to the no-op sink, since Spark commits state only for executed batches."""
    batch.write.format("noop").mode("append").save()


def replay_as_stream(
    spark: SparkSession,
    source_dir: str,
    table: str,
    num_batches: int = 3,
    batch_bytes: int = STREAM_BATCH_BYTES,
) -> DataFrame:
    """Replay an entire source table as a stream to backfill a streaming job.

    The stream has roughly ``num_batches`` micro-batches, or more if they would exceed ``batch_bytes``.
    A table with enough files is read in place; otherwise it is copied into smaller files.
    """
    df = read_source(spark, source_dir, table)
    landing_dir = source_path(source_dir, table)
    if len(df.inputFiles()) < num_batches:
        landing_dir = new_scratch_path(spark, "landing")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(landing_dir)
        df = spark.read.schema(df.schema).parquet(landing_dir)
    target_batch_bytes = math.ceil(input_bytes(df) / num_batches)
    return stream_source(
        spark, landing_dir, table, min(target_batch_bytes, batch_bytes)
    )
