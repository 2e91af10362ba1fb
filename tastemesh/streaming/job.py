"""Base class for streaming jobs: one directory for the checkpoint and tables, and exactly-once batch writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastemesh.plans.staging import scratch_scope, stage
from tastemesh.sources.store import StoredTable


class StreamJob(ABC):
    """A streaming job that incrementally updates stored tables.

    On restart, Spark replays the uncommitted micro-batch under the same label. Tables skip labels
    they have already committed, so no row is lost or duplicated. Jobs do not set watermarks,
    because late data must never be dropped.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark, self.folder = spark, output_dir

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        parted_by: str | None = None,
    ) -> StoredTable:
        """Return a table in this job's directory. Set `parted_by` on lookup tables to enable partition pruning."""
        return StoredTable(self.spark, f"{self.folder}/{name}", schema, keys, parted_by)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operations."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the tables with one staged micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all micro-batches processed so far."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger `interval`, such as '1 minute'; if omitted, process available input and stop."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(stage(batch), f"batch{batch_id}")

        writer = (
            self.transform(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream).awaitTermination()
        return self.result()
