"""Run a batch job on each micro-batch of a stream."""

import json
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adresar.sources.location import Location
from adresar.sources.scratch import scratch_scope
from adresar.sources.table import BatchId


class Stopped(Exception):
    """Raised to stop a stream mid-batch on request."""


class MicroBatchJob(ABC):
    """Base class for jobs that write each micro-batch to stored tables.

    After a restart, Spark replays the last uncommitted micro-batch. The job passes its `BatchId`
    to every table it writes, and a table skips any batch it has already committed.
    """

    @abstractmethod
    def process(self, df: DataFrame, batch: BatchId) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger every `interval` (e.g. "1 minute"), or by default run until caught up."""
        spark = stream.sparkSession

        def process_batch(df: DataFrame, batch_number: int) -> None:
            # The query ID is tied to the checkpoint, so a new checkpoint restarts batch numbering.
            query_id = json.loads(
                Location(spark, f"{checkpoint}/metadata").read_text()
            )["id"]
            with scratch_scope(spark):
                self.process(df, BatchId(query_id, batch_number))

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.start(checkpointLocation=checkpoint)
