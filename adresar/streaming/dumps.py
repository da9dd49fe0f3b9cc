"""Streaming ingestion of XML dump files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from adresar.plans.loading import Delivery, load
from adresar.plans.resumable import FILES_PER_BATCH, import_files
from adresar.plans.warehouse import Warehouse
from adresar.sources.dump_files import IGNORED, route_files, list_routed_files
from adresar.sources.location import Location
from adresar.sources.table import BatchId
from adresar.streaming.batches import MicroBatchJob

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_HIDDEN_PATH_PATTERN = r"(^|/)(\.|_[^/=]*(/|\z))"


class DumpImporter(MicroBatchJob):
    """Appends the records of each new file under `inbox/<delivery>/` exactly once.

    Files must be moved into the inbox atomically. The stream carries only file metadata; contents
    are read in byte ranges, as in a batch import.
    """

    def __init__(
        self, warehouse: Warehouse, inbox: str, files_per_batch: int = FILES_PER_BATCH
    ):
        self._warehouse = warehouse
        self.inbox = Location(warehouse.spark, inbox)
        self._files_per_batch = files_per_batch

    def arrivals(self) -> DataFrame:
        """Return the source stream of new inbox files, routed to their target tables."""
        source_df = self._warehouse.spark.readStream.load(
            self.inbox.uri,
            format="binaryFile",
            schema=_FILE_SCHEMA,
            recursiveFileLookup=True,
            maxFilesPerTrigger=self._files_per_batch,
            # By default, Spark ignores files more than a week older than the newest one.
            maxFileAge="36500d",
        )
        files_df = source_df.select(
            col("path").alias("location"),
            substr("path", lit(len(self.inbox.uri) + 2)).alias("file_path"),
            col("length").alias("size_bytes"),
        )
        return route_files(files_df).filter(col("table_name") != IGNORED)

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Load a micro-batch of routed files into the warehouse."""
        load(self._warehouse, Delivery.of_tables_in(batch_df), batch=batch_id)

    def sweep(self) -> None:
        """Import the files that Spark's file stream source skips, each exactly once.

        Spark skips empty files and those whose file or directory name starts with `_` or `.`.
        Call this only while the stream is stopped.
        """
        delivery_dirs = [f"{self.inbox.uri}/{name}" for name in self.inbox.names()]
        is_skipped = (col("size_bytes") == 0) | col("file_path").rlike(
            _HIDDEN_PATH_PATTERN
        )
        files_df = list_routed_files(self._warehouse.spark, delivery_dirs).filter(
            is_skipped
        )
        import_files(self._warehouse, files_df, self._files_per_batch)
