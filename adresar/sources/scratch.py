"""Materialize intermediate results in the cluster's shared checkpoint folder.

Writing a table truncates lineage, survives executor loss and gives the optimizer accurate sizes.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from adresar.session import PARQUET_CODEC, is_local
from adresar.sources.location import Location

_current_scratch_folder: ContextVar[str | None] = ContextVar(
    "enclosing_scratch_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adresar-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A uniquely named temporary folder, deleted when its `scratch_scope` or the JVM exits."""

    def __init__(self, spark: SparkSession):
        scope_uri = _current_scratch_folder.get()
        super().__init__(
            spark, f"{scope_uri or _get_scratch_root(spark)}/adresar-{uuid4().hex}"
        )
        self._files.mkdirs(self._path)
        if not scope_uri:
            self._files.deleteOnExit(self._path)

    def store(
        self, df: DataFrame, *partition_by: str, codec: str | None = None
    ) -> DataFrame:
        """Write `df` to this folder as Parquet and read it back."""
        partition_columns = list(partition_by) or None
        df.write.parquet(
            f"{self.uri}/rows", partitionBy=partition_columns, compression=codec
        )
        return self.spark.read.schema(df.schema).parquet(f"{self.uri}/rows")

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the block on exit. Intended for jobs that loop."""
    folder = ScratchFolder(spark)
    token = _current_scratch_folder.set(folder.uri)
    try:
        yield
    finally:
        _current_scratch_folder.reset(token)
        folder.discard()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Compute `df` once by writing it to a scratch table and reading it back."""
    return ScratchFolder(df.sparkSession).store(df, *partition_by)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Like `materialize`, but with stronger compression for tables with one row per address."""
    return ScratchFolder(df.sparkSession).store(df, codec=PARQUET_CODEC)
