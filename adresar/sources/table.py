"""Versioned Parquet tables with atomic commits, so interrupted jobs can restart safely.

Plain Parquet cannot replace rows atomically or detect an already committed batch. Each write
therefore goes to its own folder, and a small JSON manifest, published last, lists the folders that
make up the table. An upsert appends the new rows along with the replaced keys, and reads drop the
older rows for those keys with an anti-join. Nothing is overwritten or deleted: a DataFrame read
earlier stays valid, and a failed write is never visible in the table.
"""

import json
from collections.abc import Sequence
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from adresar.operators.joins import BloomFilter, get_broadcast_threshold, union_by_name
from adresar.session import PARQUET_CODEC
from adresar.sources.location import Location

MAX_WRITES = 16


class BatchId(NamedTuple):
    """A writer name and batch number. A table commits each batch once, in increasing order."""

    writer: str
    number: int


class _Version(NamedTuple):
    """A manifest. `writes` are folder names that sort by age; `replacing` ones have delete keys."""

    number: int
    writes: list[str]
    replacing: list[str]
    last_batches: dict[str, int]
    notes: dict[str, Any]


class Table:
    """A single-writer Parquet table with a declared schema.

    Rows can be replaced by `key`. Files are sorted by `order` (the key by default), so a filter on
    the first sort column skips most files. The partition column must have low cardinality and
    contain only plain words or numbers. Passing a `batch` makes a write idempotent; extra keyword
    arguments are stored as commit metadata, available from `notes` until the next write.
    """

    def __init__(
        self,
        location: Location,
        ddl: str,
        partition_by: str | None = None,
        key: str | None = None,
        order: Sequence[str] = (),
    ):
        self.spark = location.spark
        self.location = location
        self.schema = StructType.fromDDL(ddl)
        self.partition_by = partition_by
        self.key = key
        self._order = order
        self._ddl = ddl
        self._versions = location / "_versions"
        self._seen: _Version | None = None

    def read(self) -> DataFrame:
        """Read the current snapshot, which is empty if the table was never written."""
        current = self._current()
        return self._rows_of(current.writes, current.replacing)

    def version(self) -> int:
        """Return the number of committed writes."""
        return self._current().number

    def last_batch(self, writer: str) -> int:
        """Return the last batch number committed by `writer`, or -1 if there is none."""
        return self._current().last_batches.get(writer, -1)

    def notes(self) -> dict[str, Any]:
        """Return the metadata stored with the latest commit."""
        return self._current().notes

    def append(
        self, df: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> None:
        """Append rows, matching columns by name and filling missing columns with null."""
        self._write(df, batch, metadata)

    def overwrite(
        self, df: DataFrame, batch: BatchId | None = None, **metadata: Any
    ) -> None:
        """Replace all rows. `df` may be derived from this table."""
        self._write(df, batch, metadata, keep=0)

    def replace_keys(
        self,
        keys: DataFrame,
        df: DataFrame,
        batch: BatchId | None = None,
        **metadata: Any,
    ) -> None:
        """Replace the rows matching `keys` (null-safe) with `df`, without rewriting any files."""
        self._write(df, batch, metadata, replaced=keys.select(self.key))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by superseded or failed writes, for the table owner to delete."""
        active_writes = set(self._current().writes)
        return [
            f"{parent.uri}/{name}"
            for parent in (self.location, self.location / "replaced")
            for name in parent.names()
            if name.startswith("write=") and name not in active_writes
        ]

    def _scan(self, base_path: str, writes: list[str], ddl: str) -> DataFrame:
        reader = self.spark.read.schema(f"{ddl}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{write}" for write in writes))

    def _replaced_by(self, writes: list[str]) -> DataFrame:
        ddl = f"{self.key} {self.schema[self.key].dataType.simpleString()}"
        return self._scan(f"{self.location.uri}/replaced", writes, ddl)

    def _rows_of(self, writes: list[str], upserts: list[str]) -> DataFrame:
        if not writes:
            return self.spark.range(0).limit(0).to(self.schema)
        df = self._scan(self.location.uri, writes, self._ddl)
        if upserts:
            df = self._unreplaced(df, upserts)
        return df.selectExpr(*self.schema.names)

    def _unreplaced(self, df: DataFrame, upserts: list[str]) -> DataFrame:
        """Drop superseded rows. A Bloom filter limits the shuffle if keys can't be broadcast."""
        replaced = self._replaced_by(upserts)
        unaffected = []
        key_bytes = sum(
            (self.location / "replaced" / write).size() for write in upserts
        )
        if key_bytes > get_broadcast_threshold(self.spark):
            bloom_filter = BloomFilter(replaced.select(self.key))
            df, unaffected = bloom_filter.passing(df), [bloom_filter.others(df)]
        is_superseded = expr(f"{self.key} <=> _key AND write < _by")
        return union_by_name(
            [
                df.join(replaced.toDF("_key", "_by"), is_superseded, "left_anti"),
                *unaffected,
            ]
        )

    def _arranged(self, df: DataFrame) -> DataFrame:
        if self._order:
            return df.orderBy(*self._order)
        if self.partition_by:
            # Rebalancing gives a small partition one file and spreads a large one over many tasks.
            df = df.hint("rebalance", self.partition_by)
        sort_columns = [name for name in (self.partition_by, self.key) if name]
        return df.sortWithinPartitions(*sort_columns) if sort_columns else df

    def _write(
        self,
        df: DataFrame,
        batch: BatchId | None,
        metadata: dict,
        keep: int | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Commit a new write, retaining the first `keep` existing writes (all by default)."""
        current = self._current()
        if batch and batch.number <= current.last_batches.get(batch.writer, -1):
            return
        version_number = current.number + 1
        retained_writes = current.writes[:keep]
        write_dir = f"write=w{version_number:012}{uuid4().hex}"
        writer = self._arranged(df.to(self.schema)).write.option(
            "compression", PARQUET_CODEC
        )
        writer.parquet(
            f"{self.location.uri}/{write_dir}", partitionBy=self.partition_by
        )
        upserts = [name for name in current.replacing if name in retained_writes]
        if replaced is not None and retained_writes:
            replaced.write.parquet(f"{self.location.uri}/replaced/{write_dir}")
            upserts.append(write_dir)
        last_batches = current.last_batches | (
            {batch.writer: batch.number} if batch else {}
        )
        new_version = _Version(
            version_number,
            [*retained_writes, write_dir],
            upserts,
            last_batches,
            metadata,
        )
        self._version_file(version_number).publish_text(
            json.dumps(new_version._asdict())
        )
        if len(new_version.writes) > MAX_WRITES:
            self._fold_recent_writes(new_version)

    def _fold_recent_writes(self, version: _Version) -> None:
        """Compact the newest writes into one, stopping at a write larger than their total size."""
        sizes = [(self.location / write).size() for write in version.writes]
        keep = len(sizes) - 2
        while keep and sizes[keep - 1] <= sum(sizes[keep:]):
            keep -= 1
        recent_writes = version.writes[keep:]
        upserts = [write for write in version.replacing if write in recent_writes]
        keys = (
            self._replaced_by(upserts).select(self.key).distinct() if upserts else None
        )
        self._write(
            self._rows_of(recent_writes, upserts), None, version.notes, keep, keys
        )

    def _version_file(self, version_number: int) -> Location:
        return self._versions / f"{version_number:012}.json"

    def _current(self) -> _Version:
        """Return the latest version. The folder is listed once; later calls probe for new ones."""
        latest = self._seen or _Version(0, [], [], {}, {})
        next_manifest = self._version_file(latest.number + 1)
        if not self._seen:
            next_manifest = self._versions.last_match("*.json") or next_manifest
        while next_manifest.exists():
            latest = _Version(**json.loads(next_manifest.read_text()))
            next_manifest = self._version_file(latest.number + 1)
        self._seen = latest
        return latest
