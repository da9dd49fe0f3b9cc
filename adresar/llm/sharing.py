"""Broadcast values stored in memory once per executor and shared by all its Python workers."""

import mmap
import pickle
from functools import cached_property
from tempfile import TemporaryFile
from typing import Any
from uuid import uuid4

from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession

# Aligned arrays are faster to read. Offsets must allow for the pickle header that starts the file.
_ALIGNMENT, _PICKLE_HEADER_BYTES = 64, 7


def _broadcast_concatenated(
    sc: SparkContext, chunks: list[bytes | memoryview]
) -> Broadcast:
    """Broadcast the chunks as one `bytes`, via a temp file unless Spark I/O encryption is on."""
    if (
        sc.getConf().get("spark.io.encryption.enabled", "false").strip().lower()
        == "true"
    ):
        return sc.broadcast(b"".join(chunks))
    with TemporaryFile() as file:
        file.writelines(chunks)
        file.flush()
        mapped_file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        return sc.broadcast(pickle.PickleBuffer(mapped_file))


class ZeroCopyBroadcast:
    """A broadcast whose `value` exposes NumPy and Arrow arrays as read-only, zero-copy views.

    Spark stores a broadcast as one file per executor. Normally each worker loads its own copy and
    retains it while idle. Here, workers memory-map the file for the duration of a task instead.
    """

    def __init__(self, spark: SparkSession, value: Any):
        buffers = []
        pickled = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
        self._mark, self._spans = uuid4().bytes, []
        chunks, stop = [self._mark], len(self._mark)
        for chunk in (pickled, *(buffer.raw() for buffer in buffers)):
            start = stop + -(_PICKLE_HEADER_BYTES + stop) % _ALIGNMENT
            chunks += [bytes(start - stop), chunk]
            stop = start + len(chunk)
            self._spans.append(slice(start, stop))
        self._broadcast = _broadcast_concatenated(spark.sparkContext, chunks)

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "value"}

    def _content(self) -> memoryview:
        """Return the memory-mapped payload, falling back to a copy if Spark encrypts its files."""
        if path := getattr(self._broadcast, "_path", None):
            with open(path, "rb") as file:
                mapped_file = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
            if (start := mapped_file.find(self._mark)) >= 0:
                return memoryview(mapped_file)[start:]
        return memoryview(self._broadcast.value)

    @cached_property
    def value(self) -> Any:
        """The deserialized broadcast value."""
        pickled, *buffers = map(self._content().__getitem__, self._spans)
        return pickle.loads(pickled, buffers=buffers)
