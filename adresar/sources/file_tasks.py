"""Executor-side file and folder operations for `mapInArrow`.

Spark's built-in file sources skip empty files and collect the full listing in one process. This
module is pickled by value, so executors do not need the package installed.
"""

import re
import sys
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", location), safe="/:@")
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file by its Spark URI for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because a row may contain an entire file."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield batch.slice(index, 1).to_pylist()[0]


def list_entries(batches: Batches, recursive: bool) -> Batches:
    """Expand folder rows (null `size_bytes`) into their entries. File rows pass through."""
    for batch in batches:
        entries = []
        for entry in batch.to_pylist():
            if entry["size_bytes"] is not None:
                entries.append(entry)
                continue
            filesystem, path = _resolve_filesystem(entry["location"])
            file_infos = [filesystem.get_file_info(path)]
            if not file_infos[0].is_file:
                file_infos = filesystem.get_file_info(
                    fs.FileSelector(path, recursive=recursive)
                )
            for info in file_infos:
                path_suffix = info.path[len(path) :]
                paths = {
                    name: entry[name] + path_suffix
                    for name in ("location", "file_path")
                }
                entries.append(
                    entry | paths | {"size_bytes": info.size if info.is_file else None}
                )
        yield pa.RecordBatch.from_pylist(entries, batch.schema)


def write_files(batches: Batches, drafts: str) -> Batches:
    """Write each row's `content` to its `location`, staging it in `drafts` so retries are safe."""
    for row in iter_rows(batches):
        filesystem, path = _resolve_filesystem(row["location"])
        staging_path = f"{_resolve_filesystem(drafts)[1]}/{uuid4().hex}"
        with filesystem.open_output_stream(staging_path, compression=None) as stream:
            stream.write(row["content"])
        filesystem.create_dir(path.rpartition("/")[0])
        filesystem.move(staging_path, path)
    yield from ()


cloudpickle.register_pickle_by_value(sys.modules[__name__])
