"""Helpers for running NumPy code on Arrow batches with bounded memory."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import length_hint
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

_ELEMENTS_PER_BATCH = 1 << 19


def release_unused_memory() -> None:
    """Return memory freed by earlier batches and jobs to the OS; allocators otherwise retain it."""
    pa.default_memory_pool().release_unused()
    # The call above only covers Arrow's default pool. NumPy and fetched batches use the libc heap.
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def map_values(
    func: Callable[..., Any], ddl: str, *input_columns: Column | str
) -> Column:
    """Apply `func` row by row to `input_columns` as an Arrow UDF with return type `ddl`."""
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *(c.to_pylist() for c in columns))), arrow_type)

    return arrow_udf(process_batch, spark_type)(*input_columns)


def map_rows(
    df: DataFrame, func: Callable[..., Iterable[tuple]], ddl: str, keep: Sequence[str]
) -> DataFrame:
    """Flat-map `func` over the rows, emitting one output row per tuple it yields.

    `func` receives the columns not in `keep`. The output has the `keep` columns followed by those
    defined in `ddl`.
    """
    added_schema = StructType.fromDDL(ddl)
    schema = StructType([*(df.schema[name] for name in keep), *added_schema])
    input_columns = [name for name in df.columns if name not in keep]
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]

    def build_output_batch(
        batch: pa.RecordBatch, output_rows: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *values = zip(*output_rows)
        passthrough_columns = batch.select(keep).take(list(row_indices)).columns
        return pa.record_batch(
            [*passthrough_columns, *map(pa.array, values, arrow_types)], schema.names
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows, element_count = [], 0
            for row_index, row in enumerate(
                zip(*(batch[name].to_pylist() for name in input_columns))
            ):
                for values in func(*row):
                    output_rows.append((row_index, *values))
                    element_count += 1 + sum(map(length_hint, values))
                    if element_count >= _ELEMENTS_PER_BATCH:
                        yield build_output_batch(batch, output_rows)
                        output_rows, element_count = [], 0
            if output_rows:
                yield build_output_batch(batch, output_rows)

    return df.mapInArrow(process_partition, schema)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_boundary = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.concatenate([[True], is_boundary]))


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[..., Sequence[np.ndarray]],
    ddl: str,
) -> DataFrame:
    """Call `func` on the column arrays of many complete groups at a time, sorted by all columns.

    Unlike `applyInArrow`, this has no per-group call overhead, so it scales to billions of small
    groups. `keys` must be the leading columns, and no group may be large.
    """
    schema = StructType.fromDDL(ddl)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_group = []
        for batch in batches:
            columns = [column.to_numpy() for column in batch.columns]
            if pending_group:
                columns = list(map(np.concatenate, zip(pending_group, columns)))
            last_group_start = find_run_starts(*columns[: len(keys)])[-1]
            pending_group = [column[last_group_start:] for column in columns]
            if last_group_start:
                complete_groups = (column[:last_group_start] for column in columns)
                yield pa.record_batch(list(func(*complete_groups)), schema.names)
        if pending_group:
            yield pa.record_batch(list(func(*pending_group)), schema.names)

    sorted_df = df.repartition(*keys).sortWithinPartitions(*df.columns)
    return sorted_df.mapInArrow(process_partition, schema)
