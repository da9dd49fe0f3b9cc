"""Row numbering and running maxima over sequences too large for one task.

A plain window would process a whole sequence in one task. These functions range-partition it,
process each partition independently, and carry a single value between partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from adresar.functions.values import ColumnOrName
from adresar.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_column: str
) -> DataFrame:
    """Add a column that numbers all rows from 1 in the given order."""
    # Materialize first so ids are stable across retries. The ids also let ties span partitions.
    with_ids = materialize(df).withColumn(output_column, monotonically_increasing_id())
    partitioned = materialize(
        with_ids.orderBy(*order_by, output_column).withColumns(
            {
                "_range": spark_partition_id(),
                output_column: monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min(output_column), count("*")).collect()
    )
    start_numbers = accumulate(
        (row_count for _, _, row_count in partition_stats), initial=1
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for (partition_id, min_id, _), start_number in zip(partition_stats, start_numbers):
        offsets[partition_id] = start_number - min_id
    offset = lit(offsets).cast("array<bigint>")[col("_range")]
    return partitioned.withColumn(output_column, col(output_column) + offset).drop(
        "_range"
    )


def with_preceding_max(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the maximum `value` over preceding rows with the same key; null for a key's first row.

    The `order_by` values must be unique within a key.
    """
    repartitioned = df.withColumn("_value", value).repartitionByRange(*keys, *order_by)
    local_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    cross_partition_window = Window.partitionBy(*keys).orderBy("_range")

    def get_preceding_max(window) -> Column:
        return F.max("_value").over(window.rowsBetween(Window.unboundedPreceding, -1))

    materialized = materialize(repartitioned.withColumn("_range", spark_partition_id()))
    carryover = (
        materialized.groupBy("_range", *keys)
        .agg(F.max("_value").alias("_value"))
        .select(
            "_range", *keys, get_preceding_max(cross_partition_window).alias("_carried")
        )
        .filter("_carried IS NOT NULL")
    )
    # Only a partition's first key can start in an earlier partition, so `carryover` has at most
    # one row per partition and is safe to broadcast.
    return (
        materialized.join(broadcast(carryover), ["_range", *keys], "left")
        .withColumn(
            output_column, greatest("_carried", get_preceding_max(local_window))
        )
        .drop("_range", "_value", "_carried")
    )
