"""Convert overlapping validity periods into timelines.

A timeline has one row per `objectid` and `day`, whose values apply until the entity's next row.
Its length is bounded by the number of calendar days, regardless of the number of versions.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    date_add,
    datediff,
    dense_rank,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

# The register's sentinel end date for open-ended versions. Days are numbered so that it maps to
# a large power of two, which avoids splitting these versions (the vast majority).
_OPEN_END_DATE = date(2079, 6, 6)
_OPEN_END_NUMBER = 1 << 32


def _reduce_overlapping_periods(versions: DataFrame, value: Column) -> DataFrame:
    """Reduce periods to (objectid, pivot, start, end, value) intervals with bounded overlap.

    As in an interval tree, each period is split at its *pivot*, the day whose number has the most
    trailing zero bits. Intervals on the same side of a pivot are nested, so a running maximum
    towards the pivot makes them disjoint. Each day then falls in at most one interval per bit.
    """

    def to_day_number(date_column: str) -> Column:
        return datediff(date_column, lit(_OPEN_END_DATE)) + _OPEN_END_NUMBER

    periods = versions.select(
        "objectid",
        to_day_number("startdate").alias("start"),
        to_day_number("enddate").alias("end"),
        value.alias("value"),
    ).filter("start < end")
    split_periods = (
        periods.withColumn("bit", expr("length(bin(start ^ end)) - 1"))
        .withColumn("pivot", expr("shiftleft(shiftright(end, bit), bit)"))
        .withColumn("outer", explode(array_remove(array("start", "end"), col("pivot"))))
        .groupBy("objectid", "pivot", "outer")
        .agg(F.max("value").alias("value"))
        .repartition("objectid")
    )
    offset = col("outer") - col("pivot")
    inward_window = Window.partitionBy("objectid", "pivot", offset > 0).orderBy(
        F.abs(offset).desc()
    )
    inner_bound = coalesce(lead("outer").over(inward_window), "pivot")
    return split_periods.select(
        "objectid",
        "pivot",
        least("outer", inner_bound).alias("start"),
        greatest("outer", inner_bound).alias("end"),
        F.max("value").over(inward_window).alias("value"),
    )


def build_max_value_timeline(versions: DataFrame, value: Column) -> DataFrame:
    """Build a timeline of `winner`: the maximum `value` among versions valid that day, or null."""
    timeline_window = Window.partitionBy("objectid").orderBy("number")
    interval_window = Window.partitionBy("objectid", "pivot", "start")
    bounds = (
        _reduce_overlapping_periods(versions, value)
        .withColumn("number", explode(array("start", "end")))
        .withColumn("own", dense_rank().over(timeline_window))
        .withColumn("last", F.max("own").over(interval_window))
    )
    # Propagate each interval's value to all of the entity's boundaries in [start, end).
    covered_bounds = explode(sequence("own", greatest("own", col("last") - 1)))
    day_number = F.max(when(col("bound") == col("own"), col("number")))
    return (
        bounds.withColumn("bound", covered_bounds)
        .groupBy("objectid", "bound")
        .agg(
            date_add(
                lit(_OPEN_END_DATE), (day_number - _OPEN_END_NUMBER).cast("int")
            ).alias("day"),
            F.max(when(col("own") < col("last"), col("value"))).alias("winner"),
        )
        .drop("bound")
    )


def drop_consecutive_duplicates(timeline: DataFrame, column: str) -> DataFrame:
    """Drop timeline rows where `column` is unchanged from the entity's previous row."""
    previous_value = lag(column).over(Window.partitionBy("objectid").orderBy("day"))
    flagged = timeline.withColumn("_repeats", previous_value.eqNullSafe(col(column)))
    return flagged.filter("NOT _repeats").drop("_repeats")
