"""Address and name history, derived from the validity periods of all record versions."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_union,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lead,
    sort_array,
    struct,
    transform,
    when,
)

from adresar import schema
from adresar.operators import Register
from adresar.operators.joins import lookup
from adresar.operators.labels import (
    build_node_labels,
    label_priority_struct,
    with_labels,
)
from adresar.operators.ordering import with_preceding_max
from adresar.operators.paths import LABEL_SEPARATOR, resolve_paths, with_full_address
from adresar.operators.placements import get_latest_placements
from adresar.operators.timelines import (
    drop_consecutive_duplicates,
    build_max_value_timeline,
)
from adresar.operators.versions import get_entity_rows, is_valid_on, get_latest_records
from adresar.schema import HIERARCHY, OBJECT
from adresar.sources.scratch import materialize


def _get_hierarchy_with_paths(register: Register) -> DataFrame:
    return (
        register[HIERARCHY]
        .selectExpr(*schema.columns(HIERARCHY))
        .filter("path IS NOT NULL")
    )


def get_addresses_as_of(register: Register, as_of: date) -> DataFrame:
    """Return each entity's `fulladdress`, built from the versions valid on the given date."""
    placements = get_latest_records(
        _get_hierarchy_with_paths(register).filter(is_valid_on(as_of)), "objectid"
    )
    labels = build_node_labels(register, counts=is_valid_on(as_of))
    addresses = with_full_address(placements.select("objectid", "id_", "path"), labels)
    return addresses.select("objectid", "id_", "fulladdress")


def _with_period_end(timeline: DataFrame) -> DataFrame:
    window = Window.partitionBy("objectid").orderBy("day")
    return timeline.withColumn("until", lead("day").over(window))


def _build_path_periods(register: Register) -> DataFrame:
    """Return each entity's paths and their validity periods as (objectid, day, until, path)."""
    other_columns = [name for name in schema.columns(HIERARCHY) if name != "updatedate"]
    timeline = build_max_value_timeline(
        _get_hierarchy_with_paths(register), struct("updatedate", *other_columns)
    )
    return _with_period_end(
        drop_consecutive_duplicates(
            timeline.select("objectid", "day", "winner.path"), "path"
        )
    )


def _collect_label_changes(register: Register) -> DataFrame:
    """Return (objectid, labels), with one sorted array of (day, label) changes per entity."""
    labelled = with_labels(get_entity_rows(register), register).filter(
        "label IS NOT NULL"
    )
    timeline = build_max_value_timeline(labelled, label_priority_struct()).select(
        "objectid", "day", "winner.label"
    )
    sorted_changes = sort_array(collect_list(struct("day", "label")))
    return (
        drop_consecutive_duplicates(timeline, "label")
        .groupBy("objectid")
        .agg(array(sorted_changes).alias("labels"))
    )


def _format_address_as_of(as_of: Column) -> Column:
    def get_effective_label(changes: Column) -> Column:
        return array_max(F.filter(changes, lambda change: change.day <= as_of)).label

    return array_join(transform("labels", get_effective_label), LABEL_SEPARATOR)


def build_address_history(register: Register) -> DataFrame:
    """Return the maximal [`valid_from`, `valid_to`) periods in which an entity had one address.

    An address changes when the entity's path changes or any label along that path changes.
    """
    periods = resolve_paths(
        materialize(_build_path_periods(register)),
        materialize(_collect_label_changes(register)),
    )
    label_dates = flatten("labels").day
    dates_in_period = F.filter(
        label_dates, lambda day: (day > col("day")) & (day < col("until"))
    )
    change_points = periods.withColumn(
        "day", explode(array_union(dates_in_period, array("day", "until")))
    )
    # The address becomes null when a period ends, unless the next period starts on the same day.
    address = when(col("day") < col("until"), _format_address_as_of(col("day")))
    timeline = (
        change_points.select("objectid", "day", address.alias("fulladdress"))
        .repartition("objectid")
        .groupBy("objectid", "day")
        .agg(F.max("fulladdress").alias("fulladdress"))
    )
    return (
        _with_period_end(drop_consecutive_duplicates(timeline, "fulladdress"))
        .filter("fulladdress IS NOT NULL")
        .selectExpr("objectid", "day AS valid_from", "until AS valid_to", "fulladdress")
    )


def build_rename_history(register: Register) -> DataFrame:
    """Return each version that renamed a place, with the number of addresses at or below it."""
    place_records = register[OBJECT.table].selectExpr(*schema.columns(OBJECT.table))
    versions = get_latest_records(place_records, "id_").select(
        "id_", "objectid", "startdate", "name"
    )
    order_by = ["startdate", "id_"]
    with_previous = with_preceding_max(
        versions, ["objectid"], order_by, struct(*order_by, "name"), "previous"
    )
    renames = with_previous.filter("name != previous.name").selectExpr(
        "id_",
        "objectid",
        "startdate AS renamed_on",
        "previous.name AS old_name",
        "name AS new_name",
    )
    address_counts = (
        get_latest_placements(register[HIERARCHY])
        .select(explode(array_distinct("path")).alias("objectid"))
        .groupBy("objectid")
        .agg(count("*").alias("address_count"))
    )
    with_counts = lookup(renames, address_counts, "objectid").fillna(
        {"address_count": 0}
    )
    return with_counts.select(*renames.columns, "address_count")
