"""Data quality audits of the stored register, for faults that row-level validation cannot detect."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    try_element_at,
    when,
)

from adresar import schema
from adresar.functions.values import normalize_link_id, parent_path
from adresar.operators import Register
from adresar.operators.joins import lookup, union_by_name, union_tables
from adresar.operators.labels import with_labels
from adresar.operators.ordering import with_preceding_max
from adresar.operators.placements import get_latest_placements
from adresar.operators.versions import (
    get_current_versions,
    get_entity_rows,
    is_current,
    get_latest_records,
)
from adresar.schema import HIERARCHY
from adresar.sources.scratch import materialize


def _explode_faults(checks: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one `fault` row per condition that is true."""
    faults = array(*(when(condition, name) for name, condition in checks.items()))
    return explode(array_compact(faults)).alias("fault")


def find_duplicate_keys(register: Register) -> DataFrame:
    """Find duplicate `id_` values in each table; `distinct_rows` > 1 indicates conflicting rows."""

    def count_identical_rows(table: str) -> DataFrame:
        row_counts = (
            register[table]
            .filter("id_ IS NOT NULL")
            .groupBy(*schema.columns(table))
            .count()
        )
        return row_counts.selectExpr(
            f"'{table}' AS table_name", "id_", "updatedate", "count"
        )

    return (
        union_by_name(map(count_identical_rows, schema.REGISTER_TABLES))
        .groupBy("table_name", "id_")
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.min("updatedate").alias("first_update"),
            F.max("updatedate").alias("last_update"),
        )
        .filter("row_count > 1")
    )


def find_unresolved_path_ids(register: Register) -> DataFrame:
    """Find path elements that have no label, with the reason and the number of affected rows."""
    reference_counts = (
        register[HIERARCHY]
        .select(explode(array_distinct("path")).alias("element_id"), "isactive")
        .dropna(subset="element_id")
        .groupBy("element_id")
        .agg(
            count("*").alias("row_count"),
            count_if("isactive").alias("active_row_count"),
        )
    )
    entity_status = (
        with_labels(get_entity_rows(register), register)
        .groupBy(col("objectid").alias("element_id"))
        .agg(
            F.max(is_current()).alias("current"),
            F.max(is_current() & isnotnull("label")).alias("labelled"),
        )
    )
    reason = (
        when(isnull("current"), "unknown")
        .when(col("current"), "no_type")
        .otherwise("not_current")
    )
    return (
        reference_counts.join(entity_status, "element_id", "left")
        .filter("labelled IS NOT TRUE")
        .select("element_id", reason.alias("reason"), "row_count", "active_row_count")
    )


def find_unplaced_entities(register: Register) -> DataFrame:
    """Find current entities that have no active hierarchy row with a path, and report the reason."""
    placement_status = (
        register[HIERARCHY]
        .groupBy("objectid")
        .agg(
            count("*").alias("hierarchy_rows"),
            F.max("isactive").alias("active"),
            F.max(col("isactive") & (size("path") > 0)).alias("placed"),
        )
    )
    reason = (
        when(isnull("active"), "absent")
        .when(col("active"), "no_path")
        .otherwise("inactive")
    )
    return (
        get_current_versions(register)
        .join(placement_status, "objectid", "left")
        .filter("placed IS NOT TRUE")
        .select("kind", "objectid", "name", reason.alias("reason"), "hierarchy_rows")
        .fillna({"hierarchy_rows": 0})
    )


def find_hierarchy_faults(hierarchy: DataFrame) -> DataFrame:
    """Find placements with inconsistent paths, parent pointers or region codes."""
    has_complete_path = (size("path") > 0) & forall("path", isnotnull)
    placements = get_latest_placements(hierarchy).select(
        "objectid",
        "id_",
        "regioncode",
        normalize_link_id("parentobjid").alias("parent_id"),
        when(has_complete_path, col("path")).alias("path"),
    )
    parents = placements.selectExpr(
        "objectid AS parent_id", "struct(path, regioncode) AS parent"
    )
    path = col("path")
    parent_id = col("parent_id")
    path_checks = {
        "wrong_end": try_element_at(path, lit(-1)) != col("objectid"),
        "repeated_id": size(array_distinct(path)) < size(path),
        "wrong_parent": ~try_element_at(path, lit(-2)).eqNullSafe(parent_id),
        "missing_parent": parent_id.isNotNull() & isnull("parent"),
        "wrong_prefix": col("parent.path") != parent_path(path),
        "wrong_region": col("parent.regioncode") != col("regioncode"),
    }
    checks = {
        name: path.isNotNull() & condition for name, condition in path_checks.items()
    }
    faults = _explode_faults({"no_path": path.isNull(), **checks})
    return lookup(placements, parents, "parent_id").select("objectid", faults, "id_")


def find_version_faults(register: Register) -> DataFrame:
    """Find versions with dangling links, reversed dates, or overlaps or gaps between periods."""
    version_columns = schema.names(schema.VERSION_FIELDS)
    all_versions = union_tables(
        register, [*schema.ENTITY_TABLES, HIERARCHY], version_columns
    )
    versions = materialize(
        get_latest_records(all_versions.filter("id_ IS NOT NULL"), "table_name", "id_")
    )
    entity_key = ["table_name", "objectid"]

    is_reversed = col("enddate") < col("startdate")
    reversed_dates = versions.filter(is_reversed).withColumn(
        "fault", lit("reversed_dates")
    )

    links = versions.selectExpr(
        *entity_key,
        "id_",
        "stack(2, 'bad_prev', previd, 'bad_next', nextid) AS (fault, target)",
    ).filter("target != 0")
    targets = versions.selectExpr(*entity_key, "id_ AS target")
    dangling_links = links.join(targets, [*entity_key, "target"], "left_anti")

    periods = versions.filter(~is_reversed).select(
        *entity_key, "id_", "startdate", "enddate"
    )
    periods = with_preceding_max(
        periods, entity_key, ["startdate", "id_"], col("enddate"), "covered"
    )
    checks = {
        "overlap": expr("startdate < covered"),
        "gap": expr("startdate > covered"),
    }
    invalid_periods = periods.select(*entity_key, "id_", _explode_faults(checks))

    faults = union_by_name([reversed_dates, dangling_links, invalid_periods])
    return faults.select("table_name", "id_", "fault", "objectid")


def count_entities_by_text(search_rows: DataFrame, text_column: str) -> DataFrame:
    """Count distinct entities per region and non-empty text value in the active search rows."""
    return (
        search_rows.filter(col("isactive") & (col(text_column) != ""))
        .groupBy("regioncode", text_column)
        .agg(
            count_distinct("objectid").alias("object_count"),
            F.min("objectid").alias("min_objectid"),
            F.max("objectid").alias("max_objectid"),
        )
    )
