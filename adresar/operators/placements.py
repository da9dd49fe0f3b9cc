"""Current entity placements in the administrative hierarchy, and reports on that hierarchy."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    map_from_arrays,
    reverse,
    struct,
    when,
)

from adresar import schema
from adresar.functions.values import (
    join_with_commas,
    normalize_link_id,
    normalize_region_code,
    parse_strict_integer,
)
from adresar.operators import Register, graph
from adresar.operators.joins import (
    BloomFilter,
    build_distinct_keys,
    lookup,
    union_by_name,
)
from adresar.operators.paths import resolve_paths
from adresar.operators.versions import (
    get_current_kinds,
    get_current_versions,
    get_latest_records,
)
from adresar.schema import HIERARCHY, ENTITY_KINDS, OBJECT, PLACE_LEVELS
from adresar.sources.scratch import materialize

PREMISES_LEVELS = [kind.name for kind in ENTITY_KINDS if kind is not OBJECT]
ADDRESS_LEVELS = [*PLACE_LEVELS.values(), *PREMISES_LEVELS]


def get_latest_placements(hierarchy: DataFrame) -> DataFrame:
    """Return each entity's latest active hierarchy row, with its active row total in `row_count`.

    `regioncode` is stripped of leading zeros, or set to null if invalid.
    """
    active_rows = hierarchy.selectExpr(*schema.columns(HIERARCHY)).filter("isactive")
    return get_latest_records(active_rows, "objectid").withColumn(
        "regioncode", normalize_region_code("regioncode")
    )


def with_levels(
    df: DataFrame, register: Register, place_levels: Mapping[int, str] = PLACE_LEVELS
) -> DataFrame:
    """Add one column per place level, plus house, apartment and room, populated from `path`.

    Each column holds the current name of the last path element at that level.
    """
    level_names = [*place_levels.values(), *PREMISES_LEVELS]
    level_map = map_from_arrays(
        lit(list(place_levels)), lit(list(place_levels.values()))
    )
    place_level_name = level_map[parse_strict_integer("level")]
    target_column = when(col("kind") == OBJECT.name, place_level_name).otherwise(
        col("kind")
    )
    nodes = (
        get_current_versions(register)
        .groupBy("objectid")
        .agg(collect_list(struct(target_column.alias("column"), "name")).alias("fills"))
    )
    resolved = resolve_paths(df, materialize(nodes))
    leaf_first = resolved.withColumn("fills", reverse("fills"))
    level_exprs = (
        f"get(fills, int(array_position(fills.column, '{name}')) - 1).name AS {name}"
        for name in level_names
    )
    return leaf_first.selectExpr(*df.columns, *level_exprs)


def build_address_levels(
    register: Register, only: DataFrame | None = None
) -> DataFrame:
    """Return each placement's address, one column per level; `only` restricts the objectids."""
    hierarchy = register[HIERARCHY]
    if only is not None:
        requested_keys = build_distinct_keys(only, "objectid")
        ids = requested_keys.selectExpr("try_cast(objectid AS bigint) AS objectid")
        hierarchy = (
            BloomFilter(ids)
            .passing(hierarchy)
            .join(requested_keys, "objectid", "left_semi")
        )
    placements = materialize(
        get_latest_placements(hierarchy).select("objectid", "regioncode", "path")
    )
    if only is not None:
        path_id_filter = BloomFilter(
            placements.select(explode("path").alias("objectid"))
        )
        register = {
            name: path_id_filter.passing(register[name])
            for name in schema.ENTITY_TABLES
        }
    return with_levels(placements, register).drop("path")


def rebuild_paths_from_parents(hierarchy: DataFrame) -> DataFrame:
    """Rebuild each placement's path from parent pointers and compare it with the stored path.

    `status` is rooted, orphaned or cyclic; only rooted entities have a path.
    """
    links = get_latest_placements(hierarchy).select(
        col("objectid").alias("node"),
        normalize_link_id("parentobjid").alias("target"),
        "path",
    )
    return (
        graph.follow_links(links, trail=True)
        .withColumn("trail", when(col("status") == graph.COMPLETE, col("trail")))
        .replace({graph.COMPLETE: "rooted", graph.BROKEN: "orphaned"}, subset="status")
        .select(
            col("node").alias("objectid"),
            "status",
            join_with_commas("trail").alias("path_ids"),
            array_size("trail").alias("depth"),
            F.expr("if(trail IS NULL, NULL, trail <=> path) AS agrees"),
        )
    )


def count_subtree_entities(register: Register) -> DataFrame:
    """Count the current descendants of each current place, by entity kind."""
    descendants = get_latest_placements(register[HIERARCHY]).join(
        get_current_kinds(register), "objectid"
    )
    ancestors = array_except("path", array("objectid"))
    count_exprs = {
        f"{kind.name}_count": count_if(col("kind") == kind.name)
        for kind in ENTITY_KINDS
    }
    descendant_counts = (
        descendants.select(explode(ancestors).alias("objectid"), "kind")
        .groupBy("objectid")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    places = get_current_versions(register, [OBJECT]).select("objectid", "name")
    return places.join(descendant_counts, "objectid", "left").fillna(
        0, list(count_exprs)
    )


def summarize_regions(register: Register) -> DataFrame:
    """Summarize hierarchy size and freshness by region and kind, with totals under "all"."""
    region = coalesce(normalize_region_code("regioncode"), lit("invalid")).alias(
        "regioncode"
    )
    entity_stats = (
        register[HIERARCHY]
        .groupBy("objectid", region)
        .agg(
            count("*").alias("row_count"),
            count_if("isactive").alias("active_count"),
            F.max("updatedate").alias("latest_update"),
        )
    )
    stats_with_kind = lookup(
        entity_stats, get_current_kinds(register), "objectid"
    ).fillna({"kind": "unknown"})
    measures = (
        F.expr("coalesce(sum(row_count), 0) AS row_count"),
        F.expr("coalesce(sum(active_count), 0) AS active_count"),
        count_distinct("objectid").alias("object_count"),
        F.max("latest_update").alias("latest_update"),
    )
    region_groups = stats_with_kind.groupingSets(
        [["regioncode", "kind"], ["regioncode"]], "regioncode", "kind"
    )
    return union_by_name(
        [region_groups.agg(*measures), entity_stats.agg(*measures)]
    ).fillna("all")
