"""Addresses by municipal division.

Each entity in the register belongs to two hierarchies. Below the region, the administrative one
has districts; the municipal one has municipal districts and the municipalities within them. Besides
the standard tables, the register must contain the municipal hierarchy, units and types.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    struct,
    try_element_at,
)

from adresar.functions.values import parse_strict_integer
from adresar.operators import Register
from adresar.operators.joins import lookup
from adresar.operators.labels import build_node_labels, restrict_to_places
from adresar.operators.paths import resolve_paths, with_full_address
from adresar.operators.placements import (
    build_address_levels,
    get_latest_placements,
    with_levels,
)
from adresar.operators.versions import is_current, get_latest_records
from adresar.schema import (
    HIERARCHY,
    HOUSE,
    MUNICIPAL_HIERARCHY,
    MUNICIPAL_LEVELS,
    MUNICIPAL_TYPES,
    MUNICIPAL_UNITS,
    OBJECT,
    PLACE_LEVELS,
)
from adresar.sources.scratch import materialize

_LEVEL_NUMBERS = {
    name: level for level, name in (PLACE_LEVELS | MUNICIPAL_LEVELS).items()
}


def get_municipal_placements(hierarchy: DataFrame) -> DataFrame:
    """Return (objectid, path) from each entity's latest active municipal hierarchy row."""
    versions = hierarchy.select(
        "id_", "objectid", "updatedate", "startdate", "enddate", "path"
    )
    return get_latest_records(
        versions.filter(hierarchy["isactive"]), "objectid"
    ).select("objectid", "path")


def build_municipal_levels(register: Register) -> DataFrame:
    """Return the `build_address_levels` rows with municipal levels and `municipal_address` added.

    Each level column holds the name of the last current unit of that level in the municipal path.
    All three added columns are null for entities without a municipal path.
    """
    unit_register = restrict_to_places(
        register, register[MUNICIPAL_UNITS], register[MUNICIPAL_TYPES]
    )
    unit_labels = build_node_labels(unit_register).selectExpr(
        "objectid", "label AS unit_label"
    )
    labels = build_node_labels(register).join(unit_labels, "objectid", "full")
    labels = labels.withColumn("label", coalesce("label", "unit_label"))

    placements = materialize(get_municipal_placements(register[MUNICIPAL_HIERARCHY]))
    municipal_addresses = (
        with_levels(placements, unit_register, MUNICIPAL_LEVELS)
        .join(with_full_address(placements, labels), "objectid")
        .selectExpr(
            "objectid", *MUNICIPAL_LEVELS.values(), "fulladdress AS municipal_address"
        )
    )
    return build_address_levels(register).join(municipal_addresses, "objectid", "left")


def _with_unit(placements: DataFrame, places: DataFrame, level: str) -> DataFrame:
    """Replace `path` with its last current place at `level`, as a struct named after that level."""
    places_at_level = get_latest_records(
        places.filter(is_current()), "objectid"
    ).filter(parse_strict_integer("level") == _LEVEL_NUMBERS[level])
    nodes = places_at_level.select(
        "objectid", array(struct("objectid", "name")).alias(level)
    )
    resolved = resolve_paths(materialize(placements), materialize(nodes))
    return resolved.withColumn(level, try_element_at(level, lit(-1))).drop("path")


def _with_share(overlaps: DataFrame, unit_column: str, output_column: str) -> DataFrame:
    """Add each row's share of the houses in its region and unit, using null-safe key matching."""
    keyed = overlaps.withColumn("unit", struct("regioncode", unit_column))
    totals = keyed.groupBy("unit").agg(F.sum("house_count").alias(output_column))
    share = col("house_count") / col(output_column)
    return lookup(keyed, totals, "unit").withColumn(output_column, share).drop("unit")


def build_division_crosswalk(register: Register) -> DataFrame:
    """Count the current houses shared by each pair of administrative and municipal districts.

    `district_share` and `municipal_share` are the weights for allocating a metric from one division
    to the other. Houses with no district in a division are counted under null.
    """
    houses = register[HOUSE.table].filter(is_current()).select("objectid").distinct()

    def filter_to_houses(placements: DataFrame) -> DataFrame:
        return placements.join(houses, "objectid", "left_semi")

    admin_placements = filter_to_houses(
        get_latest_placements(register[HIERARCHY])
    ).select("objectid", "regioncode", "path")
    municipal_placements = filter_to_houses(
        get_municipal_placements(register[MUNICIPAL_HIERARCHY])
    )
    joined = _with_unit(admin_placements, register[OBJECT.table], "district").join(
        _with_unit(
            municipal_placements, register[MUNICIPAL_UNITS], "municipal_district"
        ),
        "objectid",
        "left",
    )
    district_pairs = joined.selectExpr(
        "regioncode",
        "district.objectid AS district_id",
        "district.name AS district",
        "municipal_district.objectid AS municipal_district_id",
        "municipal_district.name AS municipal_district",
    )
    overlaps = materialize(
        district_pairs.groupBy(*district_pairs.columns).agg(
            count("*").alias("house_count")
        )
    )
    overlaps = _with_share(overlaps, "district_id", "district_share")
    return _with_share(overlaps, "municipal_district_id", "municipal_share")
