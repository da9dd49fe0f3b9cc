"""Entity labels (type and name), plain names and geocoder names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from adresar import schema
from adresar.functions.values import parse_strict_integer
from adresar.operators import Register
from adresar.operators.joins import (
    KeySet,
    lookup,
    split_by_key_frequency,
    union_by_name,
)
from adresar.operators.versions import get_entity_rows, is_current, kind_rank
from adresar.schema import HOUSE, ENTITY_KINDS, OBJECT, EntityKind

# Geocoders resolve places and buildings but fail on apartment or room numbers.
GEOCODED_KINDS = (OBJECT, HOUSE)


def _type_join_key(
    level: Column, short_name_column: str, type_id_column: str
) -> Column:
    """Build the type join key: level and short name for places, type id for all other kinds."""
    place_key = concat(level.cast("string"), lit(" "), short_name_column)
    return when(col("kind") == OBJECT.name, place_key).otherwise(
        col(type_id_column).cast("string")
    )


def with_labels(entities: DataFrame, register: Register) -> DataFrame:
    """Join `get_entity_rows` output to all matching types, active or not, adding `type_id` and `label`.

    A label is the lowercase type name followed by the entity name, like "улица Мира". Rows
    without a matching type are kept, with a null label.
    """
    type_records = union_by_name(
        register[k.dictionary].withColumn("kind", lit(k.name)) for k in ENTITY_KINDS
    )
    types = type_records.select(
        "kind",
        _type_join_key(col("level"), "shortname", "id_").alias("type_key"),
        col("id_").alias("type_id"),
        lower("name").alias("type_word"),
    ).distinct()
    type_key = _type_join_key(parse_strict_integer("level"), "typename", "type_id")
    keyed = entities.withColumn("type_key", type_key)
    label = when(isnotnull("type_word"), concat_ws(" ", "type_word", "name"))
    joined = lookup(keyed.drop("type_id"), types, ["kind", "type_key"])
    return joined.withColumn("label", label).drop("type_key", "type_word")


def label_priority_struct() -> Column:
    """Build a struct from a `with_labels` row whose maximum per entity is the preferred label."""
    priority = struct(
        (-kind_rank()).alias("rank"), "updatedate", "id_", "type_id", "label", "kind"
    )
    return when(isnotnull("label"), priority)


def get_entity_labels(register: Register) -> DataFrame:
    """Return one label per `kind` and `objectid` for current entities with a known type."""
    return (
        with_labels(get_entity_rows(register).filter(is_current()), register)
        .filter("label IS NOT NULL")
        .groupBy("kind", "objectid")
        .agg(F.max(label_priority_struct()).alias("best"))
        .select("kind", "objectid", "best.id_", "best.type_id", "best.label")
    )


def _latest_name_agg(kind: EntityKind) -> Column:
    """Build an aggregate that selects the name from an entity's latest row of the given kind."""
    tiebreakers = [
        name for name in schema.names(schema.ENTITY_FIELDS) if name != "updatedate"
    ]
    row = expr(f"struct(updatedate, {', '.join(tiebreakers)}, name)")
    return F.max(when(col("kind") == kind.name, row))["name"].alias(kind.name)


def build_node_labels(
    register: Register, counts: Column | None = None, bulk: bool = False
) -> DataFrame:
    """Return one row per `objectid` with its `label`, plain `name` and `geo_name`.

    Each value comes from the first kind that supplies one, so they may come from different kinds;
    `label_kind` and `name_kind` record the source. Only current rows are used, unless `counts`
    provides another filter condition. With `bulk`, entities that have a single row skip the
    shuffle, at the cost of reading the tables three times.
    """
    entities = get_entity_rows(register).filter(
        is_current() if counts is None else counts
    )
    labelled = with_labels(entities, register)
    unshuffled = []
    if bulk:
        unique_rows, labelled = split_by_key_frequency(labelled, ["objectid"])
        name_columns = (
            when(col("kind") == k.name, col("name")).alias(k.name) for k in ENTITY_KINDS
        )
        unshuffled = [
            unique_rows.select(
                "objectid", label_priority_struct().alias("best"), *name_columns
            )
        ]
    best_label = F.max(label_priority_struct()).alias("best")
    names_by_kind = union_by_name(
        [
            labelled.groupBy("objectid").agg(
                best_label, *map(_latest_name_agg, ENTITY_KINDS)
            ),
            *unshuffled,
        ]
    )
    return names_by_kind.select(
        "objectid",
        "best.label",
        col("best.kind").alias("label_kind"),
        coalesce(*(kind.name for kind in ENTITY_KINDS)).alias("name"),
        coalesce(*(when(isnotnull(k.name), k.name) for k in ENTITY_KINDS)).alias(
            "name_kind"
        ),
        coalesce(*(kind.name for kind in GEOCODED_KINDS)).alias("geo_name"),
    )


def restrict_to_places(
    register: Register, places: DataFrame, types: DataFrame | None = None
) -> Register:
    """Return a register whose only entities are `places`; `types` overrides their type table."""
    empty_tables = {
        name: register[name].limit(0)
        for name in schema.ENTITY_TABLES + schema.TYPE_TABLES
    }
    types = register[OBJECT.dictionary] if types is None else types
    return empty_tables | {OBJECT.table: places, OBJECT.dictionary: types}


def find_relabelled_places(
    register: Register, before: DataFrame, after: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return the candidate objectids whose label or name differs between two place snapshots."""
    keys = KeySet(candidates.select("objectid"))
    snapshot_labels = (
        build_node_labels(restrict_to_places(register, keys.among(places)))
        for places in (before, after)
    )
    label_counts = (
        union_by_name(snapshot_labels).groupBy("objectid", "label", "name").count()
    )
    return label_counts.filter("count = 1").select("objectid")


def get_node_names(
    register: Register, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> DataFrame:
    """Return (objectid, name) as in `build_node_labels`, for `kinds` and without a type lookup."""
    current_entities = get_entity_rows(register, kinds).filter(is_current())
    names_by_kind = current_entities.groupBy("objectid").agg(
        *map(_latest_name_agg, kinds)
    )
    return names_by_kind.select(
        "objectid", coalesce(*(kind.name for kind in kinds)).alias("name")
    )
