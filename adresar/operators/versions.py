"""Select current records from versioned tables and union the four entity kinds.

`objectid` identifies an entity and `id_` one of its versions. Neither is unique in practice, so
every selection uses a deterministic tie-break. Deduplication uses aggregations instead of window
functions so that skewed keys are partially aggregated before the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    element_at,
    lit,
    struct,
    when,
)

from adresar import schema
from adresar.functions.values import normalize_link_id
from adresar.operators import Register
from adresar.operators.graph import follow_links
from adresar.operators.joins import (
    materialize_with_join_hint,
    union_by_name,
    union_tables,
)
from adresar.schema import ENTITY_KINDS, EntityKind

# Kind-specific columns, ordered consistently with all four table schemas.
_ENTITY_ATTRIBUTE_COLUMNS = (
    "name typename level addnum1 addnum2 type_id addtype1 addtype2".split()
)


def is_current() -> Column:
    """Return whether a row is the latest version of an active entity."""
    return col("isactive") & col("isactual")


def is_valid_on(day: date) -> Column:
    """Return whether a version's validity period contains `day`, ignoring its status flags."""
    return (col("startdate") <= day) & (col("enddate") > day)


def kind_rank() -> Column:
    """Return the 1-based precedence rank of a row's `kind`."""
    return array_position(lit([kind.name for kind in ENTITY_KINDS]), col("kind"))


def get_entity_rows(
    register: Register, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> DataFrame:
    """Union the entity tables, adding `kind` and `table_name` columns.

    For houses, apartments and rooms, the number is renamed to `name` and the type to `type_id`.
    """
    entities = union_by_name(
        register[kind.table]
        .withColumnsRenamed(
            {kind.name_column: "name", kind.type_column or "type_id": "type_id"}
        )
        .withColumns({"kind": lit(kind.name), "table_name": lit(kind.table)})
        for kind in kinds
    )
    attribute_columns = [
        name for name in _ENTITY_ATTRIBUTE_COLUMNS if name in entities.columns
    ]
    return entities.selectExpr(
        "kind", *schema.names(schema.ENTITY_FIELDS), *attribute_columns, "table_name"
    )


def get_latest_records(df: DataFrame, *keys: str) -> DataFrame:
    """Return the latest record per key, with the key's number of input rows as `row_count`.

    Ties on `updatedate` are broken by the greatest remaining column values, with nulls lowest.
    """
    tiebreak_columns = [
        name for name in df.columns if name not in (*keys, "updatedate")
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(struct("updatedate", *tiebreak_columns)).alias("row"),
            count("*").alias("row_count"),
        )
        .selectExpr(*keys, "row.*", "row_count")
        .selectExpr(*df.columns, "row_count")
    )


def get_current_versions(
    register: Register, kinds: Sequence[EntityKind] = ENTITY_KINDS
) -> DataFrame:
    """Return the current entity version for each `kind` and `objectid`."""
    return get_latest_records(
        get_entity_rows(register, kinds).filter(is_current()), "kind", "objectid"
    )


def get_current_kinds(register: Register) -> DataFrame:
    """Return (objectid, kind) with the highest-precedence kind among each entity's current rows."""
    current_rows = get_entity_rows(register).filter(is_current())
    preferred_kind = element_at(
        lit([kind.name for kind in ENTITY_KINDS]), F.min(kind_rank()).cast("int")
    )
    return current_rows.groupBy("objectid").agg(preferred_kind.alias("kind"))


def get_entity_versions(register: Register, objectids: DataFrame) -> DataFrame:
    """Return all entity rows for `objectids`, with a null-filled row for each unmatched id."""
    requested_ids = objectids.select("objectid").dropna().distinct()
    matched = get_entity_rows(register).join(
        materialize_with_join_hint(requested_ids), "objectid", "left_semi"
    )
    unmatched_ids = requested_ids.join(
        matched.select("objectid").distinct(), "objectid", "left_anti"
    )
    return union_by_name([matched, unmatched_ids])


def union_dictionaries(register: Register) -> DataFrame:
    """Union the four type dictionaries on their shared columns."""
    return union_tables(
        register, schema.TYPE_TABLES, schema.names(schema.DICTIONARY_FIELDS)
    )


def union_entities(register: Register) -> DataFrame:
    """Union the four entity tables on their version columns."""
    return union_tables(
        register, schema.ENTITY_TABLES, schema.names(schema.VERSION_FIELDS)
    )


def union_all_records(register: Register) -> DataFrame:
    """Combine `union_dictionaries` and `union_entities`, filling missing columns with nulls."""
    return union_by_name([union_dictionaries(register), union_entities(register)])


def trace_version_chains(register: Register) -> DataFrame:
    """Trace each entity version along `previd` to the first version in its chain."""
    # The remaining columns would only break ties between rows that are identical in these.
    versions = get_entity_rows(register).select(
        "table_name", "id_", "objectid", "changeid", "previd", "updatedate"
    )
    previous_id = normalize_link_id("previd")
    links = get_latest_records(versions, "table_name", "id_").select(
        struct("table_name", "id_").alias("node"),
        when(
            previous_id.isNotNull(), struct("table_name", previous_id.alias("id_"))
        ).alias("target"),
        struct("id_", "objectid").alias("version"),
    )
    return follow_links(links, last="version").selectExpr(
        "node.*",
        "version.objectid",
        "status",
        "last.id_ AS first_id",
        "last.objectid AS first_objectid",
        "steps AS steps_back",
    )
