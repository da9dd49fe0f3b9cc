"""Schemas of the register tables: columns, types, required fields and length limits."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A column definition. `required` and `max_length` are constraints on incoming records."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


class EntityKind(NamedTuple):
    """A kind of address entity, with its version table and type lookup table."""

    name: str
    table: str
    name_column: str
    dictionary: str
    type_column: str | None


def _string_field(name: str, max_length: int, required: bool = False) -> Field:
    return Field(name, "string", required, max_length)


_ID_FIELD = Field("id_", "bigint", required=True)
_LINK_FIELDS = (
    Field("objectid", "bigint", required=True),
    Field("changeid", "bigint", required=True),
    Field("previd", "bigint"),
    Field("nextid", "bigint"),
)
_VALIDITY_FIELDS = (
    Field("updatedate", "date", required=True),
    Field("startdate", "date", required=True),
    Field("enddate", "date", required=True),
    Field("isactive", "boolean", required=True),
)
ENTITY_FIELDS = (
    _ID_FIELD,
    *_LINK_FIELDS,
    *_VALIDITY_FIELDS,
    _string_field("objectguid", 36, required=True),
    Field("isactual", "boolean", required=True),
    Field("opertypeid", "bigint", required=True),
)
DICTIONARY_FIELDS = (
    _ID_FIELD,
    *_VALIDITY_FIELDS,
    _string_field("name", 250, required=True),
    _string_field("shortname", 50),
    _string_field("desc_", 250),
)
VERSION_FIELDS = (_ID_FIELD, *_LINK_FIELDS, *_VALIDITY_FIELDS)

HIERARCHY = "adm_hierarchy"
MUNICIPAL_HIERARCHY = "mun_hierarchy"
# These tables have the same schemas as `address_objects` and `object_types`, respectively.
MUNICIPAL_UNITS = "municipal_objects"
MUNICIPAL_TYPES = "municipal_types"

# Column order matters: it breaks ties between duplicate records of a version.
TABLES: dict[str, tuple[Field, ...]] = {
    "object_types": (*DICTIONARY_FIELDS, Field("level", "int", required=True)),
    "house_types": DICTIONARY_FIELDS,
    "apartment_types": DICTIONARY_FIELDS,
    "room_types": DICTIONARY_FIELDS,
    "param_types": (*DICTIONARY_FIELDS, _string_field("code", 50, required=True)),
    "address_objects": (
        *ENTITY_FIELDS,
        _string_field("name", 250, required=True),
        _string_field("typename", 50, required=True),
        _string_field("level", 10, required=True),
    ),
    "houses": (
        *ENTITY_FIELDS,
        _string_field("housenum", 50),
        _string_field("addnum1", 50),
        _string_field("addnum2", 50),
        Field("housetype", "bigint"),
        Field("addtype1", "bigint"),
        Field("addtype2", "bigint"),
    ),
    "apartments": (
        *ENTITY_FIELDS,
        _string_field("number", 50, required=True),
        Field("aparttype", "bigint", required=True),
    ),
    "rooms": (
        *ENTITY_FIELDS,
        _string_field("number", 50, required=True),
        Field("roomtype", "bigint", required=True),
    ),
    HIERARCHY: (
        Field("id_", "bigint"),
        *_LINK_FIELDS,
        *_VALIDITY_FIELDS,
        Field("parentobjid", "bigint"),
        _string_field("regioncode", 4, required=True),
        _string_field("areacode", 4),
        _string_field("citycode", 4),
        _string_field("placecode", 4),
        _string_field("plancode", 4),
        _string_field("streetcode", 4),
        Field("path", "array<bigint>", required=True),
    ),
    MUNICIPAL_HIERARCHY: (
        Field("id_", "bigint"),
        *_LINK_FIELDS,
        *_VALIDITY_FIELDS,
        Field("parentobjid", "bigint"),
        _string_field("oktmo", 11),
        Field("path", "array<bigint>", required=True),
    ),
}

# An ID that appears under several entity kinds resolves to the first kind listed here.
ENTITY_KINDS = (
    EntityKind("object", "address_objects", "name", "object_types", None),
    EntityKind("house", "houses", "housenum", "house_types", "housetype"),
    EntityKind("apartment", "apartments", "number", "apartment_types", "aparttype"),
    EntityKind("room", "rooms", "number", "room_types", "roomtype"),
)
OBJECT, HOUSE, APARTMENT, ROOM = ENTITY_KINDS

ENTITY_TABLES = tuple(kind.table for kind in ENTITY_KINDS)
TYPE_TABLES = tuple(kind.dictionary for kind in ENTITY_KINDS)
DICTIONARY_TABLES = (*TYPE_TABLES, "param_types")
REGISTER_TABLES = (*TYPE_TABLES, *ENTITY_TABLES, HIERARCHY)
IMPORTED_TABLES = (*DICTIONARY_TABLES, *ENTITY_TABLES, HIERARCHY)

# Address object levels, followed by the levels specific to the municipal hierarchy.
PLACE_LEVELS = {
    1: "region",
    2: "district",
    5: "town",
    6: "settlement",
    7: "territory",
    8: "street",
}
MUNICIPAL_LEVELS = {3: "municipal_district", 4: "municipality"}


def names(fields: Iterable[Field]) -> list[str]:
    """Return the column names of the given fields, in order."""
    return [field.name for field in fields]


def columns(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return names(TABLES[table])


def ddl(table: str) -> str:
    """Return a table's Spark schema as a DDL string."""
    return ", ".join(f"{field.name} {field.type}" for field in TABLES[table])
